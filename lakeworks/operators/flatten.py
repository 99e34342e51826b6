"""Flattening nested records into flat columns and rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten(df: DataFrame, sep: str = "_", keep_empty: bool = False) -> DataFrame:
    """Flatten until no struct or array column is left.

    Each pass replaces every struct column by one column per field, named
    ``parent<sep>field`` and placed after the existing columns, and turns every
    array column into one row per element (other columns repeated).  A row whose
    array is NULL or empty disappears, unless ``keep_empty`` keeps it once with a
    NULL element.  Sibling arrays multiply.  Maps are left alone.  Names are
    quoted, so dots in field names are safe; a generated name that collides with
    an existing column raises ``ValueError``.

    The whole plan is a chain of ``select`` and ``explode`` with no shuffle.
    """
    explode = F.explode_outer if keep_empty else F.explode
    while True:
        fields = df.schema.fields
        structs = [f for f in fields if isinstance(f.dataType, StructType)]
        arrays = [f for f in fields if isinstance(f.dataType, ArrayType)]
        if not structs and not arrays:
            return df
        if structs:
            kept = [f.name for f in fields if not isinstance(f.dataType, StructType)]
            new_cols = []
            taken = set(kept)
            for f in structs:
                for child in f.dataType.fields:
                    name = f"{f.name}{sep}{child.name}"
                    if name in taken:
                        raise ValueError(f"flattened column name collides: {name}")
                    taken.add(name)
                    new_cols.append(F.col(f"{_quoted(f.name)}.{_quoted(child.name)}").alias(name))
            df = df.select(*[F.col(_quoted(c)) for c in kept], *new_cols)
        for f in arrays:
            df = df.select(
                *[
                    explode(F.col(_quoted(c))).alias(c) if c == f.name else F.col(_quoted(c))
                    for c in df.columns
                ]
            )
