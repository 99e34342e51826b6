"""Projections, filters and cleaning steps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from lakeworks.functions.colutil import as_col
from lakeworks.functions.scalar import round_half_even


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the named columns; a name that is not present is ignored."""
    return df.drop(*cols)


def drop_column_range(df: DataFrame, start: int, stop: int) -> DataFrame:
    """Drop the columns at 0-based positions ``start`` (inclusive) to ``stop`` (exclusive)."""
    return df.drop(*df.columns[start:stop])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are not present are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose ``col`` is one of ``values``.

    ``values`` may be a Python collection (cast to the column's type, repeats
    ignored) or a one-column DataFrame, which becomes a left-semi join so that
    membership never duplicates rows.
    """
    if isinstance(values, DataFrame):
        name = values.columns[0]
        keys = values.select(F.col(name).alias(col)).where(F.col(col).isNotNull())
        return df.join(keys, on=col, how="left_semi")
    dtype = df.schema[col].dataType
    distinct = list(dict.fromkeys(values))
    return df.where(F.col(col).isin([F.lit(v).cast(dtype) for v in distinct]))


def lookup(df: DataFrame, **keys) -> DataFrame:
    """Rows matching every ``column == value`` pair."""
    cond: Column = F.lit(True)
    for name, value in keys.items():
        cond = cond & (F.col(name) == F.lit(value).cast(df.schema[name].dataType))
    return df.where(cond)


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop a row when any (of the ``subset``) value is missing."""
    return df.na.drop(how="any", subset=subset)


def nan_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in floating-point columns, so aggregates skip it."""
    names = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in names})


def is_missing(c) -> Column:
    """NULL, or NaN for a floating-point column."""
    col = as_col(c)
    return col.isNull() | F.isnan(col)


def impute_mean(df: DataFrame, col: str, digits: int = 1) -> DataFrame:
    """Fill NULL or NaN in ``col`` with the overall mean of the present values,
    rounded half to even at ``digits`` decimals.

    The mean is a one-row aggregate evaluated once as a scalar subquery, so the
    input is scanned twice but never shuffled.
    """
    present = F.when(~is_missing(col), F.col(col))
    mean = df.agg(round_half_even(F.avg(present), digits)).scalar()
    return df.withColumn(col, F.when(is_missing(col), mean).otherwise(F.col(col)))


def parse_whole_json(text: Column) -> Column:
    """``text`` as a variant if it is one JSON value from end to end, else NULL.

    The parser ignores what follows a value, so the text is put into an array with
    its own hash after it: only a whole value leaves the hash as the second element.
    """
    mark = F.md5(text.cast("binary"))
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))), "$", "array<variant>")
    whole = (F.array_size(both) == 2) & (F.try_variant_get(F.get(both, 1), "$", "string") == mark)
    return F.when(whole, F.get(both, 0))


def classify_payloads(df: DataFrame, status: str = "http_status", body: str = "body") -> DataFrame:
    """Label HTTP responses: ``http_error``, ``bad_json``, ``not_a_list``, ``empty`` or ``ok``.

    Adds ``outcome`` and ``n_statements`` (array length for ``ok`` and ``empty``).
    The body must be one JSON value as a whole; surrounding white space is allowed.
    """
    parsed = parse_whole_json(F.col(body))
    kind = F.schema_of_variant(parsed)
    length = F.array_size(F.try_variant_get(parsed, "$", "array<variant>"))
    outcome = (
        F.when(F.col(status) != 200, F.lit("http_error"))
        .when(F.col(body).isNull() | (F.trim(F.col(body)) == "") | parsed.isNull(), F.lit("bad_json"))
        .when(~kind.startswith("ARRAY"), F.lit("not_a_list"))
        .when(length == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("outcome", outcome).withColumn(
        "n_statements",
        F.when(F.col("outcome").isin("ok", "empty"), length.cast("int")),
    )
