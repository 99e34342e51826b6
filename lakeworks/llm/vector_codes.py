"""Compressing vectors to a few bytes each by product quantisation.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position.  Codebooks are learned by Lloyd's rounds: assign
every part, then move each entry to the mean of its parts.

Rounds after the first skip most comparisons.  Distances to the assigned entries are
stored, so a part whose entry did not move is compared with the moved entries only; its
stored distance already beats all others.  Parts whose entry moved are compared with the
whole codebook.  All figures are integers, so sums and distances are exact and do not
depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.storage import keep
from lakeworks.session import ship_package

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256


def whole_numbers(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled components rounded down, and which vectors they belong to.

    Left out are null and empty vectors and those with a null or non-finite component.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten()
    values = pc.fill_null(flat.cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    good = (sizes > 0) & (np.bincount(owner[~np.isfinite(values)], minlength=len(sizes)) == 0)
    lengths = set(sizes[good].tolist()) or {0}
    if len(lengths) > 1:
        raise ValueError("vectors differ in length")
    cells = np.floor(values[good[owner]] * scale)
    if len(cells) and np.abs(cells).max() >= 1 << 27:
        raise ValueError("components are too large for exact distances")
    return cells.astype("<i4").reshape(int(good.sum()), *lengths), np.flatnonzero(good)


def assign(cells: np.ndarray, codes: np.ndarray, distances: np.ndarray, codebooks: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of every part (rows, parts, length of a part).

    ``codes`` and ``distances`` are those before the entries in ``moved`` took their places
    in ``codebooks``.  Of equally near entries the first one counts.
    """
    codes, distances = codes.copy(), distances.copy()
    for part, (entries, changed) in enumerate(zip(codebooks, moved, strict=True)):
        lost = changed[codes[:, part]]
        for rows, rivals in ((np.flatnonzero(lost), np.arange(len(entries))), (np.flatnonzero(~lost), np.flatnonzero(changed))):
            if not len(rows):
                continue
            values = np.ascontiguousarray(cells[rows, part].T, dtype=np.int64)
            chosen, nearest = codes[rows, part], distances[rows, part]
            if len(rivals) == len(entries):
                chosen, nearest = np.full(len(rows), len(entries)), np.full(len(rows), np.iinfo(np.int64).max)
            for rival in rivals.tolist():
                distance = np.zeros(len(rows), dtype=np.int64)
                for value, center in zip(values, entries[rival].tolist(), strict=True):
                    distance += (value - center) ** 2
                better = (distance < nearest) | (distance == nearest) & (rival < chosen)
                chosen = np.where(better, rival, chosen)
                nearest = np.where(better, distance, nearest)
            codes[rows, part], distances[rows, part] = chosen, nearest
    return codes, distances


def _matrix(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), *shape)


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _assigned(rows: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """All rows with codes and distances brought up to date."""
    parts, _, length = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            cells = _matrix(columns["cells"], "<i4", parts, length)
            codes, distances = assign(cells, _matrix(columns["codes"], "u1", parts).astype(np.int64), _matrix(columns["distances"], "<i8", parts), codebooks, moved)
            columns |= {"codes": _rows(codes.astype("u1")), "distances": _rows(distances), "error": pa.array(distances.sum(axis=1))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(run, rows.schema)


def _means(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    parts, entries, length = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, length), dtype=np.int64), np.zeros(parts * entries, dtype=np.int64)
        for batch in batches:
            slot = (_matrix(batch.column(0), "u1", parts) + np.arange(parts) * entries).ravel()
            cells = _matrix(batch.column(1), "<i4", parts * length).reshape(-1, length)
            counts += np.bincount(slot, minlength=parts * entries)
            for i in range(length):
                sums[:, i] += np.bincount(slot, cells[:, i], parts * entries).astype(np.int64)
        used = np.flatnonzero(counts)
        for i in range(length):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), i)), pa.array(sums[used, i]), pa.array(counts[used])], ["slot", "place", "total", "parts"])

    totals = rows.select("codes", "cells").mapInArrow(run, "slot long, place long, total long, parts long").groupBy("slot", "place").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts"))
    means = codebooks.copy().reshape(parts * entries, length)
    for row in totals.collect():
        means[row["slot"], row["place"]] = row["total"] // row["parts"]
    return means.reshape(codebooks.shape)


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    kept_columns: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) to read them with.

    The table has ``id_column``, ``codes`` (binary, a byte per part), ``error`` (squared
    distance between the scaled vector and what its codes stand for) and ``kept_columns``.
    Vectors that are null or empty or hold a null or non-finite component are left out.
    Codebooks start as the vectors with the smallest ids (nulls last, equal ids by their
    components); with fewer vectors than ``entries`` they are smaller.  All vectors must
    have the same length, a multiple of ``parts``.  ``entries`` is 256 at most.
    """
    ship_package(vectors.sparkSession)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, rows = whole_numbers(batch.column(1), scale)
            kept = batch.take(pa.array(rows))
            blank = [pa.array([bytes(n)] * len(rows), pa.binary()) for n in (parts, 8 * parts)]
            columns = [kept.column(0), _rows(cells), *blank, pa.array(np.zeros(len(rows), dtype=np.int64)), *kept.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, names)

    source = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), *(F.col(c).alias(f"kept{i}") for i, c in enumerate(kept_columns)))
    others = [f"{field.name} {field.dataType.simpleString()}" for field in source.schema[2:]]
    names = ["id", "cells", "codes", "distances", "error", *source.columns[2:]]
    schema = ", ".join([f"id {source.schema[0].dataType.simpleString()}", "cells binary, codes binary, distances binary, error long", *others])
    rows = keep(source.mapInArrow(prepare, schema), "whole-vectors")

    first = [bytes(row["cells"]) for row in rows.orderBy(F.col("id").asc_nulls_last(), "cells").limit(entries).select("cells").collect()]
    codebooks = np.frombuffer(b"".join(first), dtype="<i4").astype(np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)
    moved = np.ones(codebooks.shape[:2], dtype=bool)
    for _ in range(rounds if first else 0):
        rows = keep(_assigned(rows, codebooks, moved), "assigned")
        means = _means(rows, codebooks)
        codebooks, moved = means, (means != codebooks).any(axis=2)
    coded = _assigned(rows, codebooks, moved) if first else rows
    return coded.select(F.col("id").alias(id_column), "codes", "error", *(F.col(f"kept{i}").alias(c) for i, c in enumerate(kept_columns))), codebooks


def approximate(codes: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The scaled vector that the codes of one vector stand for."""
    return codebooks[np.arange(len(codebooks)), np.frombuffer(codes, dtype="u1")].ravel()
