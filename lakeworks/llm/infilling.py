"""Rearranging texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and written with the middle
last.  Cuts fall between units: characters, words or lines.  To find a cut in a long text,
units and code points are counted in blocks of fixed size and summed in a Fenwick tree;
a descent by halving steps leads to the block of the cut, which alone is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Out of 100 texts, how many are rearranged, and how many of those start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
BLOCK = 1024
_BATCH_BYTES = 16 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Which bytes of a UTF-8 text begin a unit; what precedes the first word belongs to it."""
    if unit == "character":
        return data & 0xC0 != 0x80
    starts = np.zeros(len(data), dtype=bool)
    if unit == "word":
        starts[1:] = _SPACE[data[:-1]] & ~_SPACE[data[1:]]
        starts[: np.argmin(_SPACE[data]) + 1] = False
    elif unit == "line":
        starts[1:] = data[:-1] == 10
    else:
        raise ValueError(f"unknown unit {unit!r}")
    starts[:1] = True
    return starts


class BlockIndex:
    """Where each unit of a text begins, by a Fenwick tree over blocks of ``BLOCK`` bytes."""

    def __init__(self, text: bytes, unit: str = "character"):
        self.data = np.frombuffer(text, dtype=np.uint8)
        self.starts = unit_starts(self.data, unit)
        edges = np.arange(0, len(text), BLOCK)
        counts = [np.add.reduceat(x, edges, dtype=np.int64) if len(text) else edges for x in (self.starts, self.data & 0xC0 != 0x80)]
        sums = np.concatenate((np.zeros((1, 2), dtype=np.int64), np.cumsum(np.stack(counts, axis=1), axis=0)))
        self.units, self.points = sums[-1].tolist()
        at = np.arange(len(sums))
        self.tree = (sums - sums[at - (at & -at)]).tolist()

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points before the place that follows ``units`` units."""
        block = points = 0
        step = 1 << len(self.tree).bit_length()
        while step:
            below = block + step
            if below < len(self.tree) and self.tree[below][0] <= units:
                block = below
                units -= self.tree[below][0]
                points += self.tree[below][1]
            step >>= 1
        begin = block * BLOCK
        if begin >= len(self.data):
            return len(self.data), points
        inside = int(np.flatnonzero(self.starts[begin : begin + BLOCK])[units])
        return begin + inside, points + int(np.count_nonzero(self.data[begin : begin + inside] & 0xC0 != 0x80))


def rearrange(text: bytes, key: str, unit: str = "character") -> tuple[int, str, int | None, int | None, bytes]:
    """Number of units, form, code points of prefix and middle, and the text as written.

    All choices follow from the digest of ``key``.
    """
    index = BlockIndex(text, unit)
    digest = hashlib.sha256(key.encode()).digest()
    first, second, whether, form = (int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12))
    if not text or whether % 100 >= REARRANGED or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.units, "plain", None, None, text
    (a, before), (b, until) = map(index.cut, sorted((first % (index.units + 1), second % (index.units + 1))))
    prefix, middle, suffix = PREFIX.encode() + text[:a], MIDDLE.encode() + text[a:b], SUFFIX.encode() + text[b:]
    if form % 100 < SUFFIX_FIRST:
        return index.units, "spm", before, until - before, suffix + prefix + middle
    return index.units, "psm", before, until - before, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", unit: str = "character", seed: int = 1) -> DataFrame:
    """Every text, most of them with their middle moved to the end, one row per document.

    Returns ``id_column``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` (code
    points) and ``output``.  The form ``psm`` is prefix, suffix, middle, each after its
    mark; ``spm`` has the suffix first; ``plain`` is the text as it was, without counts.
    Empty texts (null is one) and texts that hold a mark stay plain.  The same id and seed
    always give the same cuts; rows with equal ids draw the same numbers, and a null id
    counts as an empty one.  Other columns play no part.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size, begin = [], 0, 0
            for i, (key, text) in enumerate(zip(batch.column(0), batch.column(1), strict=True)):
                name = key.as_py()
                rows.append(rearrange((text.as_py() or "").encode(), f"{seed}:{'' if name is None else name}", unit))
                size += len(rows[-1][-1])
                if size >= _BATCH_BYTES or i + 1 == len(batch):
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(rows)), *columns[:-1], columns[-1].cast(pa.string())], names)
                    rows, size, begin = [], 0, i + 1

    rows = docs.select(id_column, text_column)
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = [id_column, "n_units", "form", "prefix_chars", "middle_chars", "output"]
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that was rearranged."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
