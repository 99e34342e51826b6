"""Finding passages of benchmark items in documents, so that tests stay unseen in training.

Items and documents are normalised to words: runs of ASCII letters (A to Z count as
lower case), digits and all other characters beyond ASCII.  One Aho-Corasick automaton
holds every run of ``WINDOW`` words of every item, and each document passes through it
once.  What it finds is mapped back to code points of the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeworks.llm.storage import keep
from lakeworks.session import ship_package

#: Words that an item and a document must share in a row.
WINDOW = 10
#: Windows in one automaton; a larger set of items takes several passes over the documents.
WINDOWS_PER_PASS = 200_000
_SLICE = 1 << 20

_NORMAL = bytearray(b" " * 128) + bytes(range(128, 256))
for _byte in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _NORMAL[_byte] = _byte
_NORMAL[65:91] = _NORMAL[97:123]

#: First word, word after the last one, and the same in code points.
Passage = tuple[int, int, int, int]
PASSAGES = "array<struct<first_word:long,end_word:long,start:long,end:long>>"


def normalize(text: str | None) -> bytes:
    """The text in UTF-8 with every byte that belongs to no word as a space; its length stays."""
    return (text or "").encode().translate(_NORMAL)


def _slices(normal: bytes) -> Iterator[bytes]:
    """Parts of about a megabyte that end between words."""
    begin = 0
    while begin < len(normal):
        end = normal.find(b" ", begin + _SLICE)
        end = len(normal) if end < 0 else end
        yield normal[begin:end]
        begin = end


class PassageFinder:
    """An automaton over windows of words, each with the items that contain it."""

    def __init__(self, windows: Iterable[tuple[bytes, int]]):
        self.words: dict[bytes, int] = {}
        items: dict[tuple[int, ...], set[int]] = defaultdict(set)
        for window, item in windows:
            items[tuple([self.words.setdefault(w, len(self.words) + 1) for w in window.split()])].add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, found in items.items():
            self.automaton.add_word(window, (len(window), found))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[Passage], set[int]]:
        """Number of words, passages in order without overlap, and items they come from."""
        normal = normalize(text)
        n_words, spans, items = 0, [], set()
        search = self.automaton.iter(()) if len(self.automaton) else None
        for part in _slices(normal):
            words = part.split()
            n_words += len(words)
            if search is None:
                continue
            search.set(tuple(map(self.words.get, words, repeat(0))), False)
            for last, (length, found) in search:
                items |= found
                first, end = last + 1 - length, last + 1
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, end))
        return n_words, _locate(normal, spans), items


def _locate(normal: bytes, spans: list[tuple[int, int]]) -> list[Passage]:
    """Add the code points at which spans of words start and end."""
    if not spans:
        return []
    begin, finish = np.array(spans).T
    start, end = np.zeros(len(spans), dtype=np.int64), np.zeros(len(spans), dtype=np.int64)
    words = points = 0
    for part in _slices(normal):
        data = np.frombuffer(part, dtype=np.uint8)
        inside = np.concatenate(([False], data != 32, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        before = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80))) + points
        for wanted, out, edge in ((begin, start, edges[::2]), (finish - 1, end, edges[1::2])):
            here = np.flatnonzero((wanted >= words) & (wanted < words + len(edge)))
            out[here] = before[edge[wanted[here] - words]]
        words, points = words + len(edges) // 2, int(before[-1])
    return list(zip(begin.tolist(), finish.tolist(), start.tolist(), end.tolist(), strict=True))


def join_passages(passages: Iterable[Passage]) -> list[Passage]:
    """Passages in order, with those that overlap or touch made one."""
    out: list[Passage] = []
    for passage in sorted(passages):
        if out and passage[0] <= out[-1][1]:
            first, end, start, stop = out[-1]
            out[-1] = (first, max(end, passage[1]), start, max(stop, passage[3]))
        else:
            out.append(passage)
    return out


def item_windows(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Distinct ``item`` and ``window`` (words joined by spaces, binary); a shorter item is one window."""
    ship_package(items.sparkSession)
    rows = items.select(id_column, text_column)
    id_type = to_arrow_type(rows.schema[0].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                words = normalize(text.as_py()).split()
                last = max(1, len(words) - WINDOW + 1) if words else 0
                for begin in range(0, last, 10_000):
                    windows = [b" ".join(words[i : i + WINDOW]) for i in range(begin, min(begin + 10_000, last))]
                    yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(windows), id_type), pa.array(windows, pa.binary())], ["item", "window"])

    return rows.mapInArrow(run, f"item {rows.schema[0].dataType.simpleString()}, window binary").distinct()


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Passages that documents share with benchmark items, one row per document.

    Returns ``id_column``, ``n_words``, ``passages`` (words and code points, ends
    exclusive, in order without overlap) and ``item_ids`` (sorted, each once).  A passage
    is made of runs of ``WINDOW`` words that occur in an item; an item with fewer words
    must occur whole.  Null texts have no words.  Items without an id are looked for but
    not listed.  Other columns play no part.
    """
    spark = docs.sparkSession
    windows = keep(item_windows(items, item_column, item_text_column), "windows")
    passes = max(1, math.ceil(windows.count() / WINDOWS_PER_PASS))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    item_type = windows.schema["item"].dataType
    rows = rows.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(PASSAGES).alias("passages"), F.array().cast(f"array<{item_type.simpleString()}>").alias("item_ids"))
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("item", "window"), F.lit(passes)) == i).collect()
        names = sorted({row["item"] for row in part if row["item"] is not None})
        number = {name: k for k, name in enumerate(names)} | {None: -1}
        shared = spark.sparkContext.broadcast(([(bytes(row["window"]), number[row["item"]]) for row in part], names))
        if i + 1 < passes:
            rows = keep(_scan(rows, shared, rows.columns), "scanned")
    return _scan(rows, shared, ["id", "n_words", "passages", "item_ids"]).withColumnRenamed("id", id_column)


def _scan(rows: DataFrame, shared: Broadcast, returned: list[str]) -> DataFrame:
    """Pass all texts through one automaton and add what it finds to the earlier findings."""
    types = [to_arrow_type(field.dataType) for field in rows.schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, names = shared.value
        finder = PassageFinder(windows)
        for batch in batches:
            counts, passages, item_ids = [], [], []
            for text, earlier, known in zip(batch.column(1), batch.column(3), batch.column(4), strict=True):
                n_words, found, items = finder.find(text.as_py())
                if found and len(earlier):
                    found = join_passages([*found, *(tuple(x.values()) for x in earlier.as_py())])
                counts.append(n_words)
                passages.append([dict(zip(("first_word", "end_word", "start", "end"), x, strict=True)) for x in found] if found else earlier.as_py())
                item_ids.append(sorted({names[k] for k in items if k >= 0} | set(known.as_py())))
            columns = [pa.array(counts, types[2]), pa.array(passages, types[3]), pa.array(item_ids, types[4])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], batch.schema.names).select(returned)

    return rows.mapInArrow(run, rows.select(returned).schema)
