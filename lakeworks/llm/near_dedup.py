"""Near-duplicate documents by weighted MinHash signatures.

A document is the bag of its five-word shingles; two documents are near duplicates
if the weighted Jaccard similarity of their bags is at least 0.8.

Signatures follow BagMinHash.  Each shingle owns Poisson processes of points in time,
one for each of the weight intervals [0, 1), [1, 2), [2, 4), [4, 8) and so on, with a
rate equal to the interval's width; every point also has a weight within its interval
and a signature component.  A bag in which the shingle occurs ``w`` times sees the
points whose weight is below ``w``, and each component keeps its first point.  Two
bags agree in a component with a probability equal to their weighted Jaccard
similarity.  Points later than a bag's last component needs are never drawn.

Bands of components bring similar bags together.  In each group of bags that share a
band, the most central bag is compared with the rest by exact multiset overlap, and bags
that are not yet connected go on to further comparisons, so a group of thousands of
copies costs about one comparison each and no link is lost.  Pairs whose sizes or parity
bits rule out enough similarity are not compared: each shingle flips one of 512 bits, so
two bags differ in at least as many shingles as bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.components import components
from lakeworks.llm.skew import by_key
from lakeworks.llm.storage import keep
from lakeworks.llm.words import mix, row_numbers, word_hashes
from lakeworks.session import ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With these, two bags of similarity 0.8 share no band in about 7 of a million cases.
BANDS, BAND_SIZE = 30, 5
_PARITY = [f"parity{i}" for i in range(8)]
_BATCH_ROWS = 250
_SALT = np.uint64(0xA0761D6478BD642F)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles and the row of each, in order of rows.

    A text of one to four words has one shingle with all its words.
    """
    words, splits = word_hashes(texts)
    rows = row_numbers(splits)
    left = np.repeat(splits[1:], np.diff(splits)) - np.arange(len(words))
    out = np.zeros(len(words), dtype=np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        here = left > i
        out[here] = mix(out[here] * _SALT + words[np.flatnonzero(here) + i])
    first = np.zeros(len(words), dtype=bool)
    first[splits[:-1][np.diff(splits) > 0]] = True
    chosen = (left >= SHINGLE_WORDS) | first
    return out[chosen], rows[chosen]


def _exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)


def signatures(elements: np.ndarray, weights: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures of ``n_rows`` bags, one row of ``size`` values each.

    Entry i says that element ``elements[i]`` occurs ``weights[i]`` times in bag
    ``rows[i]``.  A value is the time of a component's first point; empty bags have
    infinity throughout.
    """
    out = np.full((n_rows, size), np.inf)
    total = np.bincount(rows, weights, n_rows)
    pending, slack = total > 0, 3.0
    while pending.any():
        limit = np.where(pending, size * (np.log(size) + slack) / np.maximum(total, 1), -1.0)
        out[pending] = np.inf
        low = np.zeros(len(rows), dtype=np.int64)
        width = np.ones(len(rows), dtype=np.int64)
        use = pending[rows]
        element, weight, row = elements[use], weights[use], rows[use]
        low, width = low[use], width[use]
        while len(element):
            _draw(out, limit, mix(element ^ mix(width.astype(np.uint64) + low.astype(np.uint64) * _SALT)), weight, row, low, width)
            low, width = low + width, np.where(low == 0, 1, width * 2)
            more = weight > low
            element, weight, row, low, width = element[more], weight[more], row[more], low[more], width[more]
        pending &= ~(out.max(axis=1) <= limit)
        slack += 4.0
    return out


def _draw(out: np.ndarray, limit: np.ndarray, state: np.ndarray, weight: np.ndarray, row: np.ndarray, low: np.ndarray, width: np.ndarray) -> None:
    """Run one process for each entry until its bag's limit; keep the first times in ``out``."""
    size = np.uint64(out.shape[1])
    flat = out.reshape(-1)
    time = np.zeros(len(state))
    while len(state):
        time = time + _exponential(state) / width
        alive = time <= limit[row]
        state, time, weight, row, low, width = (x[alive] for x in (state, time, weight, row, low, width))
        mark = mix(state + _SALT)
        seen = low + ((mark >> np.uint64(32)).astype(np.int64) % width) < weight
        place = row[seen] * int(size) + ((mark[seen] & np.uint64(0xFFFFFFFF)) % size).astype(np.int64)
        np.minimum.at(flat, place, time[seen])
        state = mix(state ^ np.uint64(0x5851F42D4C957F2D))


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row."""
    values = signature.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(signature), BANDS, BAND_SIZE)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2])
    for i in range(BAND_SIZE):
        keys = mix(keys * _SALT + values[:, :, i])
    return keys.view(np.int64)


def _parity(elements: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Per row, 512 bits in eight 64-bit values; each element flips the bit that its hash names."""
    size = 64 * len(_PARITY)
    flips = np.bincount(rows * size + (elements % np.uint64(size)).astype(np.int64), minlength=n_rows * size)
    return np.packbits((flips & 1).astype(np.uint8).reshape(n_rows, size), axis=1).view("<i8")


def _sketch_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Per row: id of its bag, band keys, parity bits, and the bag as sorted 32-bit shingle hashes."""
    hashes, rows = shingles(texts)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(hashes)))
    repeat = (np.arange(len(hashes)) - np.repeat(at, counts)).astype(np.uint64)
    ids = np.zeros(len(texts), dtype=np.uint64)
    np.add.at(ids, rows[at], mix(hashes[at] + counts.astype(np.uint64) * _SALT))
    signature = signatures(hashes[at], counts, rows[at], len(texts), BANDS * BAND_SIZE)
    short = (hashes >> np.uint64(32)).astype("<u4")
    splits = np.searchsorted(rows, np.arange(len(texts) + 1))
    return mix(ids).view(np.int64), _band_keys(signature), _parity(mix(hashes + repeat * _SALT), rows, len(texts)), [short[a:b].tobytes() for a, b in zip(splits[:-1], splits[1:], strict=True)]


_SKETCH = {"bag_id": "long", "n": "long"} | dict.fromkeys(_PARITY, "long") | {"bands": "array<long>", "bag": "binary"}


def sketch(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id_column`` and the sketch of every document: ``bag_id``, ``n`` (shingles), parity bits, ``bands`` and ``bag``.

    Bags that are equal have equal ids.  Documents without words have null sketches.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _BATCH_ROWS) for i in range(0, len(batch), _BATCH_ROWS)):
                bag_ids, keys, bits, bags = _sketch_texts(part.column(1))
                empty = np.array([not bag for bag in bags], dtype=bool)
                bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.reshape(-1)))
                sizes = pa.array([len(bag) // 4 for bag in bags], pa.int64())
                columns = [part.column(0), pa.array(bag_ids, mask=empty), sizes, *(pa.array(x) for x in bits.T.copy()), bands, pa.array(bags, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [id_column, *_SKETCH])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, " + ", ".join(f"{k} {v}" for k, v in _SKETCH.items()))


def multiset_jaccard(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two bags, each a sorted array with repeats."""
    x, y = np.frombuffer(a, dtype="<u4"), np.frombuffer(b, dtype="<u4")
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return 0.0
    (u, n), (v, m) = np.unique(x, return_counts=True), np.unique(y, return_counts=True)
    _, i, j = np.intersect1d(u, v, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / (len(x) + len(y) - shared)


def _verified(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of bags that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [multiset_jaccard(a.as_py(), b.as_py()) >= SIMILARITY for a, b in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    left, right = (bags.select(F.col("bag_id").alias(x), F.col("bag").alias(f"bag_{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "bag_a", "bag_b").mapInArrow(run, "a long, b long")


def _pivots(members: DataFrame, n: int) -> DataFrame:
    """The ``n`` most central members ``b`` of each band, with all bands that each leads now and those it has left."""
    rank = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("weight"), "a"))
    first = members.withColumn("rank", rank).where(F.col("rank") <= n)
    leads = first.groupBy("a").agg(F.collect_set("band").alias("leads"))
    stays = members.groupBy("a").agg(F.collect_set("band").alias("stays"))
    names = {"band": "in_band", "a": "b", "component": "of", "n": "m", "weight": "other_weight"} | {x: f"other_{x}" for x in _PARITY}
    return first.join(leads, "a").join(stays, "a").select(*(F.col(x).alias(y) for x, y in names.items()), "leads", F.array_except("bands", "stays").alias("left"))


#: Whether a member ``a`` has to be compared with a pivot ``b`` of its band.  Of two bags the
#: more central one is the pivot, and of all bands that bring them together only one counts:
#: the least that ``b`` leads now, if ``b`` has not met ``a`` in a band that it has left.
_WORTH_COMPARING = f"""
    component != of AND (other_weight > weight OR other_weight = weight AND b < a)
    AND least(n, m) >= {SIMILARITY} * greatest(n, m)
    AND {" + ".join(f"bit_count({x} ^ other_{x})" for x in _PARITY)} <= (n + m) * {(1 - SIMILARITY) / (1 + SIMILARITY)} + 0.001
    AND band = array_min(array_intersect(bands, leads)) AND NOT arrays_overlap(bands, left)
"""


def similar_bags(sketches: DataFrame) -> DataFrame | None:
    """Components of similar bags: ``node`` and ``component``, without bags that stand alone or are the smallest.

    In each pass, the most central bags of a group (the pivots) are compared with all
    members that are not yet connected to them, and then leave the group.  A bag is
    central if it shares its bands with many others, as the source of copies does.
    Groups in which all members are connected are done.  The first pass has one pivot
    in each group and each further pass 16 times as many, so that even a group
    without any similar bags is done after few passes.
    """
    known = sketches.where("bag_id IS NOT NULL")
    distinct = known.groupBy("bag_id").agg(F.first("bands").alias("bands"))
    bands = distinct.select(F.explode("bands").alias("band"), F.col("bag_id").alias("a"))
    shared = by_key(bands, "band", F.count("*").alias("size")).where("size > 1")
    members = keep(bands.join(shared, "band"), "bands")
    traits = ["n", *_PARITY]
    weights = members.groupBy("a").agg(F.sum("size").alias("weight"), F.collect_set("band").alias("bands"))
    profile = known.groupBy(F.col("bag_id").alias("a")).agg(*(F.first(x).alias(x) for x in traits)).join(weights, "a")
    members = keep(members.drop("size").join(profile, "a").withColumn("component", F.col("a")), "members")
    bags = keep(known.groupBy("bag_id").agg(F.first("bag").alias("bag")).join(weights.select(F.col("a").alias("bag_id")), "bag_id", "left_semi"), "bags")
    found, pivots = None, 1
    while not members.isEmpty():
        first = keep(_pivots(members, pivots), "pivots")
        pairs = members.join(first, (members["band"] == first["in_band"]) & F.expr(_WORTH_COMPARING)).select("a", "b")
        links = keep(_verified(pairs, bags), "similar")
        rest = members.join(first.select(F.col("in_band").alias("band"), F.col("b").alias("a")), ["band", "a"], "left_anti")
        if not links.isEmpty():
            if found is not None:
                links = links.unionAll(found.select(F.col("node").alias("a"), F.col("component").alias("b")))
            found = components(links)
            rest = rest.drop("component").join(found.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
        unsettled = by_key(rest, "band", F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
        members = keep(rest.join(unsettled, "band"), "members")
        pivots *= 16
    return found


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column`` and ``class_id``, the smallest id among its near duplicates.

    Classes are connected components: a document belongs to the class of any document
    that it resembles.  A document without words (null, empty, white space) is a class
    of its own.  A null id counts as larger than any other.  Other columns of ``docs``
    play no part.
    """
    sketches = keep(sketch(docs, id_column, text_column), "sketches")
    found = similar_bags(sketches)
    rows = sketches.select(id_column, "bag_id")
    if found is None:
        classed = rows.withColumn("bag_class", F.col("bag_id"))
    else:
        classed = rows.join(found.withColumnRenamed("node", "bag_id"), "bag_id", "left").withColumn("bag_class", F.coalesce("component", "bag_id"))
    classes = by_key(classed.where("bag_class IS NOT NULL"), "bag_class", F.min(id_column).alias("class_id"))
    return classed.join(classes, "bag_class", "left").select(id_column, F.when(F.col("bag_class").isNull(), F.col(id_column)).otherwise(F.col("class_id")).alias("class_id"))
