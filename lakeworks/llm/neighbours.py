"""Nearest neighbours by a forest of random-projection trees.

Each tree sends a vector left or right at every level by comparing its projection on a
random direction with a threshold; a tree has one direction per level and one
threshold per node, the median of a sample, so even deep trees are small.  All vectors
are indexed.  A query searches all trees at once: one priority queue holds the branches
not taken, nearest first by how far the query is from their thresholds, until enough
leaves are visited.  How many are enough is measured on the sample against brute force:
few where vectors form groups, many where they are spread evenly in all directions.
A query whose leaves are nearly empty goes on until they hold enough other rows.
Candidates from these leaves are ranked by exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.storage import keep
from lakeworks.session import ship_package

TREES = 4
LEAF_ROWS = 256
#: Share of true neighbours that the visited leaves must hold in the sample.
RECALL = 0.96
MEASURED_QUERIES = 150
#: Vectors that thresholds are taken from, at most (to within a few per cent).
SAMPLE_ROWS = 50_000
#: Vectors or queries of one leaf that meet in a task.
BLOCK_ROWS = 20_000
#: Scores of queries with all vectors of their block that a task holds at a time.
SCORES = 100_000


@dataclass
class Forest:
    """``directions`` by tree and level; ``thresholds`` by tree and node, with the children of node i at 2i+1 and 2i+2."""

    directions: np.ndarray
    thresholds: np.ndarray

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        trees = np.arange(len(self.directions))
        node = np.zeros((len(vectors), len(trees)), dtype=np.int64)
        for level in range(self.depth):
            node = 2 * node + 1 + (vectors @ self.directions[:, level].T > self.thresholds[trees, node])
        return node - (2**self.depth - 1) + trees * 2**self.depth

    def search(self, vector: np.ndarray, visited: int, sizes: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The leaves to visit for one query, nearest first: ``visited``, or more until those of one tree hold ``rows`` rows by ``sizes``."""
        place = self.directions @ vector
        queue = [(0.0, tree, 0, 0) for tree in range(len(place))]
        found: list[int] = []
        held = [0] * len(place)
        while queue and (len(found) < visited or max(held) < rows):
            far, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                gap = place[tree, level] - self.thresholds[tree, node]
                heapq.heappush(queue, (far + gap * gap, tree, level + 1, 2 * node + 1 + (gap <= 0)))
                node, level = 2 * node + 1 + int(gap > 0), level + 1
            found.append(int(node) - (2**self.depth - 1) + tree * 2**self.depth)
            held[tree] += 0 if sizes is None else int(sizes[found[-1]])
        return found


def grow(sample: np.ndarray, rows: int, seed: int = 7) -> Forest:
    """A forest for ``rows`` vectors, with thresholds from a sample of them."""
    depth = max(0, int(np.ceil(np.log2(max(rows, 1) / LEAF_ROWS))))
    depth = min(depth, int(np.log2(max(len(sample) // 8, 1))))
    directions = np.random.default_rng(seed).standard_normal((TREES, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    thresholds = np.zeros((TREES, 2**depth - 1))
    for tree in range(TREES):
        node = np.zeros(len(sample), dtype=np.int64)
        for level in range(depth):
            place = sample @ directions[tree, level]
            order = np.lexsort((place, node))
            first = 2**level - 1
            cuts = np.searchsorted(node[order], np.arange(first, 2 * first + 2))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    thresholds[tree, first + i] = place[order[(a + b - 1) // 2]]
            node = 2 * node + 1 + (place > thresholds[tree, node])
    return Forest(directions, thresholds)


def leaves_to_visit(forest: Forest, sample: np.ndarray, k: int) -> int:
    """How many leaves a query has to visit for ``RECALL``, by brute force over the sample."""
    leaves, needed = forest.leaves(sample), []
    order = np.zeros(TREES * 2**forest.depth, dtype=np.int64)
    for i in range(0, len(sample), max(1, len(sample) // MEASURED_QUERIES)):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        order[forest.search(sample[i], len(order))] = np.arange(1, len(order) + 1)
        needed += order[leaves[np.argsort(-scores)[:k]]].min(axis=1).tolist()
    return int(np.quantile(needed, RECALL)) + 1 if needed else 1


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def best_of(questions: np.ndarray, own: np.ndarray, vectors: np.ndarray, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best ids for each question: the question, the id's place and the cosine of each, best first.

    ``places`` has the place of each vector's id, in order, and ``own`` that of each question's
    own id, which does not count (-1 if it has none).  A matrix product, which may round
    equal vectors differently, picks the candidates; only theirs are the exact cosines.
    """
    rough = questions @ vectors.T
    rough[own[:, None] == places] = -np.inf
    by_id = np.maximum.reduceat(rough, np.flatnonzero(np.diff(places, prepend=-1)), axis=1)
    least = np.partition(by_id, -k, axis=1)[:, -k:].min(axis=1, keepdims=True) if by_id.shape[1] > k else -np.inf
    rounding = 4 * vectors.shape[1] * np.finfo(float).eps
    at, row = np.nonzero((rough >= least - rounding) & (rough > -np.inf))
    score = np.zeros(len(at))
    for i in range(0, len(at), 2000):
        part = slice(i, i + 2000)
        score[part] = (vectors[row[part]] * questions[at[part]]).sum(axis=1)
    place = places[row]
    first = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(place, prepend=-1))
    at, place, score = at[first], place[first], np.maximum.reduceat(score, first) if len(first) else score
    order = np.lexsort((place, -score, at))[np.arange(len(at)) - np.searchsorted(at, at) < k]
    return at[order], place[order], score[order]


def nearest(rows: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each query row, by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``id_column`` and ``score`` (cosine in double
    precision); ties go to the smaller id.  A query's candidates are all rows with another
    id.  Vectors that are null, zero, or have null or non-finite components take no part,
    nor do rows without an id; all others must have the same length.  Of rows an id, the nearest counts.  Only a query with fewer than ``k`` candidates in the whole
    table gets fewer rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.where(F.col(id_column).isNotNull() & usable(F.col(vector_column))).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")
    )
    total = rows.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").toArrow()["vector"].combine_chunks()
    sample = _unit(_matrix(sample)) if len(sample) else np.zeros((0, 1))
    forest = grow(sample, total)
    visited = leaves_to_visit(forest, sample, k)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                leaves = pa.array(forest.leaves(_unit(_matrix(part.column(1)))).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), leaves], ["id", "leaves"])

    # Each id counts once in a tree, so that rows which repeat an id do not pass for more candidates.
    settled = rows.mapInArrow(settle, f"id {rows.schema['id'].dataType.simpleString()}, leaves array<long>").groupBy("id").agg(F.min("leaves").alias("leaves"))
    sizes_of = np.zeros(TREES * 2**forest.depth, dtype=np.int64)
    for leaf, n in settled.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        sizes_of[leaf] = n

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
                unit = _unit(_matrix(part.column(1)))
                leaves = forest.leaves(unit)
                at, leaf, query = np.repeat(np.arange(len(part)), TREES), leaves.reshape(-1), np.zeros(leaves.size, dtype=bool)
                asked = np.flatnonzero(part.column(2).to_numpy(zero_copy_only=False))
                probes = [forest.search(unit[i], visited, sizes_of, k + 1) for i in asked]
                at = np.concatenate([at, np.repeat(asked, [len(x) for x in probes]).astype(np.int64)])
                leaf = np.concatenate([leaf, *(np.array(x, dtype=np.int64) for x in probes)])
                query = np.concatenate([query, np.ones(len(leaf) - len(query), dtype=bool)])
                for i in range(0, len(at), 10_000):
                    chosen = part.take(pa.array(at[i : i + 10_000]))
                    yield pa.RecordBatch.from_arrays([pa.array(leaf[i : i + 10_000]), chosen.column(0), chosen.column(1), pa.array(query[i : i + 10_000])], ["leaf", "id", "vector", "query"])

    key, kind = (rows.schema[x].dataType.simpleString() for x in ("id", "vector"))
    placed = keep(rows.mapInArrow(place, f"leaf long, id {key}, vector {kind}, query boolean"), "placed")
    sizes = placed.groupBy("leaf").agg(F.count_if(~F.col("query")).alias("n"), F.count_if("query").alias("q"))
    blocks = sizes.where("n > 0 AND q > 0").select("leaf", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("row_blocks"), F.ceil(F.col("q") / BLOCK_ROWS).cast("int").alias("query_blocks"))
    dealt = placed.join(blocks, "leaf")
    own, other = F.pmod(F.xxhash64("id", F.lit(1)), F.when(F.col("query"), F.col("query_blocks")).otherwise(F.col("row_blocks"))), F.when(F.col("query"), F.col("row_blocks")).otherwise(F.col("query_blocks"))
    dealt = dealt.withColumn("own", own.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
    block = F.when(F.col("query"), F.struct(F.col("other").alias("r"), F.col("own").alias("q"))).otherwise(F.struct(F.col("own").alias("r"), F.col("other").alias("q")))

    def rank(table: pa.Table) -> pa.Table:
        asked = table.filter(table["query"]).combine_chunks()
        there = table.filter(pc.invert(table["query"])).sort_by("id").combine_chunks()
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        if len(asked) and len(there):
            _, first, places = np.unique(there["id"].to_numpy(), return_index=True, return_inverse=True)
            own = pc.fill_null(pc.index_in(asked["id"], there["id"].take(first).combine_chunks()), -1).to_numpy()
            vectors, questions = (_unit(_matrix(x["vector"].combine_chunks())) for x in (there, asked))
            some = max(1, SCORES // len(vectors))
            for i in range(0, len(questions), some):
                at, place, score = best_of(questions[i : i + some], own[i : i + some], vectors, places, k)
                found.append((at + i, first[place], score))
        at, row, score = map(np.concatenate, zip(*found, strict=True))
        return pa.table({"query_id": asked["id"].take(at), "id": there["id"].take(row), "score": score})

    grouped = dealt.withColumn("block", block).select("leaf", "block", "id", "vector", "query").groupBy("leaf", "block")
    found = grouped.applyInArrow(rank, f"query_id {key}, id {key}, score double").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
