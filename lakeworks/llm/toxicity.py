"""Toxicity scores by FTRL-proximal logistic regression over hashed words.

A text has a feature for each word, pair of neighbouring words, and pair of words with
one word between them; features are hashed and count once per text.  FTRL-proximal
learning has a rate for each weight and leaves most weights at exactly zero, so the
model is small enough to travel with the scoring tasks.

Scores are calibrated: models that leave out a third of the examples score that third,
and a logistic curve is fitted to these scores, with the rare label given more weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakeworks.llm.words import mix, row_numbers, word_hashes
from lakeworks.session import ship_package

FEATURE_BITS = 20
#: Labelled texts to learn from, at most (to within a few per cent).
LABELLED_ROWS = 12_000
PASSES, FOLDS = 4, 3
RATE, RATE_OFFSET, L1 = 1.0, 1.0, 12.0
_PAIR, _SKIP = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_BATCH_ROWS = 250


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts and the row of each, repeats included."""
    words, splits = word_hashes(texts)
    rows = row_numbers(splits)
    hashes, owners = [words], [rows]
    for gap, salt in ((1, _PAIR), (2, _SKIP)):
        same = np.flatnonzero(rows[gap:] == rows[: len(rows) - gap]) if len(rows) > gap else np.zeros(0, dtype=np.int64)
        hashes.append(mix(words[same] * salt + words[same + gap]))
        owners.append(rows[same])
    return (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def distinct_features(texts: pa.Array) -> pa.Array:
    """The sorted distinct features of each text, as little-endian unsigned 32-bit integers."""
    found, rows = features(texts)
    keys = np.unique(rows << FEATURE_BITS | found)
    splits = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    found = (keys & ((1 << FEATURE_BITS) - 1)).astype("<u4")
    return pa.array([found[a:b].tobytes() for a, b in pairwise(splits)], pa.binary())


def stored_examples(rows: pa.Array) -> list[np.ndarray]:
    """The features of each row, as views of the Arrow data: thousands of examples take no memory besides it."""
    rows = rows.cast(pa.large_binary())
    offsets = np.frombuffer(rows.buffers()[1], dtype=np.int64)[rows.offset : rows.offset + len(rows) + 1] // 4
    values = np.frombuffer(rows.buffers()[2] or b"", dtype="<u4")
    return [values[a:b] for a, b in pairwise(offsets.tolist())]


def learn(examples: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, float]:
    """Weights and bias after ``PASSES`` passes over the examples, each an array of distinct features."""
    size = 1 << FEATURE_BITS
    z, n, z0, n0 = np.zeros(size), np.zeros(size), 0.0, 0.0

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((RATE_OFFSET + np.sqrt(n)) / RATE))

    for _ in range(PASSES):
        for found, y in zip(examples, labels, strict=True):
            x = found.astype(np.int64)
            w, w0 = weights(z[x], n[x]), -z0 / ((RATE_OFFSET + np.sqrt(n0)) / RATE)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + w0, -35, 35))) - y
            for_each, for_bias = (np.sqrt(n[x] + g * g) - np.sqrt(n[x])) / RATE, (np.sqrt(n0 + g * g) - np.sqrt(n0)) / RATE
            z[x] += g - for_each * w
            n[x] += g * g
            z0, n0 = z0 + g - for_bias * w0, n0 + g * g
    return weights(z, n), float(-z0 / ((RATE_OFFSET + np.sqrt(n0)) / RATE))


def calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw scores into log odds, by weighted logistic regression (Newton's method)."""
    toxic, clean = int(labels.sum()), int(len(labels) - labels.sum())
    goal = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
    weight = np.where(labels == 1, np.sqrt((clean + 1) / (toxic + 1)), 1.0)
    design = np.stack([scores, np.ones(len(scores))], axis=1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -35, 35)))
        slope = design.T @ (weight * (p - goal)) + 1e-3 * (found - [1.0, 0.0])
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        found = found - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(found[0]), 1e-3), float(found[1])


def fit(examples: list[np.ndarray], labels: list[int]) -> tuple[np.ndarray, float]:
    """Calibrated weights and bias."""
    raw = np.zeros(len(labels))
    for fold in range(FOLDS):
        rest = [i for i in range(len(labels)) if i % FOLDS != fold]
        weights, bias = learn([examples[i] for i in rest], [labels[i] for i in rest])
        for i in range(fold, len(labels), FOLDS):
            raw[i] = weights[examples[i]].sum() + bias
    slope, shift = calibration(raw, np.array(labels))
    weights, bias = learn(examples, labels)
    return weights * slope, bias * slope + shift


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from the labelled documents: features with a weight, their weights, and the bias.

    ``labels`` has ``id_column`` and ``label_column`` (0 or 1).  Rows without an id or
    label are left out; of several labels for one id the largest counts.  If there are
    more than ``LABELLED_ROWS`` labels, a hash of the id picks about as many.
    Without any labelled document, every score is 0.5.
    """
    ship_package(docs.sparkSession)
    labels = labels.select(id_column, F.col(label_column).cast("int").alias("label")).dropna().groupBy(id_column).agg(F.max("label").alias("label"))
    share = min(1.0, LABELLED_ROWS / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(id_column, text_column).join(F.broadcast(chosen), id_column).select(id_column, text_column, "label")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _BATCH_ROWS) for i in range(0, len(batch), _BATCH_ROWS)):
                yield pa.RecordBatch.from_arrays([part.column(0), distinct_features(part.column(1)), part.column(2)], ["id", "features", "label"])

    def learn_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, labels = [], []
        for batch in batches:
            examples += stored_examples(batch.column(0))
            labels += batch.column(1).to_pylist()
        if examples:
            weights, bias = fit(examples, labels)
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(weights[used], bias))], ["feature", "weight"])

    examples = rows.mapInArrow(extract, f"id {rows.schema[0].dataType.simpleString()}, features binary, label int")
    ordered = examples.repartition(1).sortWithinPartitions(F.xxhash64("id"), "features").select("features", "label")
    model = ordered.mapInArrow(learn_all, "feature long, weight double").toPandas()
    bias = model.loc[model.feature < 0, "weight"].sum()
    model = model[model.feature >= 0].sort_values("feature")
    return model.feature.to_numpy(), model.weight.to_numpy(), float(bias)


def score_texts(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Scores from 0 to 1; ``weights`` has an entry for every feature."""
    found, rows = features(texts)
    used = np.flatnonzero(weights[found])
    keys = np.unique(rows[used] << FEATURE_BITS | found[used])
    total = np.bincount(keys >> FEATURE_BITS, weights[keys & ((1 << FEATURE_BITS) - 1)], len(texts)) + bias
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every whole text; null and empty texts get that of no words.

    A column that is already named ``score_column`` is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(score_column)
    place = docs.columns.index(text_column)
    used, values, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[used] = values
        for batch in batches:
            for part in (batch.slice(i, _BATCH_ROWS) for i in range(0, len(batch), _BATCH_ROWS)):
                scores = score_texts(part.column(place), weights, bias)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, score_column])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(score_column, DoubleType())]))
