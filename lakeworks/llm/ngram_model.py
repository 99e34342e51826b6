"""Scoring texts with an interpolated, modified Kneser-Ney trigram model.

Counts are gathered in Spark and stored as sorted arrays of 64-bit keys, split by
ranges of keys into files of the shared folder.  The numbers of pairs and triples are
joined to the texts that need them: each batch of texts sends its different pairs and
the words after them to the tasks of their ranges, and gets counts back.  A task maps
the files of its own ranges into memory, so no machine has to hold or read the whole
model.  Only the files of single words are mapped everywhere.  The vocabulary has no
cut-off and the model grows with the corpus.

Tokens are words (runs without ASCII white space, A to Z in lower case) and one end
after each text, which also precedes the first word.  A text's first token is judged by
this end alone and every other by the two tokens before it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from urllib.parse import urlparse
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lakeworks.llm.storage import brief_shuffles, keep, new_folder
from lakeworks.llm.words import word_hashes
from lakeworks.session import ship_package

#: Tokens that a task gathers before it counts them or looks them up together.
GATHERED = 1_500_000
#: Tokens of texts that are scored together.
SCORED = 500_000
#: Parts of a table that are scored one after another, so that shuffle files take less room at a time.
PASSES = 5
_END_WORD = np.uint64(0)
_FACTORS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
#: Stands for the word after a text's last pair; numbers of words are smaller.
_NONE = np.uint64(0xFFFFFFFF)


def shared_path(uri: str) -> str:
    """The local path of a folder that all machines mount; other stores can't be mapped into memory."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped models need a mounted shared folder, not {uri}")
    return parts.path


def _save(path: str, values: np.ndarray) -> None:
    """Write an array so that readers and repeated tasks see a whole file or none."""
    part = f"{path}.{uuid.uuid4().hex}"
    values.tofile(part)
    os.replace(part, path)


def _map(path: str, kind: str) -> np.ndarray:
    return np.memmap(path, dtype=kind, mode="r") if os.path.getsize(path) else np.zeros(0, dtype=kind)


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones, and so on: zeros lie together and take little room when compressed."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True) if planes else b""


def _joined(packed: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True) if packed else b""
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _steps(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys by their distances."""
    return _planes(np.diff(keys.astype("<u8", copy=False), prepend=np.uint64(0)))


def _walked(steps: bytes) -> np.ndarray:
    return np.cumsum(_joined(steps, "<u8"), dtype=np.uint64)


class _Counts:
    """Counts in a file, one byte each; the few from 255 on have their places and values in two more files."""

    def __init__(self, path: str):
        self.low, self.at, self.high = (_map(f"{path}.{name}", kind) for name, kind in (("low", "u1"), ("at", "<i8"), ("high", "<i8")))

    @staticmethod
    def save(path: str, values: np.ndarray) -> None:
        at = np.flatnonzero(values >= 255)
        _save(f"{path}.low", np.minimum(values, 255).astype("u1"))
        _save(f"{path}.at", at.astype("<i8"))
        _save(f"{path}.high", values[at].astype("<i8"))

    def take(self, at: np.ndarray) -> np.ndarray:
        found = self.low[at].astype(np.int64)
        large = found == 255
        if large.any():
            found[large] = self.high[np.searchsorted(self.at, at[large])]
        return found


def _total(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of the values (one row each) of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[at], np.add.reduceat(values[order], at, axis=0) if len(at) else values[:0]


@dataclass
class HashArrays:
    """Sorted keys with counts, in files for each range of keys; ``begins`` has the first key of each range."""

    folder: str
    begins: np.ndarray
    sizes: list[int]
    _open: dict = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    @property
    def starts(self) -> np.ndarray:
        """The place of each file's first key in the order of all keys, and the number of keys."""
        return np.concatenate(([0], np.cumsum(self.sizes, dtype=np.int64)))

    def cut(self, keys: np.ndarray) -> list[int]:
        """Where each file's range begins in sorted keys."""
        return [*np.searchsorted(keys, self.begins).tolist(), len(keys)]

    def file(self, i: int) -> tuple[np.ndarray, _Counts]:
        """Keys and counts of a file that is not empty."""
        if i not in self._open:
            self._open[i] = _map(f"{self.folder}/{i}.keys", "<u8"), _Counts(f"{self.folder}/{i}")
        return self._open[i]

    def find_in(self, i: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in file i (-1 if missing) and count (0 if missing) of each key of its range, given in order."""
        if not self.sizes[i] or not len(keys):
            return np.full(len(keys), -1, dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        stored, counts = self.file(i)
        at = np.minimum(np.searchsorted(stored, keys), self.sizes[i] - 1)
        hit = stored[at] == keys
        return np.where(hit, at, -1), np.where(hit, counts.take(at), 0)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the order of all keys (-1 if missing) and count (0 if missing) of each key."""
        wanted, back = np.unique(keys, return_inverse=True)
        place, count = np.full(len(wanted), -1, dtype=np.int64), np.zeros(len(wanted), dtype=np.int64)
        for i, ((a, b), before) in enumerate(zip(pairwise(self.cut(wanted)), self.starts[:-1], strict=True)):
            if b > a:
                at, count[a:b] = self.find_in(i, wanted[a:b])
                place[a:b] = np.where(at < 0, -1, at + before)
        return place[back], count[back]

    def counts_at(self, places: np.ndarray) -> np.ndarray:
        """The count at each place in the order of all keys, given in order; 0 for -1."""
        out, starts = np.zeros(len(places), dtype=np.int64), self.starts
        for i, (a, b) in enumerate(pairwise(np.searchsorted(places, starts))):
            if b > a:
                out[a:b] = self.file(i)[1].take(places[a:b] - starts[i])
        return out


def _by_file(ranges: HashArrays, keys: np.ndarray, after: np.ndarray, vocabulary: int) -> Iterator[tuple[int, slice, slice, np.uint64]]:
    """For each file with any of the sorted ``keys``: its number, its part of them and of ``after``, and what to take from the latter.

    ``after`` has the sorted triple keys of each pair, by its place in ``keys``, and next word.
    """
    cuts = ranges.cut(keys)
    firsts = triple_keys(np.array(cuts), np.zeros(len(cuts)), vocabulary)
    ends = np.searchsorted(after, firsts)
    for i, (a, b) in enumerate(pairwise(cuts)):
        if b > a:
            yield i, slice(a, b), slice(ends[i], ends[i + 1]), firsts[i]


_BLOCKS = {"file": pa.int32(), "keys": pa.binary(), "counts": pa.binary(), "after": pa.binary(), "after_counts": pa.binary()}


def _store(folder: str, file: int, keys: np.ndarray, counts: np.ndarray) -> list[int]:
    """Write one file of counted keys; returns the number of keys, the sum of counts, and how many keys occur once to four times."""
    keys, counts = _total(keys, counts.astype(np.int64))
    os.makedirs(folder, exist_ok=True)
    _save(f"{folder}/{file}.keys", keys)
    _Counts.save(f"{folder}/{file}", counts)
    return [len(keys), int(counts.sum()), *np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()]


def _count(docs: DataFrame, found_in: Callable[[pa.Array], np.ndarray], folders: list[str], begins: np.ndarray, vocabulary: int = 0) -> tuple[list[HashArrays], np.ndarray]:
    """Count what ``found_in`` finds in all texts, into files of one or two folders.

    It returns keys or, for two folders, keys of pairs and the numbers of the words after
    them.  Such triples lie in the file of their pair, by its place there.  Also returns for
    each folder the sum of all counts and how many keys occur once to four times.
    """
    ranges = [HashArrays(folder, begins, [0] * len(begins)) for folder in folders]

    def blocks(found: np.ndarray) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
        keys, place, counts = np.unique(found[0], return_inverse=True, return_counts=True)
        after, after_counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        if len(folders) > 1:
            more = found[1] != _NONE
            after, after_counts = np.unique(triple_keys(place[more], found[1][more], vocabulary), return_counts=True)
        for i, x, y, less in _by_file(ranges[0], keys, after, vocabulary):
            yield i, _steps(keys[x]), _planes(counts[x].astype("<u4")), _steps(after[y] - less), _planes(after_counts[y].astype("<u4"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*blocks(np.concatenate(waiting, axis=1)), strict=True)) or [[]] * len(_BLOCKS)
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, _BLOCKS.values(), strict=True)], list(_BLOCKS))

        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                waiting.append(np.atleast_2d(found_in(part.column(0))))
                if sum(x.shape[1] for x in waiting) >= GATHERED:
                    yield flush()
                    waiting.clear()
        if waiting:
            yield flush()

    def merge(table: pa.Table) -> pa.Table:
        file = table["file"][0].as_py()
        keys, counts = [_walked(x.as_py()) for x in table["keys"]], np.concatenate([_joined(x.as_py(), "<u4") for x in table["counts"]])
        figures = [_store(folders[0], file, np.concatenate(keys), counts)]
        if len(folders) > 1:
            if figures[0][0].bit_length() + vocabulary.bit_length() > 64:
                raise ValueError("the numbers of a pair and a word have more than 64 bits")
            stored = _map(f"{folders[0]}/{file}.keys", "<u8")
            after = (triple_parts(_walked(x.as_py()), vocabulary) for x in table["after"])
            triples = [triple_keys(np.searchsorted(stored, x)[pair], word, vocabulary) for x, (pair, word) in zip(keys, after, strict=True)]
            figures.append(_store(folders[1], file, np.concatenate(triples), np.concatenate([_joined(x.as_py(), "<u4") for x in table["after_counts"]])))
        return pa.table({"file": pa.array([file], pa.int32()), "figures": pa.array([figures], pa.list_(pa.list_(pa.int64())))})

    with brief_shuffles(docs.sparkSession):
        parts = docs.mapInArrow(gather, "file int, keys binary, counts binary, after binary, after_counts binary").groupBy("file")
        rows = parts.applyInArrow(merge, "file int, figures array<array<long>>").collect()
    for row in rows:
        for counted, figures in zip(ranges, row["figures"], strict=True):
            counted.sizes[row["file"]] = figures[0]
    return ranges, np.sum([row["figures"] for row in rows] or [[[0] * 6] * len(folders)], axis=0)[:, 1:]


def discounts(n: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2, and 3 or more lose, from how many n-grams occur once to four times."""
    if min(n) == 0:
        return np.array([0.0, 0.5, 0.75, 1.0])
    share = n[0] / (n[0] + 2 * n[1])
    found = [k + 1 - (k + 2) * share * n[k + 1] / n[k] for k in range(3)]
    return np.array([0.0, *np.clip(found, [0.05, 0.05, 0.05], [0.95, 1.95, 2.95])])


@dataclass
class Rows:
    """Some numbers for each word or pair, in files for each range of them."""

    folder: str
    starts: np.ndarray
    width: int
    _open: dict = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"_open": {}}

    def save(self, i: int, values: np.ndarray) -> None:
        os.makedirs(self.folder, exist_ok=True)
        _Counts.save(f"{self.folder}/{i}", values.reshape(-1))

    def find_in(self, i: int, places: np.ndarray) -> np.ndarray:
        """The numbers of each place in file i."""
        if i not in self._open:
            self._open[i] = _Counts(f"{self.folder}/{i}")
        at = places[:, None] * self.width + np.arange(self.width)
        return self._open[i].take(at.reshape(-1)).reshape(-1, self.width)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The numbers of each place, given in order; zeros for -1."""
        out = np.zeros((len(wanted), self.width), dtype=np.int64)
        for i, (a, b) in enumerate(pairwise(np.searchsorted(wanted, self.starts))):
            if b > a:
                out[a:b] = self.find_in(i, wanted[a:b] - self.starts[i])
        return out


@dataclass
class TrigramModel:
    """Files and totals of a trained model.

    Words and pairs have numbers in the order of their keys.  A pair's weight is how many
    different words precede it, or its count if it begins with an end, which nothing
    precedes.  ``after_pairs`` has how many different words follow each pair once, twice,
    or more often.  ``around`` has for each word how many pairs that begin with it weigh 1,
    2, or more, their total weight, and how many different words precede the word.
    Discounts are those of triples, pairs and words.
    """

    words: HashArrays
    pairs: HashArrays
    triples: HashArrays
    after_pairs: Rows
    weights: Rows
    around: Rows
    tokens: int
    discounts: list[np.ndarray]
    kinds: int
    left_over: float

    @property
    def vocabulary(self) -> int:
        return sum(self.words.sizes)

    def answer(self, file: int, pairs: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of pairs in a file's range, and counts of the triples that ``after`` names as in ``_by_file``.

        The numbers are a pair's count, its weight, and how many different words follow it once, twice, or more often.
        """
        place, seen = self.pairs.find_in(file, pairs)
        numbers, hit = np.zeros((len(pairs), 5), dtype=np.int64), place >= 0
        if hit.any():
            numbers[hit] = np.column_stack([seen[hit], self.weights.find_in(file, place[hit]), self.after_pairs.find_in(file, place[hit])])
        pair, word = triple_parts(after, self.vocabulary)
        counts, context = np.zeros(len(after), dtype=np.int64), place[pair]
        known = context >= 0
        keys = triple_keys(context[known], word[known], self.vocabulary)
        counts[known] = self.triples.find_in(file, keys)[1]
        return numbers, counts

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Tokens, known tokens, and log10 probabilities by single words and by the model, per text."""
        hashes, starts = tokens_of(texts)
        asked = Questions(self.words.find(hashes)[0], starts, self.vocabulary)
        answers = [self.answer(i, asked.pairs[x], asked.after[y] - less) for i, x, y, less in _by_file(self.pairs, asked.pairs, asked.after, self.vocabulary)]
        return self.judge(asked, answers)

    def judge(self, asked: Questions, answers: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
        """The scores of texts from the answers of all files, in their order."""
        ids, starts = asked.ids, asked.starts
        of_triples, of_pairs, of_words = self.discounts
        wanted, back = np.unique(ids, return_inverse=True)
        around, counts = self.around.find(wanted), self.words.counts_at(wanted)
        base = np.log10((counts + 1) / (self.tokens + self.vocabulary + 1))[back]
        precede = around[:, 4]
        chance = ((precede - of_words[np.minimum(precede, 3)]) / max(self.kinds, 1) + self.left_over / (self.vocabulary + 1))[back]

        # The last row is for tokens without a known pair.
        numbers = np.concatenate([*(x for x, _ in answers), np.zeros((1, 5), dtype=np.int64)])
        follow = _previous(back, starts, back[-1:])
        chance = _interpolated(numbers[:, 1][asked.pair_at], around[:, 3], around[:, :3], of_pairs, chance, follow)
        triples = np.concatenate([*(x for _, x in answers), np.zeros(1, dtype=np.int64)])[asked.after_at]
        full = np.log10(_interpolated(triples, numbers[:, 0], numbers[:, 2:], of_triples, chance, _previous(asked.pair_at, starts, -1)))

        ends = np.append(starts[1:], len(ids))
        sums = {"n_known": (counts > 0).astype(np.int64)[back], "base_score": base, "score": full}
        return {"n_tokens": ends - starts} | {name: np.add.reduceat(x, starts) if len(starts) else x for name, x in sums.items()}


class Questions:
    """What the score of some texts depends on, from the numbers of their words (-1 if unknown) and where each text begins.

    ``pairs`` has the keys of all different pairs of known words, ``after`` the different
    words after each (as in ``_by_file``), both in order.  ``pair_at`` and
    ``after_at`` have the places of each token's pair and triple there, or -1.
    ``vocabulary`` is that of the model, which its keys depend on.
    """

    def __init__(self, ids: np.ndarray, starts: np.ndarray, vocabulary: int = int(_NONE)):
        self.ids, self.starts = ids, starts
        before = _previous(ids, starts, ids[-1:])
        known = (before >= 0) & (ids >= 0)
        self.pair_at, self.after_at = np.full(len(ids), -1), np.full(len(ids), -1)
        self.pairs, self.pair_at[known] = np.unique(pair_keys(before[known], ids[known], vocabulary), return_inverse=True)
        context = _previous(self.pair_at, starts, -1)
        known = (context >= 0) & (ids >= 0)
        self.after, self.after_at[known] = np.unique(triple_keys(context[known], ids[known], vocabulary), return_inverse=True)


def _previous(values: np.ndarray, starts: np.ndarray, first: np.ndarray | int) -> np.ndarray:
    """The value of the token before each one, and ``first`` at the beginning of texts."""
    before = np.roll(values, 1, axis=0)
    before[starts] = first
    return before


def _interpolated(count: np.ndarray, total: np.ndarray, follow: np.ndarray, less: np.ndarray, shorter: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Chances after contexts with these totals; what the discounts take goes by the chances after the shorter context.

    ``context`` has the place of each token's context in ``total`` and ``follow``.
    """
    kept = np.where(total > 0, follow @ less[1:] / np.maximum(total, 1), 1.0)
    return (count - less[np.minimum(count, 3)]) / np.maximum(total, 1)[context] + kept[context] * shorter


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens with an end after each text, and where each text begins."""
    hashes, splits = word_hashes(texts)
    return np.insert(hashes, splits[1:], _END_WORD), splits[:-1] + np.arange(len(splits) - 1)


def pair_keys(first: np.ndarray, second: np.ndarray, vocabulary: int) -> np.ndarray:
    """Hashes of pairs of word numbers, each different and below ``pair_range``.

    Keys have no more bits than both numbers, so sorted ones lie close together and their distances are short.
    """
    bits = np.uint64(vocabulary.bit_length())
    keys = first.astype(np.uint64) << bits | second.astype(np.uint64)
    for factor in _FACTORS:
        keys = (keys ^ keys >> bits) * np.uint64(factor) & np.uint64(pair_range(vocabulary) - 1)
    return keys ^ keys >> bits


def pair_words(keys: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of both words of each pair, from its key."""
    bits = np.uint64(vocabulary.bit_length())
    keys = keys ^ keys >> bits
    for factor in reversed(_FACTORS):
        keys = keys * np.uint64(pow(factor, -1, 1 << 64)) & np.uint64(pair_range(vocabulary) - 1)
        keys ^= keys >> bits
    return (keys >> bits).astype(np.int64), (keys & np.uint64((1 << int(bits)) - 1)).astype(np.int64)


def pair_range(vocabulary: int) -> int:
    """The number that all keys of pairs lie below."""
    return 1 << 2 * vocabulary.bit_length()


def triple_keys(pairs: np.ndarray, words: np.ndarray, vocabulary: int) -> np.ndarray:
    """Keys of a pair's place and the next word's number, each different, in the order of the pairs."""
    return pairs.astype(np.uint64) << np.uint64(vocabulary.bit_length()) | words.astype(np.uint64)


def triple_parts(keys: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """The pair's place and the next word's number of each triple, from its key."""
    bits = vocabulary.bit_length()
    return (keys >> np.uint64(bits)).astype(np.int64), (keys & np.uint64((1 << bits) - 1)).astype(np.int64)


def train(docs: DataFrame, text_column: str = "text") -> TrigramModel:
    """Count all texts of ``docs`` and return the model, whose files stay in the shared folder.

    Null and empty texts count as one end each.  An empty table gives a model that knows no word.
    The number of files is that of Spark's shuffle partitions, which follows the data.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = shared_path(new_folder(spark, "trigrams"))
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    even = lambda end: np.array([i * end // files for i in range(files)], dtype=np.uint64)
    texts = docs.select(text_column)

    (words,), of_words = _count(texts, lambda x: tokens_of(x)[0], [f"{folder}/words"], even(1 << 64))
    tokens, vocabulary = int(of_words[0][0]), sum(words.sizes)
    if vocabulary >= 1 << 32:
        raise ValueError("the vocabulary has more than 2**32 words")

    def followed_pairs(texts: pa.Array) -> np.ndarray:
        hashes, begin = tokens_of(texts)
        ids = words.find(hashes)[0]
        after = np.roll(ids.astype(np.uint64), -1)
        after[begin - 1] = _NONE
        return np.stack([pair_keys(_previous(ids, begin, ids[-1:]), ids, vocabulary), after])

    (pairs, triples), figures = _count(texts, followed_pairs, [f"{folder}/pairs", f"{folder}/triples"], even(pair_range(vocabulary)), vocabulary)
    of_triples = figures[1][1:].tolist()
    after_pairs, weights, around = Rows(f"{folder}/after", pairs.starts, 3), Rows(f"{folder}/weights", pairs.starts, 1), Rows(f"{folder}/around", words.starts, 5)

    def precede(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each file of triples, save what follows its pairs; returns the pairs at the end of its triples, by their file."""
        for file in (i for batch in batches for i in batch.column(0).to_pylist()):
            found = {file: (b"", b"")}
            if triples.sizes[file]:
                keys, counts = triples.file(file)
                level = np.minimum(counts.low, 3)
                context, last = triple_parts(keys, vocabulary)
                after_pairs.save(file, np.stack([np.bincount(context[level == k], minlength=pairs.sizes[file]) for k in (1, 2, 3)], axis=1))
                middle = pair_words(pairs.file(file)[0][context], vocabulary)[1]
                ends, n = np.unique(pair_keys(middle, last, vocabulary), return_counts=True)
                found |= {i: (_steps(ends[a:b]), _planes(n[a:b].astype("<u4"))) for i, (a, b) in enumerate(pairwise(pairs.cut(ends))) if b > a}
            elif pairs.sizes[file]:
                after_pairs.save(file, np.zeros((pairs.sizes[file], 3), dtype=np.int64))
            columns = zip(*((i, *x) for i, x in found.items()), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["of", "ends", "n"])

    def weigh(table: pa.Table) -> pa.Table:
        """Save the weights of a file's pairs; returns numbers for both words of each pair, by the file of the word."""
        file, rows = table["of"][0].as_py(), []
        if pairs.sizes[file]:
            keys, counts = pairs.file(file)
            weight = np.zeros(len(keys), dtype=np.int64)
            for ends, n in zip(table["ends"], table["n"], strict=True):
                weight[pairs.find_in(file, _walked(ends.as_py()))[0]] += _joined(n.as_py(), "<u4")
            first, second = pair_words(keys, vocabulary)
            # The end has the smallest hash, so its number is 0.
            begin = np.flatnonzero(first == 0)
            weight[begin] = counts.take(begin)
            weights.save(file, weight)
            values = np.zeros((2 * len(keys), 7), dtype=np.int64)
            values[: len(keys), :4] = np.stack([weight == 1, weight == 2, weight >= 3, weight], axis=1)
            values[: len(keys), 5:] = np.stack([weight == 3, weight == 4], axis=1)
            values[len(keys) :, 4] = 1
            ids, values = _total(np.concatenate([first, second]), values)
            rows = [(i, _steps(ids[a:b]), _planes(values[a:b].T.reshape(-1))) for i, (a, b) in enumerate(pairwise(np.searchsorted(ids, words.starts))) if b > a]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["of", "ids", "sums"])

    def surround(table: pa.Table) -> pa.Table:
        """Save the numbers of a file's words; returns how many pairs weigh 1 to 4, how many words follow 1 to 4 and more, and all pairs."""
        file = table["of"][0].as_py()
        total = np.zeros((words.sizes[file], 7), dtype=np.int64)
        for ids, sums in zip(table["ids"], table["sums"], strict=True):
            total[_walked(ids.as_py()).astype(np.int64) - words.starts[file]] += _joined(sums.as_py(), "<i8").reshape(7, -1).T
        around.save(file, total[:, :5])
        n = [*total[:, [0, 1, 5, 6]].sum(axis=0).tolist(), *np.bincount(np.minimum(total[:, 4], 5), minlength=6)[1:].tolist(), int(total[:, 4].sum())]
        return pa.table({"n": pa.array([n], pa.list_(pa.int64()))})

    ends = spark.range(0, files, 1, files).mapInArrow(precede, "of int, ends binary, n binary")
    with brief_shuffles(spark):
        sums = ends.groupBy("of").applyInArrow(weigh, "of int, ids binary, sums binary").groupBy("of").applyInArrow(surround, "n array<long>").collect()
    n = np.sum([row["n"] for row in sums] or [[0] * 10], axis=0).tolist()
    singles, kinds = n[4:9], n[9]
    less = discounts(singles[:4])
    left_over = float(np.dot(less[1:], [singles[0], singles[1], sum(singles[2:])]) / kinds) if kinds else 1.0
    return TrigramModel(words, pairs, triples, after_pairs, weights, around, tokens, [discounts(of_triples), discounts(n[:4]), less], kinds, left_over)


def _to_bytes(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def score_texts(docs: DataFrame, model: TrigramModel, text_column: str = "text", kept_columns: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each whole text.

    ``base_score`` is the log10 probability by counts of single tokens with one added to
    each, ``score`` that of the trigram model; a text's perplexity is 10 to the power of
    ``-score / n_tokens``.  Columns that already have these names are replaced.  The result
    is stored in the shared folder, with ``kept_columns`` only, if given.
    """
    ship_package(docs.sparkSession)
    new = {"n_tokens": LongType(), "n_known": LongType(), "base_score": DoubleType(), "score": DoubleType()}
    kept = [x for x in docs.columns if x not in new and (kept_columns is None or x in kept_columns)]
    rows = docs.select(*(F.col(f"`{x}`") for x in kept), F.col(f"`{text_column}`").alias("__text"))
    files = len(model.pairs.sizes)
    kinds = {"batch": pa.string(), "file": pa.int32(), "first": pa.binary(), "second": pa.binary(), "rows": pa.binary()}
    schema = "batch string, file int, first binary, second binary, rows binary"

    def table(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds.values(), strict=True)], list(kinds))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each file that has to answer, and one with the texts' own columns, words and lengths."""
        waiting: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []
        task, n = TaskContext.get().partitionId(), 0

        def flush() -> pa.RecordBatch:
            lengths = np.concatenate([np.diff(starts, append=len(hashes)) for _, hashes, starts in waiting])
            asked = Questions(model.words.find(np.concatenate([hashes for _, hashes, _ in waiting]))[0], np.cumsum(lengths) - lengths, model.vocabulary)
            words, lengths = _planes((asked.ids + 1).astype("<u4")), _planes(lengths.astype("<u8"))
            # The checksum keeps the texts of a repeated task apart from the answers to the first one, if they differ.
            batch = f"{task}-{n}-{crc32(words)}"
            found = [(batch, i, _steps(asked.pairs[x]), _steps(asked.after[y] - less), None) for i, x, y, less in _by_file(model.pairs, asked.pairs, asked.after, model.vocabulary)]
            return table([*found, (batch, (task + n) % files, words, lengths, _to_bytes(pa.Table.from_batches([x for x, _, _ in waiting])))])

        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                waiting.append((part.select(range(len(kept))), *tokens_of(part.column(len(kept)))))
                if sum(len(x) for _, x, _ in waiting) >= SCORED:
                    yield flush()
                    waiting.clear()
                    n += 1
        if sum(len(x) for _, x, _ in waiting):
            yield flush()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["rows"] is None:
                    numbers, counts = model.answer(row["file"], _walked(row["first"]), _walked(row["second"]))
                    row |= {"first": _planes(numbers.T.reshape(-1)), "second": _planes(counts)}
                yield table([tuple(row.values())])

    def judge(group: pa.Table) -> pa.Table:
        parts = sorted(group.to_pylist(), key=lambda row: (row["rows"] is not None, row["file"]))
        own = parts.pop()
        lengths = _joined(own["second"], "<i8")
        asked = Questions(_joined(own["first"], "<u4").astype(np.int64) - 1, np.cumsum(lengths) - lengths, model.vocabulary)
        scores = model.judge(asked, [(_joined(x["first"], "<i8").reshape(5, -1).T, _joined(x["second"], "<i8")) for x in parts])
        scored = pa.ipc.open_stream(own["rows"]).read_all()
        return pa.Table.from_arrays([*scored.columns, *(pa.array(scores[x]) for x in new)], [*kept, *new])

    scored, result = [], StructType([*rows.schema[:-1], *(StructField(k, v) for k, v in new.items())])
    with brief_shuffles(docs.sparkSession):
        for i in range(PASSES):
            part = rows.where(F.pmod(F.xxhash64("__text"), F.lit(PASSES)) == i)
            answers = part.mapInArrow(ask, schema).repartition(files, "file").mapInArrow(answer, schema)
            scored.append(keep(answers.groupBy("batch").applyInArrow(judge, result), "scores"))
    return reduce(DataFrame.unionAll, scored)


def held_out(key: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a row is kept from training: by the CRC-32 of its key as text, a null key counting as empty."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == fold
