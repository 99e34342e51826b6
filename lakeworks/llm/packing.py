"""Packing token sequences of fixed length with few cuts and no padding.

Each task packs its documents in blocks.  Whole windows are cut off long documents;
what is left has lengths below the window.  Combinations of two or three of these
lengths that fill a window exactly are enumerated, and non-negative least squares
finds how often to use each so that together they match the block's histogram of
lengths.  Rounded counts give windows whose documents stay whole.  Documents left
over are laid end to end, longest first, and cut at the window's edge.  The end of a
block is cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from lakeworks.llm import bpe

WINDOW = 4096
#: Tokens in a block, at least, unless a partition ends before.
BLOCK_TOKENS = 4_000_000
#: Lengths that triples are made of: the most frequent ones of a block.
TRIPLE_LENGTHS = 64
SWEEPS = 8


class RankedBpe(bpe.WordBpe):
    """The same encoder with words looked up by rank in tiktoken, for speed.

    Byte 255, which no text contains, marks the end of a word.
    """

    def __init__(self, content: str):
        super().__init__(content)
        byte = {letter: bytes([b]) for b, letter in self.letters.items()}
        ranks = {}
        for name, i in self.ids.items():
            ends = name[-1] not in byte
            last = chr(ord(name[-1]) - bpe.END) if ends else name[-1]
            ranks[b"".join(map(byte.__getitem__, name[:-1] + last)) + b"\xff" * ends] = i
        self.by_rank = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece

    def word_ids(self, word: str) -> list[int]:
        """Ids of one pre-token; if any two neighbours don't fit, it is encoded by backtracking."""
        ids = self.by_rank(word.encode() + b"\xff")
        return ids if all(map(self.may_follow, ids, ids[1:])) else super().word_ids(word)


def combinations(counts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Two or three lengths (else 0) that fill a window, one combination in a row, pairs first.

    ``counts`` has the number of documents of each length below ``window``.
    """
    lengths = np.flatnonzero(counts)
    pairs = lengths[(lengths * 2 <= window) & (counts[window - lengths] > 0)] if len(lengths) else lengths
    out = [np.stack([pairs, window - pairs, np.zeros_like(pairs)], axis=1)]
    common = np.sort(lengths[np.argsort(-counts[lengths], kind="stable")[:TRIPLE_LENGTHS]])
    a, b = np.meshgrid(common, common, indexing="ij")
    third = window - a - b
    fits = (a <= b) & (third > 0)
    fits[fits] = counts[third[fits]] > 0
    out.append(np.stack([a[fits], b[fits], third[fits]], axis=1))
    return np.concatenate(out)


def repeats(counts: np.ndarray, mixes: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares against ``counts``, by coordinate descent."""
    uses = np.zeros(len(mixes))
    left = counts.astype(float).tolist()
    columns = []
    for row in mixes.tolist():
        needs = {x: row.count(x) for x in row if x}
        columns.append((list(needs.items()), sum(n * n for n in needs.values())))
    for _ in range(SWEEPS):
        moved = 0.0
        for i, (needs, norm) in enumerate(columns):
            step = max(sum(n * left[x] for x, n in needs) / norm, -uses[i])
            if step:
                uses[i] += step
                moved = max(moved, abs(step))
                for x, n in needs:
                    left[x] -= n * step
        if moved < 0.01:
            break
    return uses


def pack(sizes: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces of documents with the given numbers of tokens: document, start, length, sequence, offset.

    All sequences are filled to ``window`` (a power of two), except some at the end
    that have smaller powers of two as their lengths.
    """
    out: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    for doc in np.flatnonzero(sizes >= window).tolist():
        for start in range(0, int(sizes[doc]) - window + 1, window):
            out.append((doc, start, window, sequence, 0))
            sequence += 1
    rest = sizes % window
    counts = np.bincount(rest, minlength=window)
    counts[0] = 0
    waiting: list[list[int]] = [[] for _ in range(window)]
    for doc in np.flatnonzero(rest).tolist():
        waiting[rest[doc]].append(doc)
    mixes = combinations(counts, window)
    uses = repeats(counts, mixes)
    for i in np.argsort(-uses, kind="stable").tolist():
        lengths = [x for x in mixes[i].tolist() if x]
        for _ in range(round(uses[i])):
            if any(len(waiting[x]) < lengths.count(x) for x in lengths):
                break
            offset = 0
            for x in lengths:
                doc = waiting[x].pop()
                out.append((doc, int(sizes[doc]) - x, x, sequence, offset))
                offset += x
            sequence += 1
    left = [(doc, x) for x in range(window - 1, 0, -1) for doc in waiting[x]]
    total = sum(x for _, x in left)
    room, offset = min(window, 1 << total.bit_length() >> 1), 0
    for doc, length in left:
        start = int(sizes[doc]) - length
        while length:
            piece = min(length, room - offset)
            out.append((doc, start, piece, sequence, offset))
            start, length, offset, total = start + piece, length - piece, offset + piece, total - piece
            if offset == room:
                room, offset, sequence = min(window, 1 << total.bit_length() >> 1), 0, sequence + 1
    return out


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Every token of ``docs`` in exactly one piece of a sequence of at most ``WINDOW`` tokens.

    A document has the ids of its whole text and then ``end_id``; a null or empty text has
    only that.  Returns a row per piece: ``id_column``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Sequences are full or have a power of two as their
    length.  Rows with equal or null ids are packed as documents of their own.
    """
    name = bpe.share_tokenizer(docs, tokenizer)
    end = end_id.to_bytes(4, "little")

    def blocks(encoder: bpe.WordBpe, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
        keys, texts, tokens = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                texts.append(encoder.encode(text.as_py()) + end)
                tokens += len(texts[-1]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield keys, texts
                    keys, texts, tokens = [], [], 0
        if keys:
            yield keys, texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for keys, texts in blocks(bpe.load_shared(name, RankedBpe), batches):
            sizes = np.array([len(x) // 4 for x in texts])
            pieces = np.array(pack(sizes))
            for part in (pieces[i : i + 4096] for i in range(0, len(pieces), 4096)):
                doc, start, length, sequence, offset = part.T
                ids = [texts[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
                columns = [pa.array([keys[d] for d in doc.tolist()], key_type), start, length, pa.array(ids, pa.binary()), sizes[doc], sequence + first, offset]
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names)
            first += int(pieces[:, 3].max()) + 1

    rows = docs.select(id_column, text_column)
    key_type = to_arrow_type(rows.schema[0].dataType)
    names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
