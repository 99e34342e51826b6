"""Byte-pair encoding of whole texts, exact and in linear time.

Words are encoded by backtracking.  An Aho-Corasick automaton gives the longest
token that starts at each position; a token is accepted if it may follow the one
before it, otherwise the next shorter token is tried, and a position from which
nothing fits is never tried twice.  Whether two tokens may stand side by side is
decided once per pair from their merge trees and kept in a table.

Decoding looks tokens up in one block of bytes with a table of offsets.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from lakeworks.session import ship_package

#: Words and word pieces kept with their ids in each worker; the store is emptied when full.
KEPT_WORDS = 400_000
KEPT_PAIRS = 1_000_000
_LONG_WORD = 48
END = 0x1000
_SPACES = regex.compile(r"[\t-\r \x85\xa0  -     　]+")


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordBpe:
    """Encoder and decoder of one tokenizer file with word ends (suffix ``</w>``).

    ``encode`` gives the ids of a text as little-endian unsigned 32-bit integers.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.names = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = _byte_letters()

        def symbols(token: str) -> str:
            """One character for each base symbol: the last letter of a word differs from others."""
            if token.endswith(suffix) and len(token) > len(suffix):
                body = token[: -len(suffix)]
                return body[:-1] + chr(ord(body[-1]) + END)
            return token

        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.base = len(model["vocab"].keys() - self.special.keys()) - len(merges)
        self.ids = {symbols(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[int, int] = {}
        for a, b in merges:
            left, right, whole = self.ids[symbols(a)], self.ids[symbols(b)], self.ids[symbols(a + b)]
            if whole != self.base + len(self.parts):
                raise ValueError("token ids must follow the order of the merges")
            self.parts[whole] = (left, right)
            self.merged[left << 20 | right] = whole
        self.length = {i: len(t) for t, i in self.ids.items()}
        self.shorter = {i: next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), -1) for t, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for t, i in self.ids.items():
            self.automaton.add_word(t, i)
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.words = _Kept(self._new_word)
        self.pieces = _Kept(self._new_piece)
        self.packed = [i.to_bytes(4, "little") for i in range(max(self.names) + 1)]
        names = [self.names.get(i, "").encode() + b" " for i in range(max(self.names) + 1)]
        self.offsets = np.concatenate(([0], np.cumsum([len(x) for x in names])))
        self.block = np.frombuffer(b"".join(names), dtype=np.uint8)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined text of both tokens gives just these two.

        Undoes the merges of both tokens, latest first, and looks for a merge over
        the border that would have come before the ones that formed its sides.
        """
        key = left << 20 | right
        known = self.fits.get(key)
        if known is not None:
            return known
        left_until = right_until = len(self.names)
        fits = True
        while fits:
            across = self.merged.get(left << 20 | right)
            if across is not None and across < left_until and across <= right_until:
                fits = False
            elif max(left, right) < self.base:
                break
            elif left > right:
                left_until, left = left, self.parts[left][1]
            else:
                right_until, right = right, self.parts[right][0]
        if len(self.fits) >= KEPT_PAIRS:
            self.fits.clear()
        self.fits[key] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-token, given with one character per base symbol."""
        whole = self.ids.get(word)
        if whole is not None:
            return [whole]
        n, length, shorter, may_follow, longest = len(word), self.length, self.shorter, self.may_follow, self.automaton.iter_long
        dead = bytearray(n + 1)
        out: list[int] = []
        at, token = 0, next(longest(word))[1]
        while at < n:
            while token >= 0 and (dead[at + length[token]] or out and not may_follow(out[-1], token)):
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += length[token]
                token = next(longest(word, at))[1] if at < n else -1
            else:
                dead[at] = 1
                token = out.pop()
                at -= length[token]
                token = shorter[token]
        return out

    def word_ids(self, word: str) -> list[int]:
        """Ids of one pre-token given as ordinary text."""
        inner = word if word.isascii() and word.isprintable() else "".join(map(self.letters.__getitem__, word.encode()))
        return self.encode_word(inner[:-1] + chr(ord(inner[-1]) + END))

    def _new_word(self, word: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.word_ids(word)))

    def _new_piece(self, piece: str) -> bytes:
        low = piece.lower()
        if low.isascii() and low[:-1].isalpha():
            return self.words[low] if low.isalpha() else self.words[low[:-1]] + self.words[low[-1]]
        out = []
        for part in self.special_split.split(piece):
            if part in self.special:
                out.append(self.packed[self.special[part]])
            else:
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += map(self.words.__getitem__, self.pattern.findall(part))
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null or empty text has none.

        White space always separates tokens, so the text is cut there and pieces
        that occurred before are not encoded again.
        """
        if not text:
            return b""
        pieces = _SPACES.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: np.ndarray) -> bytes:
        """Names of the tokens, joined by one space, in UTF-8."""
        out = []
        for i in range(0, len(ids), 1 << 16):
            part = ids[i : i + (1 << 16)]
            begin, size = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            ends = np.cumsum(size)
            out.append(self.block[np.arange(ends[-1]) + np.repeat(begin - ends + size, size)].tobytes())
        return b"".join(out)[:-1]


class _Kept(dict):
    """Ids by text, filled on demand; long texts are not kept."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, text: str) -> bytes:
        ids = self.make(text)
        if len(text) <= _LONG_WORD:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[text] = ids
        return ids


_LOADED: dict[tuple[str, type], WordBpe] = {}


def share_tokenizer(df: DataFrame, path: str | None = None) -> str:
    """Send the tokenizer file to all executors; returns the name for ``load_shared``."""
    path = tokenizer_file(path)
    ship_package(df.sparkSession)
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def load_shared(name: str, kind: type[WordBpe] = WordBpe) -> WordBpe:
    """The encoder of a shared tokenizer file, built once in each worker."""
    if (name, kind) not in _LOADED:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            _LOADED[name, kind] = kind(file.read())
        gc.freeze()
    return _LOADED[name, kind]


def _encoded(docs: DataFrame, id_column: str, text_column: str, tokenizer: str | None, columns: dict[str, str], finish: Callable[[list[bytes], list[bytes]], list[pa.Array]]) -> DataFrame:
    """Encode and decode every text; ``finish`` makes the ``columns`` of some rows from their ids and decoded texts."""
    name = share_tokenizer(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_shared(name)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                ids = [bpe.encode(text.as_py()) for text in part.column(1)]
                decoded = [bpe.decode(np.frombuffer(x, dtype="<u4")) for x in ids]
                yield pa.RecordBatch.from_arrays([part.column(0), *finish(ids, decoded)], [id_column, *columns])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(run, ", ".join([f"`{id_column}` {rows.schema[0].dataType.simpleString()}", *map(" ".join, columns.items())]))


def encode_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them again.

    Returns ``id_column``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded``
    (binary, UTF-8), one row per input row.  Null and empty texts have neither ids nor
    decoded text; other columns of ``docs`` play no part.
    """
    columns = {"ids": "binary", "decoded": "binary"}
    return _encoded(docs, id_column, text_column, tokenizer, columns, lambda ids, decoded: [pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())])


def encoding_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """What ``encode_documents`` finds in each text, as ``n_tokens``, ``ids_sha256`` (of decimal ids joined by spaces) and ``decoded_sha256``."""

    def digest(ids: list[bytes], decoded: list[bytes]) -> list[pa.Array]:
        shown = (" ".join(map(str, np.frombuffer(x, dtype="<u4").tolist())).encode() for x in ids)
        sha256 = [pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string()) for texts in (shown, decoded)]
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), *sha256]

    return _encoded(docs, id_column, text_column, tokenizer, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, digest)
