"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than the six ASCII white-space characters, and
the letters A to Z count as lower case.  Words never cross rows.  All words of a
batch are hashed with NumPy at once, in slices of bounded size, so one very long
text needs no more memory per byte than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 18
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the SplitMix64 generator)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_BYTE[65:91] = _BYTE[97:123]

_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, SLICE)
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows in a line, and where each row begins (one more entry for the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _slice_end(data: np.ndarray, bounds: np.ndarray, begin: int) -> int:
    """End of the slice that begins at ``begin``: no word lies across it."""
    end = begin + SLICE
    if end >= len(data):
        return len(data)
    row_end = int(bounds[np.searchsorted(bounds, end)])
    while end < row_end:
        spaces = np.flatnonzero(_SPACE[data[end : min(end + SLICE, row_end)]])
        if len(spaces):
            return end + int(spaces[0])
        end = min(end + SLICE, row_end)
    return row_end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the index at which each row's words begin.

    The second array has one entry more than there are rows.  A null text has no words.
    """
    data, bounds = text_buffer(texts)
    hashes, starts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    begin = 0
    while begin < len(data):
        end = _slice_end(data, bounds, begin)
        part = data[begin:end]
        edges = bounds[np.searchsorted(bounds, begin, "right") : np.searchsorted(bounds, end)] - begin
        space = _SPACE[part]
        before = np.concatenate(([True], space[:-1]))
        after = np.concatenate((space[1:], [True]))
        before[edges] = True
        after[edges - 1] = True
        first, last = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
        up, down = _powers(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[part] * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def row_numbers(splits: np.ndarray) -> np.ndarray:
    """The row of every word, from the index at which each row's words begin."""
    return np.repeat(np.arange(len(splits) - 1), np.diff(splits))
