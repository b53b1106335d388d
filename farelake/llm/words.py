"""The words of many texts at once, as byte ranges with a 64-bit hash each."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.arange(1, 257, dtype=np.uint64) * MIX ^ np.uint64(0xD6E8FEB86659FD93)
_STEP = 0x5851F42D4C957F2D

# Bytes of words: digits, small letters and everything beyond ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True


# Text hashed at once: its running sums fit in the cache of a core.
HASHED_BYTES = 1 << 18


@cache
def _usual_powers(step: int) -> np.ndarray:
    return np.cumprod(np.full(2 * HASHED_BYTES, step, np.uint64))


def _powers(step: int, size: int) -> np.ndarray:
    if size <= 2 * HASHED_BYTES:
        return _usual_powers(step)[:size]
    return np.cumprod(np.full(size, step, np.uint64))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range.

    It is a difference of running sums over the bytes, so no range is handled on
    its own.
    """
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _powers(_STEP, len(data)), out=total[1:])
    key = (total[end] - total[start]) * _powers(pow(_STEP, -1, 1 << 64), len(data))[start]
    key = (key ^ (key >> np.uint64(32))) * MIX
    return key ^ (key >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """Words of several texts in order.

    data: the words in lower case, one blank after each.
    start, end: the bytes of each word in `data`.
    key: a hash of each word.
    text: which text each word is from.
    """

    data: bytes
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    text: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """All words of `texts`: runs of letters and digits, A-Z in lower case. Null has none."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    data = np.frombuffer(("\n".join([t or "" for t in texts.to_pylist()]) + "\n").encode().lower(), np.uint8)
    inside = _IN_WORD[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edge[::2], edge[1::2]
    key = range_hashes(data, start, end)
    text = np.searchsorted(np.cumsum(sizes + 1), start, side="right")
    after = np.zeros(len(data), bool)
    after[end] = True
    spaced = np.where(inside, data, np.uint8(32))[inside | after]
    stop = np.cumsum(end - start + 1) - 1
    return Words(spaced.tobytes(), stop - (end - start), stop, key, text)
