"""Word shingles of whole texts as 64-bit numbers, computed for a block of texts at a time with NumPy.

Words are runs of bytes other than space and the control characters tab to
carriage return; A-Z count as a-z. A text's set holds the hashes of its
distinct five-word shingles; a text of one to four words has one shingle, the
whole sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_PLACE = mix(np.arange(11, 11 + WIDTH, dtype=np.uint64) * _STEP) | np.uint64(1)
_BASE = 0x2545F4914F6CDD1D
_UNBASE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            ones = np.ones(n, np.uint64)
            ones[1:] = np.uint64(_BASE)
            self.up = np.cumprod(ones)
            ones[1:] = np.uint64(_UNBASE)
            self.down = np.cumprod(ones)
        return self.up, self.down


_POWERS = _Powers()


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``block_bytes``: (first row, bytes, offsets of the texts and of the end).

    Null texts count as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of a block, and the number of words before each text (and in all).

    ``between`` tells for each byte value whether it parts words.
    """
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~between[data]
    starts = word[1:] & ~word[:-1]
    ends = word[:-1] & ~word[1:]
    # A text's edge ends a word even if the next text goes on without a space.
    edge = offsets[1:-1]
    inner = edge[(word[edge] & word[edge + 1])]
    starts[inner] = True
    ends[inner] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def hasher(data: np.ndarray):
    """A function that gives the hashes of many substrings of a block, from their starts and ends; A-Z count as a-z."""
    up, down = _POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, its shingle hashes: sorted, distinct, unsigned 64-bit."""
    for _, data, offsets in text_blocks(texts):
        starts, ends, before = word_bounds(data, offsets)
        words = hasher(data)(starts, ends)
        n = max(0, len(words) - WIDTH + 1)
        runs = np.zeros(n, np.uint64)
        for k in range(WIDTH):
            runs += words[k : k + n] * _PLACE[k]
        runs = mix(runs)
        for a, b in zip(before[:-1], before[1:]):
            if b - a >= WIDTH:
                yield np.unique(runs[a : b - WIDTH + 1])
            elif b > a:
                short = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def set_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit digests for each set; equal sets have equal digests."""
    one = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
    two = np.array([mix(s + _STEP).sum(dtype=np.uint64) for s in sets], np.uint64)
    return mix(one).view(np.int64), mix(two).view(np.int64)
