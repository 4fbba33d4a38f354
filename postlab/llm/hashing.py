"""Word hashes of many texts at once, straight from Arrow string buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer text is hashed by itself.
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: A random number for every byte, with A-Z like a-z, and an odd base whose powers weigh positions.
_BYTE = np.random.default_rng(7).integers(0, 2**64, size=256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (number of the first, their UTF-8 bytes, offsets of each in them). Nulls are empty.

    A run has at most ``most`` bytes, or one text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class WordHasher:
    """Hashes of the words (runs of bytes other than ASCII white space) of texts, A-Z taken as a-z."""

    def __init__(self) -> None:
        self.power = self.inverse = np.zeros(0, dtype=np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and for each text the number of words before it (with a last total)."""
        if len(data) >= len(self.power):
            self.power, self.inverse = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * self.power[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts]), np.searchsorted(starts, offsets)
