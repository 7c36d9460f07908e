"""Polynomial hashes of many stretches of bytes at once, in numpy.

With prefix sums of ``table[byte] * B**position`` modulo 2**64, the hash of any stretch
is one subtraction and one multiplication, wherever it lies.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
TABLE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@functools.lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    factors = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


class Hasher:
    """Hashes of stretches of ``data``."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(1 << max(20, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(TABLE[data] * power[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every position that has so many."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array in a row, and where each text starts, with the end at last. Nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, bounds - bounds[0]
