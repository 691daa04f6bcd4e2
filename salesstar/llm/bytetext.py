"""Texts of an Arrow column as byte arrays: words and hashes of byte ranges, without per-word Python.

Everything works on slices of a few megabytes of concatenated UTF-8 text, so a
task's memory does not depend on how many documents it reads.  A document
longer than a slice forms a slice of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# White space that separates words: space and the control characters tab to carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, end, data, offsets)``: rows first..end-1 as one byte array; a NULL text is empty.

    Row ``first + i`` is ``data[offsets[i]:offsets[i + 1]]``.
    """
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    rows = len(column)
    if not rows:
        return
    _, bounds, chars = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + rows + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(chars, dtype=np.uint8) if chars is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < rows:
        end = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit (splitmix finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHasher:
    """64-bit hashes of byte ranges: equal bytes give equal hashes wherever they stand.

    A prefix sum of ``code(byte) * base**position`` makes the hash of any range
    one subtraction and one product, so hashing overlapping ranges costs the
    same as hashing separate ones.
    """

    def __init__(self, seed: int = 1):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
        self.codes = codes | np.uint64(1)
        base = int(mix(np.array([seed + 77], dtype=np.uint64))[0]) | 5
        self.base, self.inverse = base % 2**64, pow(base, -1, 2**64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, length: int) -> None:
        if len(self.powers) < length:
            size = 1 << int(length).bit_length()
            for name, factor in (("powers", self.base), ("inverses", self.inverse)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def prefix(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=sums[1:])
        return sums

    def ranges(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.inverses[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte ranges of all words; row i's words are first[i]..first[i+1]-1.

    ``spaces`` marks the bytes that separate words.
    """
    word = ~spaces[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[filled] = word[filled]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = word[last]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


# Polynomial hashes modulo 2^64 tell shorter ranges apart; from 1,024 bytes on, regular texts can collide.
LONG_WORD = 512


def word_hashes(hasher: RangeHasher, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                prefix: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of words or other ranges; very long ones are hashed by a digest of their bytes."""
    hashes = hasher.ranges(hasher.prefix(data) if prefix is None else prefix, starts, ends)
    key = int(hasher.base).to_bytes(8, "little")
    for i in np.flatnonzero(ends - starts >= LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8, key=key).digest()
        hashes[i] = np.frombuffer(digest, dtype=np.uint64)[0]
    return hashes
