"""Words and word-sequence hashes of whole Arrow batches, computed in numpy without Python strings.

Separators are ASCII bytes in every word rule used here, so words can be cut
on UTF-8 bytes. Batches are worked off in slices of a few megabytes, which
bounds memory; one document is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 20
U64 = np.uint64
STEP = 0x9E3779B97F4A7C15


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one mapping)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


LANE_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], U64)
LONG_WORD = 64


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans, read eight bytes at a time; spans over 64 bytes one by one."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    out = mixed((lanes[starts] & LANE_MASKS[np.minimum(lengths, 8)]) + lengths.astype(U64) * U64(STEP))
    rest = np.flatnonzero((lengths > 8) & (lengths <= LONG_WORD))
    done = 8
    while len(rest):
        part = lanes[starts[rest] + done] & LANE_MASKS[np.minimum(lengths[rest] - done, 8)]
        out[rest] = mixed(out[rest] * U64(STEP) ^ part)
        done += 8
        rest = rest[lengths[rest] > done]
    for i in np.flatnonzero(lengths > LONG_WORD):
        out[i] = xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return out


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        out = np.ones(1 << bits, U64)
        out[1:] = b
        both.append(np.multiply.accumulate(out))
    return both[0], both[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]``; equal spans have equal hashes wherever they stand."""
    n = len(values)
    power, inverse = _powers(max(16, int(n).bit_length()))
    total = np.zeros(n + 1, U64)
    np.cumsum(values * power[:n], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(U64))


@dataclass
class Texts:
    """Consecutive rows of a batch: their UTF-8 bytes and where each row's text begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and each row's first place among them (one more at the end)."""
        w = inside[self.data]
        first, last = w.copy(), w.copy()
        first[1:] &= ~w[:-1]
        last[:-1] &= ~w[1:]
        full = self.offsets[:-1][np.diff(self.offsets) > 0]
        first[full] = w[full]
        full = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        last[full] = w[full]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return word_hashes(self.data, starts, ends)


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows of about ``most`` bytes; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        to = min(to, n)
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given lengths laid end to end: each element's group and its place in the group."""
    lengths = np.asarray(lengths, np.int64)
    group = np.repeat(np.arange(len(lengths)), lengths)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
