"""64-bit hashes of words and of runs of words, computed over whole Arrow batches.

Words are the runs of bytes between ASCII white space.  Texts are joined into
one buffer and hashed with prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is hashed at once; a longer text makes a block of its own.
BLOCK_BYTES = 2**20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_FACTOR, _WORD_FACTOR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """Words of consecutive texts; text ``i`` has those from ``first[i]`` up to ``first[i + 1]``.

    ``offsets`` says where each text begins in ``buffer``; a word has the bytes from ``begin`` up to ``end``.
    """

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    buffer: np.ndarray


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_known: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _prefix_hash(values: np.ndarray, begin: np.ndarray, end: np.ndarray, factor: int) -> np.ndarray:
    """Polynomial hashes of ``values[begin:end]``, modulo 2**64."""
    if factor not in _known or len(_known[factor][0]) < len(values):
        _known[factor] = _powers(factor, len(values)), _powers(pow(factor, -1, 2**64), len(values))
    up, down = _known[factor]
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return _mix((total[end] - total[begin]) * down[begin])


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of ``texts`` (null: none); ``lower`` folds A to Z."""
    texts = pc.cast(pc.fill_null(texts, ""), pa.large_binary())
    joined = pc.binary_join_element_wise(texts, pa.scalar(b"", texts.type), pa.scalar(b"\n", texts.type))
    joined = joined.combine_chunks() if isinstance(joined, pa.ChunkedArray) else joined
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    buffer = np.frombuffer(joined.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]] if len(joined) else np.zeros(0, np.uint8)
    if lower:
        buffer = _LOWER[buffer]
    inside = np.zeros(len(buffer) + 1, dtype=np.int8)
    inside[1:] = ~_SPACE[buffer]
    edges = np.diff(inside)
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = offsets - offsets[0]
    first = np.searchsorted(begin, offsets)
    hashes = _prefix_hash(buffer.astype(np.uint64) + np.uint64(1), begin, end, _BYTE_FACTOR)
    return Words(hashes, first, begin, end, offsets, buffer)


def run_hashes(hashes: np.ndarray, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """A hash for each run of ``length`` words that starts at ``begin``."""
    return _prefix_hash(hashes, begin, begin + length, _WORD_FACTOR)


def blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``most`` bytes of ``column`` each, and whole values."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(size.astype(np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
