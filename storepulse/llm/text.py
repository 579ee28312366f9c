"""Words of many texts at once, as numpy arrays.

A word is a longest run of characters other than space and U+0009..U+000D.
Those are single bytes in UTF-8, so words are found on bytes. Words and runs
of words are compared by 64-bit hashes: two different runs agree with a
probability near 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute  # gives pa.compute

SLICE_BYTES = 4 << 20  # of text handled at once; a longer text is a slice of its own
HASH_BYTES = 256 << 10  # of text whose words are hashed at once, in several arrays of 8 bytes a byte

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every pair, from prefix sums."""
    n = len(values)
    if len(_powers[0]) < n + 1:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            p = np.full(n + 1, base, np.uint64)
            p[0] = 1
            _powers[k] = np.cumprod(p, dtype=np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers[0][:n], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


@dataclass
class Words:
    """Words of some texts, in order. Those of text i are first[i]:first[i + 1]."""

    raw: np.ndarray     # the texts' bytes, each text followed by a line break
    begin: np.ndarray   # where each text begins in raw; one more entry at the end
    start: np.ndarray   # byte range of each word in raw
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``size`` words inside one text, and the runs' hashes."""
        at = np.ones(max(0, len(self.hash) - size + 1), bool)
        for back in range(1, size):  # runs that would reach into the next text
            stop = self.first[1:] - back
            at[stop[(stop >= 0) & (stop < len(at)) & (stop >= self.first[:-1])]] = False
        at = np.flatnonzero(at)
        return at, _run_hashes(self.hash, at, at + size)


def find_words(texts: list[bytes | None]) -> Words:
    """Words of UTF-8 texts; None has none."""
    lengths = np.fromiter((len(t) + 1 if t else 1 for t in texts), np.int64, len(texts))
    begin = np.concatenate([[0], np.cumsum(lengths)])
    raw = np.frombuffer(b"\n".join([*(t or b"" for t in texts), b""]), np.uint8)
    space = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(raw) and not space[0]:
        edges = np.concatenate([[0], edges])
    start, end = edges[::2], edges[1::2]
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + HASH_BYTES, "right")))
        lo = start[at]
        hashes[at:to] = _run_hashes(_VALUES[raw[lo:end[to - 1]]], start[at:to] - lo, end[at:to] - lo)
        at = to
    return Words(raw, begin, start, end, np.searchsorted(start, begin), hashes)


def equal_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered so that equal keys are neighbours, and whether each
    has the same key as the one before."""
    bits = np.uint64((1 << max(1, len(keys).bit_length())) - 1)
    order = (np.sort((keys & ~bits) | np.arange(len(keys), dtype=np.uint64)) & bits).astype(np.int64)
    ordered = keys[order]
    return order, np.concatenate([[False], ordered[1:] == ordered[:-1]])[:len(keys)]


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order, by sorting, which is faster than numpy's hashing."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]


def covered(n: int, at: np.ndarray, size: int) -> np.ndarray:
    """Which of n words lie in a run of ``size`` words that begins at one of ``at``."""
    change = np.zeros(n + 1, np.int32)
    change[at] = 1
    change[size:] -= change[:-size].copy() if size <= n else 0
    return np.cumsum(change[:n]) > 0


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut Arrow batches into pieces of about ``limit`` bytes of text, whole rows each."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary()) if batch.num_rows else []
        start, held = 0, 0
        for i, size in enumerate(texts and pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy()):
            if held and held + size > limit:
                yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
                start, held = i, 0
            held += int(size) + 64
        if batch.num_rows:
            yield batch.slice(start), texts.slice(start).to_pylist()


def record(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch of ``columns`` in the order and types of ``schema``."""
    return pa.RecordBatch.from_arrays([
        c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
        for f in schema for c in (columns[f.name],)], schema=schema)
