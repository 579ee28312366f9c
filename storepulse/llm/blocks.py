"""Questions about the whole corpus, asked by blocks of texts.

Texts are dealt into blocks of a few megabytes. A block sends each of its
distinct keys once, packed in sorted arrays, to the segment of the key space
that it falls in. The segment sees all blocks' keys and answers each block.
A key that every text holds is one entry a block, so no task gets more than
its share, and no table of keys is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute  # gives pa.compute
from pyspark.sql import DataFrame, functions as F

BLOCK_BYTES = 8 << 20
PACKED = "segment int, block long, keys binary, first binary, second binary"
_NAMES = [x.split()[0] for x in PACKED.split(", ")]


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """Bytes of all texts, with a little for each row."""
    return docs.agg(F.sum(F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)) + 64)).first()[0] or 0


def segment_bits(total_bytes: int) -> int:
    """Key-space segments, as a power of two, so that one holds the keys of about two blocks."""
    return max(5, (total_bytes // (2 * BLOCK_BYTES)).bit_length())


def in_blocks(docs: DataFrame, total_bytes: int, id_col: str, text_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """``block``, ``id``, ``text`` and a struct ``row`` of the ``carry`` columns."""
    blocks = max(32, total_bytes // BLOCK_BYTES)
    block = F.pmod(F.xxhash64(F.col(id_col), F.octet_length(F.col(text_col).cast("string"))), F.lit(blocks))
    return docs.select(block.alias("block"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       *([F.struct(*[F.col(c) for c in carry]).alias("row")] if carry else []))


def texts_of(table: pa.Table) -> list[bytes | None]:
    return table.column("text").cast(pa.binary()).to_pylist()


def pack_keys(block: int, bits: int, keys: np.ndarray, first: np.ndarray | None = None,
              second: np.ndarray | None = None) -> pa.Table:
    """Rows of ``PACKED`` for sorted keys, with up to two values each."""
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    cut = lambda x: [None if x is None else x[a:b].tobytes() for a, b in zip(edges, edges[1:]) if b > a]
    full = np.flatnonzero(np.diff(edges))
    return packed(full, [block] * len(full), cut(keys), cut(first), cut(second))


def packed(segments, blocks, keys, first=None, second=None) -> pa.Table:
    none = [None] * len(keys)
    return pa.Table.from_arrays([
        pa.array(segments, pa.int32()), pa.array(blocks, pa.int64()),
        *(pa.array(x if x is not None else none, pa.binary()) for x in (keys, first, second))], names=_NAMES)


def unpack(table: pa.Table, column: str, kind: str) -> Iterator[np.ndarray]:
    """The arrays of a packed column, row by row."""
    for value in table.column(column).to_pylist():
        yield np.frombuffer(value or b"", kind)


def joined(parts: Sequence[np.ndarray], kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def look_up(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands in a sorted table; len(table) if nowhere."""
    at = np.searchsorted(table, keys)
    found = at < len(table)
    found[found] = table[at[found]] == keys[found]
    return np.where(found, at, len(table))
