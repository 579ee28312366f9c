"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

1. Each text gets a 64-bit fingerprint: a bit is set when more than half of
   its shingles' XXH64 hashes have it set.
2. Equal fingerprints become one node. Two fingerprints at most d bits apart
   agree on at least ``BLOCKS - d`` of ``BLOCKS`` bit blocks, so nodes that
   share any such choice of blocks are the candidates; no pair is missed.
3. Within a candidate bucket, distances to fixed pivot fingerprints are
   tabulated. By the triangle inequality a pair whose distances to any pivot
   differ by more than d is further than d apart and is dropped; the others
   are verified bit by bit. A bucket yields a spanning forest, not all pairs.
4. Connected groups over all links carry their smallest id.

Fingerprints of copies are merged before any bucket is formed, so a bucket
holds distinct fingerprints that already agree on half their bits; even a
huge group of near copies has few of those.

Null or empty texts have fingerprint 0 and are linked like any other. Repeated
rows keep one row each. A null id never becomes a group's id unless the whole
group has none. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.text import text_slices
from storepulse.operators.connected_groups import connected_components
from storepulse.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCKS = 6
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; A-Z count as a-z."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    runs = zip(*(words[k:] for k in range(shingle_words)))
    hashes = b"".join([digest(b" ".join(run), SEED) for run in runs])
    total, counts = len(hashes) // 8, np.zeros(64, np.int64)
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for at in range(0, total, 1 << 16):
        counts += np.unpackbits(table[at:at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, and the fingerprint as a signed long ``fp``, of every row."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], names=["id", "fp"])

    return docs.mapInArrow(compute, f"id {docs.schema['id'].dataType.simpleString()}, fp long")


def bucket_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect all of ``prints`` that chains of close pairs connect."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    unseen = np.arange(len(prints))
    links: list[tuple[int, int]] = []
    todo: list[int] = []
    while len(unseen) or todo:
        if not todo:
            todo, unseen = [int(unseen[0])], unseen[1:]
        one = todo.pop()
        near = unseen[np.abs(table[unseen] - table[one]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[one]) <= max_bits]
        if len(near):
            links += [(one, int(x)) for x in near]
            todo += near.tolist()
            unseen = unseen[~np.isin(unseen, near, assume_unique=True)]
    return links


def _block_keys(max_bits: int) -> list[int]:
    """Bit masks of every choice of blocks on which a close pair can agree."""
    edges = [round(k * 64 / BLOCKS) for k in range(BLOCKS + 1)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, BLOCKS - max_bits)]


def fingerprint_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``src``, ``dst``: links between distinct fingerprints ``fp`` at most ``max_bits`` apart."""
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must lie between 0 and {BLOCKS - 1}")
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*[F.struct(F.lit(k).cast("int").alias("which"), F.col("fp").bitwiseAND(F.lit(signed(mask))).alias("bits"))
                     for k, mask in enumerate(_block_keys(max_bits))])
    rows = nodes.select("fp", F.explode(keys).alias("key")).select("fp", "key.which", "key.bits")
    shared = (rows.groupBy("which", "bits").agg(F.min("fp").alias("low"), F.max("fp").alias("high"),
                                                F.collect_list("fp").alias("prints"))
              .where("low < high").select("prints"))

    def link(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for prints in frame["prints"]:
                prints = np.asarray(prints, np.int64)
                if pairs := bucket_links(prints.view(np.uint64), max_bits):
                    yield pd.DataFrame(prints[np.array(pairs)], columns=["src", "dst"])

    return shared.mapInPandas(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` in hex and ``component_id``,
    the smallest id of all rows that chains of close fingerprints connect it with."""
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = materialize(rows.groupBy("fp").agg(F.min("id").alias("least")), "fingerprint-nodes")
    groups = connected_components(fingerprint_links(nodes, max_bits))
    labelled = nodes.join(groups, nodes["fp"] == groups["node"], "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = labelled.join(smallest, "component").select("fp", "component_id")
    return rows.join(of_print, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
