"""Scores texts by a bigram model whose counts live in a Bloom filter.

A pair of tokens seen c times enters the filter as the entries (pair, 1) to
(pair, q), where q grows with the logarithm of c. Probing a pair for 1, 2, ...
until a probe fails gives its count back to within a factor of ``COUNT_BASE``,
in a few bits a pair. A token's probability after another is the pair's count,
smoothed by the token's own exact share of the corpus:

    p(w | h) = (count(h, w) + SMOOTHING * p(w)) / (count(h) + SMOOTHING)

The filter grows with the corpus, what is broadcast doesn't. Pairs are dealt by
their hashes to segments of a few megabytes of filter each, and a shard of
``SHARD_SEGMENTS`` segments is broadcast at a time. A block of texts asks for its
distinct pairs once; each shard is probed for the pairs that belong to it, and
the answers go back to the blocks. So every text is read three times, however
many shards there are. Exact token counts reach each block in the same way.

Tokens are words with A-Z as a-z, then one end mark, which also stands before
the first word. Null and empty texts are one end mark. Rows with equal ids are
each counted and scored. Without training rows all counts are 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute  # gives pa.compute
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.blocks import (PACKED, in_blocks, joined, pack_keys, packed, segment_bits, text_bytes,
                                   texts_of, unpack)
from storepulse.llm.text import find_words, mix
from storepulse.session import materialize, scratch_path

COUNT_BASE = 2.0
SMOOTHING = 1000.0
ENTRY_BITS = 10
PROBES = 4
SHARD_SEGMENTS = 32  # about 100 MB
END = np.uint64(0xE2D0F7E47E2D0F7D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SETTLED = PACKED + ", types long, tokens long, size long"


def tokens_of(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and where each text's begin (one more entry at the end)."""
    words = find_words([t and t.translate(_LOWER) for t in texts])
    tokens = np.full(len(words.hash) + len(texts), END)
    tokens[np.arange(len(words.hash)) + words.owner] = words.hash
    return tokens, words.first + np.arange(len(words.first))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A key for each token together with the one before it."""
    return mix(np.concatenate([[END], tokens[:-1]]) * _STEP + tokens)


def _counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often (or with what total weight) each occurs."""
    if weights is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if weights is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(weights, first) if len(first) else weights


def _entry_bits(keys: np.ndarray, level: int, size) -> Iterator[np.ndarray]:
    """The positions, one probe after another, of (key, level) among ``size`` bits."""
    x = mix(keys.astype(np.uint64) + np.uint64(level * int(_STEP) % 2**64))
    step = (x >> np.uint64(32)) | np.uint64(1)
    for _ in range(PROBES):
        yield x % size
        x = x + step


def build_segment(keys: np.ndarray, counts: np.ndarray) -> tuple[int, bytes]:
    """Filter bits for distinct 32-bit keys and their counts."""
    levels = 1 + np.floor(np.log(counts) / np.log(COUNT_BASE) + 1e-9).astype(np.int64)
    size = max(64, int(ENTRY_BITS * levels.sum()) // 8 * 8)
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in _entry_bits(keys[levels >= level], level, np.uint64(size)):
            bits[at] = True
    return size, np.packbits(bits, bitorder="little").tobytes()


def probe_segment(size: int, bits: bytes, keys: np.ndarray) -> np.ndarray:
    """For 32-bit keys the last level up to which the filter holds all their entries."""
    held, level = np.frombuffer(bits, np.uint8), 0
    levels, alive = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    while len(alive):
        found = np.ones(len(alive), bool)
        for at in _entry_bits(keys[alive], level + 1, np.uint64(size)):
            found &= (held[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        level += 1
        alive = alive[found]
        levels[alive] = level
    return levels


def _settle(blocked: DataFrame, bits: int) -> DataFrame:
    """What the blocks' distinct tokens and pairs come to, by segment.

    Segments of tokens answer each block with the tokens' training counts. Those
    of pairs, numbered after them, have a row with their filter (block -1) and
    keep each block's pairs for probing."""
    pairs_from = 1 << bits

    def ask(table: pa.Table) -> pa.Table:
        tokens, first = tokens_of(texts_of(table))
        learned = np.repeat(table.column("row").combine_chunks().field("training").to_numpy(zero_copy_only=False), np.diff(first))
        block, parts = table.column("block")[0].as_py(), []
        for kind, keys in enumerate((tokens, pairs_of(tokens))):
            keys, counts = _counted(keys, learned.astype(np.int64))
            part = pack_keys(block, bits, keys, counts.astype("<u4"), (keys >> np.uint64(32 - bits)).astype("<u4") if kind else None)
            if kind:
                part = part.set_column(0, "segment", pa.compute.add(part.column("segment"), pa.scalar(pairs_from, pa.int32())))
                part = part.set_column(2, "keys", pa.nulls(part.num_rows, pa.binary()))
            parts.append(part)
        return pa.concat_tables(parts)

    def settle(table: pa.Table) -> pa.Table:
        segment, blocks = table.column("segment")[0].as_py(), table.column("block").to_pylist()
        column, kind = ("keys", "<u8") if segment < pairs_from else ("second", "<u4")
        keys = list(unpack(table, column, kind))
        known, total = _counted(joined(keys, kind), joined(list(unpack(table, "first", "<u4")), "<u4").astype(np.int64))
        trained = total > 0
        if segment < pairs_from:
            row = (-1, None, None, int(trained.sum()), int(total.sum()), None)
            rows = [(block, total[np.searchsorted(known, k)].astype("<i8").tobytes(), None, None, None, None) for block, k in zip(blocks, keys)]
        else:
            size, held = build_segment(known[trained], total[trained])
            row = (-1, None, held, None, None, size)
            rows = [(block, None, k.tobytes(), None, None, None) for block, k in zip(blocks, keys)]
        block, first, second, types, tokens, size = zip(row, *rows)
        return pa.table({"segment": pa.array([segment] * len(block), pa.int32()), "block": pa.array(block, pa.int64()),
                         "keys": pa.nulls(len(block), pa.binary()), "first": pa.array(first, pa.binary()),
                         "second": pa.array(second, pa.binary()), "types": pa.array(types, pa.int64()),
                         "tokens": pa.array(tokens, pa.int64()), "size": pa.array(size, pa.int64())})

    return blocked.groupBy("block").applyInArrow(ask, PACKED).groupBy("segment").applyInArrow(settle, SETTLED)


def _probe_shards(settled: DataFrame, bits: int) -> list[DataFrame]:
    """For each block the levels of its distinct pairs, in the order of their keys; one table a shard."""
    parts, context = [], settled.sparkSession.sparkContext
    for low in range(1 << bits, 2 << bits, SHARD_SEGMENTS):
        shard = settled.where((F.col("shard") == low // SHARD_SEGMENTS) & (F.col("segment") >= 1 << bits))
        held = context.broadcast({r["segment"]: (r["size"], bytes(r["second"])) for r in shard.where("block < 0").select("segment", "size", "second").collect()})

        def probe(batches: Iterable[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                asked = zip(batch.column("segment").to_pylist(), batch.column("second").to_pylist())
                levels = [probe_segment(*held.value[segment], np.frombuffer(keys, "<u4")).tobytes() for segment, keys in asked]
                yield from packed(batch.column("segment"), batch.column("block"), [None] * len(levels), levels).to_batches()

        parts.append(materialize(shard.where("block >= 0").select("segment", "block", "second").mapInArrow(probe, PACKED), "pair-levels"))
        held.destroy()
    return parts


def score_texts(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text",
                smoothing: float = SMOOTHING) -> DataFrame:
    """One row per row of ``docs``: id, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` by single tokens and ``score`` by the
    model, both log10 probabilities. The model learns from rows where the column
    ``training`` is true."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                       F.coalesce(F.col(training), F.lit(False)).alias("training"))
    total = text_bytes(docs, "text")
    bits = segment_bits(total)
    blocked = in_blocks(docs, total, "id", "text", ["training"])
    path = scratch_path(docs.sparkSession, "settled-counts")
    # A segment is in one task, so each shard's folder gets few files.
    _settle(blocked, bits).withColumn("shard", F.floor(F.col("segment") / SHARD_SEGMENTS)).write.partitionBy("shard").parquet(path)
    settled = docs.sparkSession.read.schema(SETTLED + ", shard long").parquet(path)
    types, n_train = settled.agg(F.sum("types"), F.sum("tokens")).first()
    types, n_train = types or 0, n_train or 0
    unseen, pairs_from = n_train + 0.5 * (types + 1), 1 << bits

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, first = tokens_of(texts_of(texts))
        answers = answers.sort_by("segment")

        def answered(keys: np.ndarray, chosen: pa.Array, kind: str) -> np.ndarray:
            """The answer for each of ``keys``; answers are in the order of the distinct keys."""
            order = np.argsort(keys)
            distinct = np.cumsum(np.concatenate([[False], keys[order][1:] != keys[order][:-1]]))
            out = np.empty(len(keys), kind)
            out[order] = joined(list(unpack(answers.filter(chosen), "first", kind)), kind)[distinct]
            return out

        of_pairs = pa.compute.greater_equal(answers.column("segment"), pairs_from)
        seen = answered(tokens, pa.compute.invert(of_pairs), "<i8")
        levels = answered(pairs_of(tokens), of_pairs, "u1")
        found = np.where(levels > 0, COUNT_BASE ** (levels.astype(float) - 1), 0)
        share = (seen + 0.5) / unseen
        before = np.concatenate([[seen[first[1] - 1]], seen[:-1]])  # an end mark stands before each text
        logs = np.log10((found + smoothing * share) / (np.maximum(before, found) + smoothing))
        by_text = lambda x: np.add.reduceat(x, first[:-1])
        return pa.table({"id": texts.column("id"), "n_tokens": np.diff(first), "n_known": by_text((seen > 0).astype(np.int64)),
                         "base_score": by_text(np.log10(share)), "score": by_text(logs)})

    answers = reduce(DataFrame.union, _probe_shards(settled, bits),
                     settled.where((F.col("segment") < pairs_from) & (F.col("block") >= 0)).select("segment", "block", "keys", "first", "second"))
    scored = blocked.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"id {docs.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")
