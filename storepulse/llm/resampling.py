"""Draws the texts that look most like those of a target collection.

Features are a text's words and pairs of neighbouring words, hashed to
``buckets`` buckets by CRC-32. A bucket gains weight by how much commoner it is
among the target's features than among all texts'. A text's weight is the mean
over its features; with random noise of the right shape added, the texts with
the highest scores are a sample without replacement by importance.

Each few megabytes of text compile their distinct words, with a space on each
side, into an Aho-Corasick automaton. A word carries its checksum and its
length. Scanning the text gives these payloads in order, and the checksum of
two neighbours follows from theirs alone, so no pair is ever spelled out.

Words are ASCII letters (A-Z as a-z), digits and everything beyond ASCII. Null
and empty texts have no features and weight 0. Repeated rows are each counted
and scored; rows with equal ids get equal noise and are ranked in any order. A
null id counts as an empty one. Without a target all features are equally rare
there. Other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from storepulse.llm.text import text_slices
from storepulse.session import materialize

BUCKETS = 10_000
SCAN_BYTES = 1 << 20  # text whose words share an automaton

#: ASCII capitals to small letters, everything else in ASCII but letters and digits to a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _zeros_appended() -> list[np.ndarray]:
    """For 1, 2, 4, ... bytes: what appending so many zero bytes makes of each byte of a checksum."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, np.uint32(0xEDB88320) ^ (byte >> 1), byte >> 1).astype(np.uint32)
    step = np.stack([byte, *(np.arange(256, dtype=np.uint32) << (8 * k - 8) for k in (1, 2, 3))])
    tables = [step]
    for _ in range(31):
        tables.append(_appended(tables[-1], tables[-1]))
    return tables


def _appended(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


_ZEROS = _zeros_appended()


def joined_checksums(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts made of two parts, from the parts' checksums."""
    moved, left, k = first.copy(), second_length.copy(), 0
    while left.any():
        at = np.flatnonzero(left & 1)
        moved[at] = _appended(_ZEROS[k], moved[at])
        left >>= 1
        k += 1
    return moved ^ second


def _payloads(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Checksum and length of every word of ``text``, whose words are separated by one space."""
    words = sorted(set(text.split()))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for k, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", k)
    if not words:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    automaton.make_automaton()
    found = np.fromiter((k for _, k in automaton.iter(f" {text.decode('latin-1')} ")), np.int64)
    return (np.fromiter(map(zlib.crc32, words), np.uint32, len(words))[found],
            np.fromiter(map(len, words), np.int64, len(words))[found])


def text_buckets(texts: list[bytes | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text that each belongs to, and each text's number of words."""
    words = [(t or b"").translate(_PLAIN).split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    text, parts, at = b" ".join([w for own in words for w in own]), [], 0
    while at < len(text):
        stop = text.find(b" ", at + SCAN_BYTES)
        stop = len(text) if stop < 0 else stop
        parts.append(_payloads(text[at:stop]))
        at = stop + 1
    sums = np.concatenate([np.zeros(0, np.uint32), *(p[0] for p in parts)])
    lengths = np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])
    owner = np.repeat(np.arange(len(texts)), counts)
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    spaced = joined_checksums(sums[pair], np.full(len(pair), zlib.crc32(b" "), np.uint32), np.ones(len(pair), np.int64))
    pairs = joined_checksums(spaced, sums[pair + 1], lengths[pair + 1])
    return np.concatenate([sums, pairs]).astype(np.int64) % buckets, np.concatenate([owner, owner[pair]]), counts


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, texts in text_slices(batches):
            total += np.bincount(text_buckets(texts, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["bucket", "n"])

    rows = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "bucket int, n long")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy(int)] = found["n"].to_numpy(int)
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares of the two."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(t + 1) * float(all_source + n) / (float(s + 1) * float(all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number fixed by the id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def weigh_texts(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_words``, ``n_features`` and ``weight``."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            bucket, owner, words = text_buckets(texts, len(gains))
            n, total = np.bincount(owner, minlength=len(texts)), np.zeros(len(texts), np.int64)
            order = np.argsort(owner, kind="stable")
            held = np.flatnonzero(n)
            if len(held):
                total[held] = np.add.reduceat(gains[bucket[order]], (np.cumsum(n) - n)[held])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             names=["id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def draw_texts(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS,
               id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_features``, ``weight``, ``score`` and ``rank``. The
    highest scores among texts of ``min_words`` words or more are drawn, ``percent`` of those
    texts, ties to the smaller id; ``rank`` counts the drawn from 1 and is null for the rest."""
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_col, buckets))
    rows = weigh_texts(docs, gains, id_col, text_col)
    rows = materialize(rows.select("id", "n_features", "weight", (F.col("weight") + _noise(F.col("id"), seed)).alias("score"),
                                   (F.col("n_words") >= min_words).alias("eligible")), "scored-texts")
    # Scores are whole thousandths of logarithms, so there are at most some 10,000 of them, and noise gives
    # each a small share of the texts. A text's rank is its place among equal scores after all higher ones.
    scores = rows.where("eligible").groupBy("score").count().toPandas().sort_values("score", ascending=False)
    above, drawn = scores["count"].cumsum() - scores["count"], int(scores["count"].sum()) * percent // 100
    scores = [(int(s), int(a)) for s, a in zip(scores["score"], above) if a < drawn]
    spark = docs.sparkSession
    least = scores[-1][0] if scores else None
    chosen = (F.col("eligible") & (F.col("score") >= F.lit(least))) if scores else F.lit(False)
    higher = F.broadcast(spark.createDataFrame(scores, "score long, above long"))
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last()))
    ranked = rows.where(chosen).join(higher, "score").withColumn("rank", F.col("above") + place)
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .unionByName(rows.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank"))))
