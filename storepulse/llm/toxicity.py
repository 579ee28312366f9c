"""A toxicity score from the character sequences inside a text's words.

A text's features are the sequences of ``SIZES`` characters in its words (with
a space on each side), hashed to ``BUCKETS`` buckets. Each present feature has
as its value the logarithm of how much commoner it is in toxic than in other
labelled texts, and a logistic regression learns a weight for each. Only the
``FEATURES`` buckets with the strongest evidence take part.

The model learns from at most ``SAMPLE_ROWS`` labelled rows, those with the
least hashed ids; every whole text is scored. Ids that are null have no label.
Null and empty texts have no features and get the score of a text without
evidence. Without labelled rows the score is 0.5 everywhere. Repeated rows are
each scored; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.text import distinct, equal_groups, find_words, mix, text_slices
from storepulse.session import materialize

SIZES = (3, 4, 5)
BUCKETS = 1 << 16
FEATURES = 2048
SAMPLE_ROWS = 8000
PRIOR_TEXTS = 10.0  # imagined texts that hold each feature, toxic in the usual share
STEPS, RATE, SHRINK = 150, 0.05, 1e-4
PIECE = 1 << 18  # characters hashed at once

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the words' character sequences, and the word that each belongs to."""
    text = " " + b" ".join(words).decode("utf-8", "replace").lower() + " "
    chars = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    buckets, owners, before = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for lo in range(0, len(chars), PIECE):
        piece = chars[lo:lo + PIECE + max(SIZES) - 1]
        space = piece == 32
        spaces = np.concatenate([[0], np.cumsum(space)])
        key = np.zeros(len(piece), np.uint64)
        values = mix(piece.astype(np.uint64) + _STEP)
        for size in range(1, max(SIZES) + 1):
            if size > len(piece):
                break
            key = key[:len(piece) - size + 1] * _STEP + values[size - 1:]
            if size in SIZES:
                at = np.flatnonzero(spaces[size - 1:len(key) + size - 1] == spaces[1:len(key) + 1])
                at = at[at < PIECE]
                buckets.append((mix(key[at]) % np.uint64(BUCKETS)).astype(np.int64))
                owners.append(before + spaces[at + 1] - 1)
        before += int(space[:PIECE].sum())
    return np.concatenate(buckets), np.concatenate(owners)


def text_features(texts: list[bytes | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text's number and a bucket that it has, in order; of ``wanted``
    (sorted) buckets their places there."""
    words = find_words(texts)
    order, same = equal_groups(words.hash)
    first, which = order[~same], np.empty(len(order), np.int64)
    which[order] = np.cumsum(~same) - 1
    bucket, word = _word_features([words.raw[a:b].tobytes() for a, b in zip(words.start[first], words.end[first])])
    if wanted is not None:
        place = np.full(BUCKETS, -1)
        place[wanted] = np.arange(len(wanted))
        known = place[bucket] >= 0
        bucket, word = place[bucket[known]], word[known]
    order = np.argsort(word, kind="stable")
    bucket, counts = bucket[order], np.bincount(word, minlength=len(first))
    begin = np.cumsum(counts) - counts
    owner, word = np.divmod(distinct(words.owner * max(1, len(first)) + which), max(1, len(first)))
    parts = []
    for lo in range(0, len(owner), PIECE):  # a text's words are neighbours
        own, w = owner[lo:lo + PIECE], word[lo:lo + PIECE]
        n = counts[w]
        at = np.repeat(begin[w] - np.cumsum(n) + n, n) + np.arange(n.sum())
        parts.append(distinct(np.repeat(own, n) * BUCKETS + bucket[at]))
    return np.divmod(distinct(np.concatenate([np.zeros(0, np.int64), *parts])), BUCKETS)


@dataclass
class ToxicityModel:
    """``weights`` for the buckets ``buckets`` (sorted), count ratios included."""

    buckets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    start: float = 0.0

    def probability(self, texts: list[bytes | None]) -> np.ndarray:
        text, feature = text_features(texts, self.buckets)
        return 1 / (1 + np.exp(-self.start - np.bincount(text, self.weights[feature], len(texts))))


def fit(text: np.ndarray, feature: np.ndarray, labels: np.ndarray, ratios: np.ndarray) -> tuple[float, np.ndarray]:
    """Logistic regression on features (pairs of a text and a feature) whose values are ``ratios``."""
    share = np.clip(labels.mean(), 0.01, 0.99)
    start, values = np.log(share / (1 - share)), ratios[feature]
    parameters = np.concatenate([[start], np.zeros(len(ratios))])
    mean, square = np.zeros((2, len(parameters)))
    for step in range(1, STEPS + 1):
        total = parameters[0] + np.bincount(text, parameters[1 + feature] * values, len(labels))
        errors = 1 / (1 + np.exp(-total)) - labels
        slope = np.concatenate([[errors.sum()], np.bincount(feature, errors[text] * values, len(ratios))]) / len(labels)
        slope[1:] += SHRINK * parameters[1:]
        mean = 0.9 * mean + 0.1 * slope  # Adam
        square = 0.99 * square + 0.01 * slope**2
        parameters -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return float(parameters[0]), parameters[1:] * ratios


def learn_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """The model learned from ``docs`` whose ids have a label of 0 or 1 in ``labels``."""
    sample = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "id")

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            text, bucket = text_features(texts)
            offsets = np.searchsorted(text, np.arange(len(texts) + 1))
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bucket, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), found], names=["label", "buckets"])

    rows = materialize(rows.select("label", "text").mapInArrow(compute, "label int, buckets array<int>"), "labelled-features")
    n, toxic = rows.agg(F.count("label"), F.sum("label")).first()
    if not n:
        return ToxicityModel()
    share = min(max(toxic / n, 0.01), 0.99)
    held = rows.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.sum("label").alias("toxic"), F.count("label").alias("texts"))
    ratio = (F.log((F.col("toxic") + PRIOR_TEXTS * share) / (F.col("texts") - F.col("toxic") + PRIOR_TEXTS * (1 - share)))
             - float(np.log(share / (1 - share))))
    best = (held.select("bucket", ratio.alias("ratio"), "texts")
            .orderBy((F.abs("ratio") * F.sqrt("texts")).desc(), "bucket").limit(FEATURES).toPandas().sort_values("bucket"))
    buckets, ratios = best["bucket"].to_numpy(np.int64), best["ratio"].to_numpy(float)
    chosen = F.array_sort(F.array_intersect("buckets", F.lit(buckets.tolist()).cast("array<int>")))
    found = rows.select("label", chosen.alias("buckets")).toPandas()
    found = found.sort_values("buckets", key=lambda c: c.map(tuple), kind="stable").sort_values("label", kind="stable")
    text = np.repeat(np.arange(len(found)), found["buckets"].map(len))
    feature = np.searchsorted(buckets, np.concatenate([np.zeros(0, np.int64), *found["buckets"]]).astype(np.int64))
    start, weights = fit(text, feature, found["label"].to_numpy(float), ratios)
    return ToxicityModel(buckets, weights, start)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the probability that it is toxic."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.probability(texts))], names=["id", "score"])

    return docs.mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
