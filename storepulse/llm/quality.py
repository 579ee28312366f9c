"""A quality score from a generalised additive model with pairwise interactions.

Each text becomes a few numbers about its words, lines and repetition. Each
feature has a lookup table over quantile bins, and so have the pairs of
features that explain most of what single features leave over. The tables are
learned by boosting in cycles: feature after feature, a shallow tree on that
feature alone is fitted to the current errors and a fraction of it is added to
the feature's table. A score is a sum of table entries, so every decision can
be read off.

The model learns from at most ``SAMPLE_ROWS`` labelled rows (those with the
least hashed ids), whose features are all that reaches the driver; every text
is scored. Null and empty texts have features of 0. Without labelled rows the
score is 0.5 everywhere. Repeated rows are each scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from storepulse.llm.text import equal_groups, find_words, mix, text_slices

SAMPLE_ROWS = 20_000
BINS, PAIR_BINS = 32, 8
CYCLES, PAIRS, RATE = 60, 5, 0.2
MIN_LEAF = 10  # rows on each side of a split

_IS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "symbols": b"#*$%&|<>{}[]=_~^@\\/", "digits": b"0123456789", "capitals": bytes(range(65, 91)), "stops": b".!?", "exclaims": b"!",
    "lines": b"\n"}.items()}
FEATURES = ("log_words", "word_length", "distinct_words", "stutter", "repeated_runs", *_IS)


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares are per word."""
    words = find_words(texts)
    n, owner = words.counts, words.owner
    most = np.maximum(n, 1)
    by_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[words.first])

    def repeated(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        order, same = equal_groups(mix(keys + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        return np.bincount(of[order[same]], minlength=len(n))

    stutter = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (owner[1:] == owner[:-1])])[:len(owner)]
    at, runs = words.windows(6)
    marks = [np.diff(np.concatenate([[0], np.cumsum(table[words.raw])])[words.begin]) - (name == "lines") for name, table in _IS.items()]
    return np.column_stack([np.log1p(n), by_text(words.end - words.start) / most, (n - repeated(words.hash, owner)) / most,
                            by_text(stutter) / most, repeated(runs, owner[at]) / most, *(m / most for m in marks)])


@dataclass
class AdditiveModel:
    """Bin edges of each feature, and a table for each feature or pair of features."""

    edges: list[np.ndarray] = field(default_factory=list)
    start: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    paired: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T)])

    def coarse(self, bins: np.ndarray) -> np.ndarray:
        """The bins of the pair tables; a feature with few values keeps them apart."""
        return bins * PAIR_BINS // np.array([len(e) + 1 for e in self.edges])

    def probability(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.start)
        if self.single and len(features):
            bins = self.bins(features)
            for table, at in zip(self.single, bins.T):
                total += table[at]
            coarse = self.coarse(bins)
            for (i, j), table in self.paired.items():
                total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _split(error: np.ndarray, weight: np.ndarray, count: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of binned errors in two; place 0 if none helps."""
    e, w, n = np.cumsum(error)[:-1], np.cumsum(weight)[:-1], np.cumsum(count)[:-1]
    gain = e**2 / (w + 1) + (error.sum() - e)**2 / (weight.sum() - w + 1) - error.sum()**2 / (weight.sum() + 1)
    gain[(n < MIN_LEAF) | (count.sum() - n < MIN_LEAF)] = 0
    best = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[best]), best + 1) if len(gain) and gain[best] > 1e-9 else (0.0, 0)


def _tree(error: np.ndarray, weight: np.ndarray, count: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree on one binned feature, as its value in each bin."""
    gain, cut = _split(error, weight, count) if depth else (0.0, 0)
    if not cut:
        return np.full(len(error), error.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(error[s], weight[s], count[s], depth - 1) for s in (slice(cut), slice(cut, None))])


def _pair_tree(error: np.ndarray, weight: np.ndarray, count: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts one feature of a pair, then the other on each side; its gain and table."""
    best = (0.0, np.zeros(error.shape))
    for turned in (False, True):
        e, w, n = (x.T if turned else x for x in (error, weight, count))
        for cut in range(1, len(e)):
            sides = [[x[s].sum(axis=0) for x in (e, w, n)] for s in (slice(cut), slice(cut, None))]
            if min(side[2].sum() for side in sides) < MIN_LEAF:
                continue
            gain = sum(side[0].sum()**2 / (side[1].sum() + 1) + _split(*side)[0] for side in sides)
            gain -= e.sum()**2 / (w.sum() + 1)
            if gain > best[0]:
                table = np.repeat([_tree(*side, depth=1) for side in sides], [cut, len(e) - cut], axis=0)
                best = (gain, table.T if turned else table)
    return best


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from labels 0 and 1."""
    if not len(labels):
        return AdditiveModel()
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = AdditiveModel([np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in features.T], float(np.log(share / (1 - share))))
    model.single = [np.zeros(BINS) for _ in features.T]
    bins = model.bins(features)
    coarse, total = model.coarse(bins), np.full(len(labels), model.start)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    def on_pair(i: int, j: int) -> tuple[float, np.ndarray]:
        cell, (e, w) = coarse[:, i] * PAIR_BINS + coarse[:, j], errors()
        return _pair_tree(*(np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, -1) for x in (e, w, np.ones(len(e)))))

    for _ in range(CYCLES):
        for k, at in enumerate(bins.T):
            e, w = errors()
            step = RATE * _tree(np.bincount(at, e, BINS), np.bincount(at, w, BINS), np.bincount(at, minlength=BINS))
            model.single[k] += step
            total += step[at]
    chosen = sorted(combinations(range(features.shape[1]), 2), key=lambda p: -on_pair(*p)[0])[:PAIRS]
    model.paired = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in chosen}
    for _ in range(CYCLES // 3):
        for i, j in chosen:
            step = RATE * on_pair(i, j)[1]
            model.paired[i, j] += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """The model learned from ``docs`` whose ids have a label of 0 or 1 in ``labels``."""
    sample = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(sample), "id")

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(text_features(texts)))], names=["label", "features"])

    found = rows.select("label", "text").mapInArrow(compute, "label int, features array<double>").toPandas()
    found = found.sort_values("features", key=lambda c: c.map(tuple))  # the same model whatever the order of tasks
    return fit(np.array(found["features"].tolist()).reshape(-1, len(FEATURES)), found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the probability of label 1."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.probability(text_features(texts)))], names=["id", "score"])

    return docs.mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
