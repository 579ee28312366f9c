"""Clustering and sampling against plain versions of their rules, and the
toxicity score on held-out texts, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import centroids, resampling, toxicity

_random = random.Random(8)
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _plain_clusters(points, start, rounds):
    centers = points[start].copy()
    for last in [*[False] * rounds, True]:
        distances = ((points[:, None] - centers)**2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if last:
            return cluster, distances.min(axis=1), centers
        for k in range(len(centers)):
            if (cluster == k).any():
                centers[k] = points[cluster == k].sum(axis=0) // (cluster == k).sum()


@pytest.mark.parametrize("size", [1, 1e5])  # beyond the range in which doubles are exact, too
def test_clusters_equal_plain_rounds(spark, size):
    random_ = np.random.default_rng(3)
    vectors = (random_.normal(size=(300, 4)) + random_.integers(0, 4, (300, 1)) * 2) * size
    vectors[200:230] = vectors[0]  # a group of copies
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    left_out = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4), (905, [math.inf] * 4)]
    table = spark.createDataFrame(rows + [(*r, None, None) for r in left_out], "vec_id long, embedding array<double>, cluster string, id int")
    found = centroids.cluster_vectors(table.repartition(3), clusters=9, rounds=4, seed=5, dims=4, scale=16)
    start = sorted(range(300), key=lambda i: hashlib.sha256(f"5:{i}".encode()).hexdigest())[:9]
    cluster, distance, centers = _plain_clusters(np.floor(vectors * 16).astype(np.int64), start, 4)
    assert sorted(map(tuple, found.rows.collect())) == [(i, c, d) for i, (c, d) in enumerate(zip(cluster.tolist(), distance.tolist()))]
    assert found.centroids == centers.tolist()


def test_bounds_spare_comparisons():
    random_ = np.random.default_rng(4)
    centers = [random_.integers(-900, 900, (8, 4))]
    points = centers[0][random_.integers(0, 8, 500)] + random_.integers(-9, 9, (500, 4))
    state = [np.zeros(500, int), np.zeros(500), np.zeros(500), np.full(500, -1)]
    assert len(centroids.Rounds(centers).assign(points, *state)) == 500
    for _ in range(5):
        centers.append(centers[-1] + random_.integers(-9, 9, (8, 4)))
        assert len(centroids.Rounds(centers).assign(points, *state)) < 50
        assert (state[0] == centroids.squared_distances(points, centers[-1]).argmin(axis=1)).all()


def test_clusters_of_few_or_extreme_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    found = centroids.cluster_vectors(spark.createDataFrame([(1, [1e300, 0.0]), (1, [1e300, 0.0]), (None, [-1e300, 0.0])], schema), dims=2)
    assert sorted(r.distance for r in found.rows.collect()) == [0, 0, 0] and len(found.centroids) == 3
    found = centroids.cluster_vectors(spark.createDataFrame([], schema), dims=2)
    assert found.rows.count() == 0 and found.centroids == []


TEXTS = [None, "", " \n", "one", "...", "ÉÉ 日本 x", "a " * 30, "Echo " * 900, *["twin words stand here " * 6] * 3,
         *[" ".join(_random.choice(["River", "élan", "of", "stone-cold", "x9", "tin"]) for _ in range(_random.randrange(60))) for _ in range(60)]]


def _features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(LOWER))
    return [zlib.crc32(w) % 500 for w in [*words, *(a + b" " + b for a, b in zip(words, words[1:]))]], len(words)


def test_drawn_texts_equal_plain_version(spark):
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, score string, id int").repartition(3)
    target = ["River stone of tin", None, "cold river"]
    drawn = resampling.draw_texts(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, min_words=10, seed=3, buckets=500)
    source, wanted = (np.bincount([b for t in texts for b in _features(t)[0]], minlength=500) for texts in (TEXTS, target))
    gains = [math.floor(1000 * math.log((t + 1) * (source.sum() + 500) / ((s + 1) * (wanted.sum() + 500)))) for s, t in zip(source, wanted)]
    expected = {}
    for i, t in enumerate(TEXTS):
        buckets, words = _features(t)
        weight = sum(gains[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"3:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words >= 10]
    order = sorted((i for i, r in expected.items() if r[4]), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(order[:30 * len(order) // 100], 1):
        expected[i][3] = rank
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in drawn.collect()} == {i: r[:4] for i, r in expected.items()}


def test_drawing_with_equal_and_missing_ids_or_no_rows(spark):
    text = "some words that fill a line " * 5
    table = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (1, None)], "doc_id long, text string")
    drawn = resampling.draw_texts(table, table.limit(0), percent=50).collect()
    assert len(drawn) == 5 and sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2]
    assert resampling.draw_texts(table.limit(0), table).count() == 0


def test_checksums_of_joined_texts():
    parts = [(_random.randbytes(_random.randrange(9)), _random.randbytes(n)) for n in (0, 1, 2, 7, 300, 70_000)]
    sums = [np.array([zlib.crc32(p[k]) for p in parts], np.uint32) for k in (0, 1)]
    joined = resampling.joined_checksums(*sums, np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_words_across_automata(monkeypatch):
    whole = resampling.text_buckets([t and t.encode() for t in TEXTS])
    monkeypatch.setattr(resampling, "SCAN_BYTES", 50)
    assert all((a == b).all() for a, b in zip(whole, resampling.text_buckets([t and t.encode() for t in TEXTS])))


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; three invented words stand for insults, in several forms.
    insults = ["grumpfel", "GRUMPFELS", "zankbold!", "zankbolde", "snarvik"]
    calm = ["river", "stone", "lamp", "north", "quiet", "grass", "cloud", "seven"]

    def text(toxic):
        words = [_random.choice(calm) + str(_random.randrange(50)) for _ in range(_random.randrange(5, 300))]
        words[2] = _random.choice(insults) if toxic else words[2]
        return " ".join(words)

    labels = [(i, int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, text(t), "x") for i, t in labels] + [(None, None, "x"), (700, "", "x"), (700, "", "x")],
                                 "doc_id long, text string, score string").repartition(3)
    table = spark.createDataFrame(labels + [(700, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, table.where("doc_id % 3 <> 0"))
    scores = toxicity.score_toxicity(docs, model).collect()
    held_out = [(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scores if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 3 == 0]
    assert len(scores) == 603 and np.mean(held_out) > 0.98
    assert all(0 <= r.score < 0.5 for r in scores if r.doc_id in (None, 700))
    empty = toxicity.learn_toxicity(docs, table.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, empty).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_character_features_equal_plain_version(monkeypatch):
    texts = [b"ab abc ab", None, b"", "é日 x".encode(), b"word " * 40, b"x" * 500]
    held = Counter()
    for size in (1 << 18, 64):  # pieces that cut words
        monkeypatch.setattr(toxicity, "PIECE", size)
        text, bucket = toxicity.text_features(texts)
        held[tuple(zip(text.tolist(), bucket.tolist()))] += 1
    assert len(held) == 1
    plain = [len({f" {w} "[i:i + n] for w in (t or b"").decode().split() for n in (3, 4, 5) for i in range(len(w) + 3 - n)}) for t in texts]
    assert np.bincount(text, minlength=len(texts)).tolist() == plain
