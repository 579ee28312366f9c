"""The corpus operators with production settings, as functions of
``(spark, tables_dir)`` over the parquet tables ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storepulse.llm import (centroids, language, licenses, ngram_model, packing, passages, quality, repetition, resampling, simhash,
                            templates, toxicity, warc)
from storepulse.session import scratch_path

ACCEPTED_QUALITY = 0.7
TOXIC_FROM = 0.5


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold from 0 for each document, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a bigram model of the others; every fifth is held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", (_fold(5) != 1).alias("training"))
    scores = ngram_model.score_texts(docs, "training")
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, verbatim or with other numbers and names."""
    return templates.benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat themselves too much to be kept."""
    return repetition.repetition_rules(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as token sequences of up to 2048 tokens, almost without padding."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of what is left."""
    left = passages.without_repeats(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    tagger = language.learn_languages(docs.where(_fold(4) != 2))
    return language.label_languages(docs, tagger).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name, and where."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, learned from three quarters of the labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.learn_quality(docs, _table(spark, tables_dir, "labels").where(_fold(4) != 2))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= ACCEPTED_QUALITY).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written to WARC archives and read back."""
    return warc.archive_round_trip(_table(spark, tables_dir, "pages"), scratch_path(spark, "archives"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster out of 40, with the clusters' inertia and a digest of their centroids."""
    found = centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"), clusters=40, rounds=5, seed=2, dims=64, scale=256)
    digests = spark.createDataFrame([(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(found.centroids)],
                                    "cluster int, centroid_sha256 string")
    # An inertia beyond a long is null.
    inertia = found.rows.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = found.rows.agg(F.try_sum("distance")).first()[0]
    return (found.rows.join(F.broadcast(inertia.join(digests, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from four fifths of the labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, tables_dir, "labels").where(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of the documents drawn for their likeness to the benchmark's texts, in order."""
    return resampling.draw_texts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
