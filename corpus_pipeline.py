"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept and returns those it
keeps, with the columns of ``documents``; the last returns token sequences.
``run`` writes every stage's result to the checkpoint folder, so that a lost
executor costs one stage at most.

Ids may be missing or repeated; of rows with equal texts one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from storepulse.llm import packing, passages, repetition, simhash, templates
from storepulse.session import materialize


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that are very short, repeat themselves or consist of symbols."""
    return repetition.keep_unrepetitive(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    # Ids may be missing or repeated, so rows are told apart by a number, written so that it stays the same.
    rows = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no")), "numbered-documents")
    key = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "row_no")
    groups = simhash.near_duplicates(rows.select(key.alias("key"), F.col("row.text").alias("text")), "key", shingle_words=3, max_bits=3)
    copies = groups.where("key.row_no <> component_id.row_no").select(F.col("key.row_no").alias("copy"))
    return rows.join(copies, rows["row_no"] == copies["copy"], "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing left go."""
    carried = {c: f"c{n}" for n, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    rows = docs.select("doc_id", "text", *[F.col(f"`{c}`").alias(name) for c, name in carried.items()])
    left = passages.without_repeats(rows, carry=list(carried.values()), keep_spacing=True).where("n_removed = 0 or n_removed < n_words")
    values = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return left.select(*[(values[c] if c in values else F.col(carried[c])).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a benchmark question."""
    return templates.without_benchmark(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
