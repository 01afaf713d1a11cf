"""From raw documents to packed training sequences, one operator after another.

Every stage takes the documents that the stage before it kept and returns those
it keeps, with the same columns; the last one returns the packed pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.llm import decontamination, jaccard_join, packing, quality, secret_scan
from tailpipe.session import write_once
from tailpipe.sources.tables import read_table

#: Near-duplicates share this percentage of their five-word shingles.
SHINGLE_WORDS, ALIKE_PERCENT = 5, 80


def without_clashes(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage that adds columns to documents which may have columns of the same names.

    All but the text go under other names in the meantime.
    """
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c != "text"}
    done = stage(docs.withColumnsRenamed(names))
    return done.select([F.col(names.get(c, c)).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality grader rejects.

    It learns from the rated documents of the stage's input.
    """
    rated = quality.rated_documents(docs, read_table(spark, data_dir, "labels"))
    grader = quality.train_grader(rated, quality.GOOD + 1)
    return without_clashes(docs, lambda rows: quality.grade_documents(rows, grader, keep_text=True).where("selected"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates."""
    groups = jaccard_join.near_duplicates(docs, SHINGLE_WORDS, ALIKE_PERCENT)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.contained_items(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    text = secret_scan.masked(F.col("text"), F.col("secrets"))
    masked = without_clashes(docs, lambda rows: secret_scan.find_secrets(rows).withColumn("text", text))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", keep_good),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_items),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each one's result written before the next begins."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, data_dir), name)
    return docs
