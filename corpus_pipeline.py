"""Prepare a folder's documents for training, from raw texts to packed sequences.

``run(spark, data_dir)`` sends the table ``documents`` through ``STAGES``. Each
stage takes (spark, docs, data_dir), works on all that the one before it kept,
and returns what is left, with the columns of ``documents``; the last returns the
packed pieces. What a stage returns is written to the shared checkpoint folder
and read again, so a lost executor costs only part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedflow.llm.blocks import read_table, stored
from feedflow.llm.decontamination import without_leaks
from feedflow.llm.line_templates import drop_recurring_lines
from feedflow.llm.near_duplicates import without_near_duplicates
from feedflow.llm.packing import pack_documents
from feedflow.llm.quality import score_quality
from feedflow.llm.queries import GOOD_FROM, TOKENIZER_FILE


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality discriminant rejects; learns from all labels."""
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "good")
    scored = score_quality(docs, labels, docs.columns)
    return scored.where(scored.score >= GOOD_FROM).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines out of the texts whose template recurs across unrelated documents."""
    return drop_recurring_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, from the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
