"""The operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one result row for each
row of its table, with production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.blocks import read_table, stored
from feedflow.llm.collocations import mine_phrases
from feedflow.llm.decontamination import find_leaks
from feedflow.llm.language_model import score_texts
from feedflow.llm.line_templates import drop_recurring_lines
from feedflow.llm.near_duplicates import near_duplicate_classes
from feedflow.llm.neighbours import nearest_neighbours
from feedflow.llm.packing import pack_documents
from feedflow.llm.personal_data import KINDS, find_personal_data
from feedflow.llm.quality import score_quality
from feedflow.llm.url_filter import Rule, judge_urls
from feedflow.llm.vector_codes import compress_vectors


#: File of the byte-level tokenizer in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 1024.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the benchmark found in each document.

    Returns doc_id, n_words, n_hit, n_items, items_sha256, contaminated and
    n_near_items, the items found only with words missing or moved.
    """
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = find_leaks(docs, benchmark)
    names = F.sort_array(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


GOOD_FROM = 0.3


def _held_out() -> Column:
    """Whether a document's label is kept from the fit: one in five, by id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one, learned from four fifths of the labels.

    Returns doc_id, held_out, score and predicted, 1 where the score is at
    least ``GOOD_FROM``.
    """
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = score_quality(docs, labels.where(~_held_out()).withColumnRenamed("quality", "good"))
    return scored.select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines whose template recurs across documents.

    Returns doc_id, text and n_removed, the number of lines cut out.
    """
    cleaned = drop_recurring_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.withColumnRenamed("_removed", "n_removed")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near-duplicates.

    Returns doc_id, class_id (the least doc_id of the class) and links, the
    number of links found from its text to others.
    """
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is accepted.

    Returns page_id, host, path, rule (null where none fits), verdict and score.
    """
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one.

    Returns query_id, rank, vec_id and score, the Euclidean distance.
    """
    found = nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s[0].alias("a"), s[2].alias("kind"), s[1].alias("b"))))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"].cast("int")), s["a"], s["b"])), ","
    )


def _count_of(kind: int) -> Column:
    return F.size(F.filter("pattern_spans", lambda span: span[2] == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document.

    Returns doc_id, the numbers of e-mail and IP addresses, cards and phones
    that the patterns find, the SHA-256 of the list of these spans, and the
    list of all spans, those of the model included.
    """
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [_count_of(number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("pattern_spans")), 256).alias("base_sha256"),
        _listed(F.concat("pattern_spans", "model_spans")).alias("spans"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as a code of 16 codebook entries.

    Returns vec_id, code (two hex digits a part), error, label_error (the errors
    of all vectors with the same label) and codebooks_sha256.
    """
    codes = compress_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    rows = stored(codes.rows.select("vec_id", "label", "code", "error"), "vector-codes")
    errors = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codes.sha256()).alias("codebooks_sha256"),
    )


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents.

    Returns lang, rank, phrase, a, l, r, n and score.
    """
    found = mine_phrases(read_table(spark, data_dir, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from nine tenths of them.

    Returns doc_id, held_out (a tenth, by id), n_tokens, n_known, train_tokens,
    base_score (by word counts alone) and score.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
