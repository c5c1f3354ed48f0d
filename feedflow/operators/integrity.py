"""Audits and clean-ups of stored entity tables.

Nothing enforces the links between the tables: authors seen only inside
retweets never reach ``users``, and originals need not be stored. These jobs
find the dangling links and undo repeated writes. Each audit is a chain of
aggregations with no join: "missing from the other table" is the union of
both sides aggregated once per key, so an author, original or id that fills
a third of a table is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.operators.dedup import first_by


def _missing_from(counts: DataFrame, key: str, value: str, known_ids: DataFrame) -> DataFrame:
    """Rows of ``counts`` (one per ``key``) whose key is not among ``known_ids``.

    An anti-join written as one aggregation over the union of both sides:
    each side is combined map-side before the single shuffle on ``key``, so a
    key that fills a third of either table is one row per input partition by
    then, and no join strategy or broadcast has to be chosen.
    """
    marked = counts.select(key, value, F.lit(False).alias("known")).unionByName(
        known_ids.select(F.col("id").alias(key), F.lit(None).cast(counts.schema[value].dataType).alias(value), F.lit(True).alias("known"))
    )
    merged = marked.groupBy(key).agg(F.max(value).alias(value), F.max("known").alias("known"))
    return merged.where(~F.col("known") & F.col(value).isNotNull()).select(key, value)


def orphan_tweet_authors(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Tweet authors with no row in ``users``: ``user_id`` and its tweet rows."""
    per_author = (
        tweets.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("tweets"))
    )
    return _missing_from(per_author, "user_id", "tweets", users.where(F.col("id").isNotNull()))


def orphan_retweet_originals(retweets: DataFrame, tweets: DataFrame) -> DataFrame:
    """Retweeted originals with no row in ``tweets``: ``original_id`` and the
    number of distinct retweets pointing to it."""
    # Distinct (original, retweet) pairs first, shuffled on both columns so
    # the retweets of one hot original spread over many tasks; then a count
    # per original, which combines map-side before its own shuffle.
    pairs = retweets.where(F.col("original_id").isNotNull()).select("original_id", "id").distinct()
    per_original = pairs.groupBy("original_id").agg(F.count("id").alias("retweets"))
    return _missing_from(per_original, "original_id", "retweets", tweets.where(F.col("id").isNotNull()))


def first_inserted(table: DataFrame) -> DataFrame:
    """One row per non-null id: the earliest inserted. Rows tied on that time
    are repeats of one write, so any of them stands for all."""
    return first_by(table.where(F.col("id").isNotNull()), ["id"], ["inserted_at"])
