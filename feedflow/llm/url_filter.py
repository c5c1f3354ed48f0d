"""Judge URLs by rules and, where none fits, by character language models.

Rules name a host (with all its subdomains) and the start of a path. The URLs
that they decide teach two models what accepted and rejected URLs look like:
the probability of each character after the two before it, smoothed with that
after one character and after none. A URL's score is the difference of its
log-likelihoods under the two, by character; the threshold is the score that
best separates the URLs that the rules decide. All of it is DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.blocks import stored

#: Characters that the models tell apart. ^ stands before the first, 0 for any
#: digit and ~ for all others, so the models have 32**3 entries whatever the data.
SYMBOLS = "^abcdefghijklmnopqrstuvwxyz0/.-~"
#: How many observations the shorter context counts for.
SMOOTHING = 5.0
#: Scores are compared with thresholds in steps of this size, up to the limit.
SCORE_STEP = 0.01
SCORE_LIMIT = 5.0


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], string.ascii_uppercase, string.ascii_lowercase), parts[1]


def _by_rule(rules: Sequence[Rule], value: str) -> Column:
    """The ``value`` (rule or verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(
            rule.path
        )
        found = F.when(fits, F.lit(rule.verdict if value == "verdict" else rule.host + rule.path)).otherwise(found)
    return found


def _triples() -> Column:
    """A number for each character of host and path with the two before it."""
    text = F.translate(F.lower(F.concat("host", "path")), string.digits, "0" * 10)
    text = F.concat(F.lit("^^"), F.regexp_replace(text, r"[^a-z0/.\-]", "~"))
    codes = F.transform(F.split(text, ""), lambda c: F.position(c, F.lit(SYMBOLS)) - 1)
    codes = F.filter(codes, lambda c: c >= 0)
    return F.transform(
        F.slice(codes, F.lit(3), F.greatest(F.size(codes) - 2, F.lit(0))),
        lambda c, i: F.get(codes, i) * 1024 + F.get(codes, i + 1) * 32 + c,
    )


def character_weights(decided: DataFrame) -> DataFrame:
    """For each triple of characters, log P(accepted) - log P(rejected) of the third.

    ``decided`` has ``triple`` and ``verdict``; the result has a row for every
    triple there can be.
    """
    counts = decided.groupBy("triple").agg(
        *[F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in ("allow", "block")]
    )
    size = len(SYMBOLS)
    table = decided.sparkSession.range(size**3).select(F.col("id").cast("int").alias("triple"))
    table = table.join(counts, "triple", "left").fillna(0)
    table = table.withColumn("last", F.col("triple") % size).withColumn("pair", F.col("triple") % size**2)
    table = table.withColumn("before", F.floor(F.col("triple") / size))
    logs = []
    for verdict in ("allow", "block"):
        n = lambda *keys, verdict=verdict: F.sum(verdict).over(Window.partitionBy(*keys))
        share = (n("last") + 1) / (n(F.lit(0)) + size)
        share = (n("pair") + SMOOTHING * share) / (n(F.floor(F.col("pair") / size)) + SMOOTHING)
        share = (F.col(verdict) + SMOOTHING * share) / (n("before") + SMOOTHING)
        logs.append(F.log(share))
    return table.select("triple", (logs[0] - logs[1]).alias("weight"))


def best_threshold(scored: DataFrame) -> float | None:
    """The score from which to accept, so that both verdicts are met equally well.

    ``scored`` has ``score`` and the rules' ``verdict``. None if the rules give
    only one verdict.
    """
    step = F.round(F.greatest(F.least("score", F.lit(SCORE_LIMIT)), F.lit(-SCORE_LIMIT)) / SCORE_STEP).cast("int")
    counts = scored.groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"), F.count_if(F.col("verdict") == "block").alias("block")
    )
    rows = sorted(counts.collect())
    allowed, blocked = sum(r.allow for r in rows), sum(r.block for r in rows)
    if not allowed or not blocked:
        return None
    best, threshold, missed, caught = -1.0, 0.0, 0, 0
    for row in rows:
        quality = (allowed - missed) / allowed + caught / blocked
        if quality > best:
            best, threshold = quality, (row.step - 0.5) * SCORE_STEP
        missed, caught = missed + row.allow, caught + row.block
    return threshold


def judge_urls(pages: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """The columns ``keep`` with host, path, rule, verdict and score of each ``url``.

    ``rule`` is null where none fits; ``verdict`` is then the models'. A URL
    without host and path (null ones too) scores 0. Equal URLs are judged alike,
    each row for itself. If the rules' URLs all have one verdict, or there are
    none, the models accept everything.
    """
    new = ("host", "path", "rule", "verdict", "score")
    keep = [name for name in keep if name.lower() not in new]
    host, path = host_and_path(F.col("url"))
    judged = (
        pages.select(F.struct(F.lit(True).alias("_"), *[F.col(f"`{name}`") for name in keep]).alias("_kept"), host.alias("host"), path.alias("path"))
        .withColumn("rule", _by_rule(rules, "rule"))
        .withColumn("verdict", _by_rule(rules, "verdict"))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    judged = stored(judged, "url-filter")
    decided = judged.where("verdict is not null").select("verdict", F.explode(_triples()).alias("triple"))
    weights = F.broadcast(stored(character_weights(decided), "url-filter"))
    scores = (
        judged.select("_row", F.explode(_triples()).alias("triple"))
        .join(weights, "triple")
        .groupBy("_row")
        .agg(F.avg("weight").alias("score"))
    )
    scored = stored(judged.join(scores, "_row", "left").fillna(0.0, ["score"]), "url-filter")
    threshold = best_threshold(scored.where("verdict is not null"))
    accepted = F.lit(True) if threshold is None else F.col("score") >= threshold
    by_model = F.when(accepted, "allow").otherwise("block")
    kept = [F.col(f"_kept.`{name}`") for name in keep]
    return scored.select(*kept, "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")
