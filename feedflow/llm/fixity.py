"""Find damaged records of WARC archives by comparing hash trees of two replicas.

Each record is hashed, then each range of an archive's bytes from the hashes of
the records that the archive's index has there, then each group of neighbouring ranges, up to the
root. Where the roots of two replicas agree, nothing below is looked at; where
they differ, only the differing branches are followed, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedflow.llm.blocks import stored

RANGE_BYTES = 1 << 16
FANOUT = 16
#: Groupings above the ranges; one root spans 4 GB, a longer archive has several.
LEVELS = 4


def warc_record(url: Column, body: Column) -> Column:
    """A WARC response record; nulls count as empty."""
    url, body = F.coalesce(url, F.lit("")), F.coalesce(body, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head, body, F.lit("\r\n\r\n"))


def archive_index(records: DataFrame) -> DataFrame:
    """``archive``, ``position`` and ``offset`` of each record, as an archive is written.

    ``records`` has ``archive``, ``position`` (the order in the archive) and
    ``record``. Only lengths are moved, never the records.
    """
    lengths = records.select(
        F.coalesce("archive", F.lit(-1)).alias("archive"),
        "position",
        F.coalesce(F.octet_length("record").cast("long"), F.lit(0)).alias("length"),
    )
    lengths = lengths.groupBy("archive", "position").agg(F.sum("length").alias("length"))
    before = Window.partitionBy("archive").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return lengths.select("archive", "position", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def record_hashes(records: DataFrame, index: DataFrame) -> DataFrame:
    """``archive``, ``position``, ``offset`` and ``hash`` of each record of a replica.

    Offsets are those of ``index``, the archive's stored index, for every replica:
    a lost or resized record moves no other. A record that the index lacks has the
    offset 0. Records of one position are hashed together.
    """
    hashed = records.select(
        F.coalesce("archive", F.lit(-1)).alias("archive"),
        "position",
        F.coalesce(F.sha2("record", 256), F.lit("")).alias("hash"),
    )
    hashed = hashed.groupBy("archive", "position").agg(F.array_join(F.sort_array(F.collect_list("hash")), ",").alias("hash"))
    known = index.select("archive", F.col("position").alias("_position"), "offset")
    same = (hashed["archive"] == known["archive"]) & hashed["position"].eqNullSafe(known["_position"])
    return hashed.join(known, same, "left").select(
        hashed["archive"], "position", F.coalesce("offset", F.lit(0)).alias("offset"), "hash"
    )


def _joined(nodes: DataFrame, node: Column) -> DataFrame:
    """The nodes one level up: a hash of each group's places and hashes, in order."""
    place = F.concat_ws("/", F.lpad(F.col("node").cast("string"), 20, "0"), F.col("position").cast("string"))
    parts = F.sort_array(F.collect_list(F.concat_ws(":", place, "hash")))
    return nodes.groupBy("archive", node.alias("node")).agg(
        F.lit(None).cast("long").alias("position"), F.sha2(F.array_join(parts, ","), 256).alias("hash")
    )


def hash_tree(hashes: DataFrame) -> list[DataFrame]:
    """Nodes (archive, node, position, hash) of each level, from records up to the roots.

    Only records have a position.
    """
    levels = [hashes.select("archive", F.col("offset").alias("node"), "position", "hash")]
    for level in range(LEVELS + 1):
        size = FANOUT if level else RANGE_BYTES
        levels.append(stored(_joined(levels[-1], F.floor(F.col("node") / size)), "fixity"))
    return levels


def differing_records(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``archive``, ``position``, ``offset`` and ``problem`` of each record that differs.

    Both sides are results of ``record_hashes``; ``problem`` is ``changed``,
    ``missing`` (from ``theirs``) or ``added`` (to it). Equal replicas, and empty
    ones, give no rows.
    """
    trees = [hash_tree(stored(side, "fixity")) for side in (ours, theirs)]
    suspects = None
    for level in range(LEVELS + 1, -1, -1):
        a, b = trees[0][level], trees[1][level]
        if suspects is not None:
            size = FANOUT if level else RANGE_BYTES
            parents = suspects.select("archive", F.col("node").alias("parent")).distinct()
            a, b = (
                side.withColumn("parent", F.floor(F.col("node") / size)).join(parents, ["archive", "parent"], "left_semi")
                for side in (a, b)
            )
        both = a.select("archive", "node", "position", "hash", F.lit(None).cast("string").alias("other")).union(
            b.select("archive", "node", "position", F.lit(None).cast("string"), "hash")
        )
        suspects = both.groupBy("archive", "node", "position").agg(F.max("hash").alias("hash"), F.max("other").alias("other"))
        suspects = suspects.where(~F.col("hash").eqNullSafe(F.col("other")))
        suspects = stored(suspects, "fixity")
    problem = F.when(F.col("other").isNull(), "missing").when(F.col("hash").isNull(), "added").otherwise("changed")
    return suspects.select("archive", "position", F.col("node").alias("offset"), problem.alias("problem"))
