"""Table stores: Parquet folders or a JDBC database.

A store maps a table name to a location. ``ParquetStore`` keeps each table
in a folder (or file) under a root; ``JdbcStore`` reaches a database such as
MySQL through Spark's JDBC source, which needs the database's driver on the
classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ParquetStore:
    """Tables kept as Parquet under ``root``; ``layout`` names each table's
    location relative to it, e.g. ``"stored_{name}.parquet"``."""

    root: str
    layout: str = "{name}"

    def location(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.layout.format(name=name)}"


@dataclass(frozen=True)
class JdbcStore:
    """Tables in a database reached at JDBC ``url``; ``properties`` holds the
    user, password and driver class supplied by the caller."""

    url: str
    properties: dict = field(default_factory=dict)


def read_table(
    spark: SparkSession,
    store,
    name: str,
    partition_on: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Scan a whole table.

    Parquet is read in parallel by file and row group, without a shuffle. A database
    is read over one connection unless ``partition_on`` names a numeric column: then
    ``num_partitions`` queries run in parallel, each for a range of it between the
    smallest and largest value, which a query on the server finds. Every row is read
    exactly once: rows with a null key fall into the first range.
    """
    if isinstance(store, JdbcStore):
        if partition_on is None:
            return spark.read.jdbc(store.url, name, properties=store.properties)
        bounds_sql = f"(SELECT MIN({partition_on}) AS lo, MAX({partition_on}) AS hi FROM {name}) b"
        lo, hi = spark.read.jdbc(store.url, bounds_sql, properties=store.properties).first()
        if lo is None:
            return spark.read.jdbc(store.url, name, properties=store.properties)
        return spark.read.jdbc(
            store.url,
            name,
            column=partition_on,
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=num_partitions,
            properties=store.properties,
        )
    return spark.read.parquet(store.location(name))


def write_table(df: DataFrame, store, name: str, mode: str = "append") -> None:
    """Write ``df`` to table ``name``; append creates a missing table."""
    if isinstance(store, JdbcStore):
        df.write.jdbc(store.url, name, mode=mode, properties=store.properties)
        return
    df.write.mode(mode).parquet(store.location(name))
