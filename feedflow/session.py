"""Session settings and scratch locations shared by the jobs.

Jobs that write (streaming checkpoints, sink tables, copies) place their files
under the folder the cluster names in ``spark.checkpoint.dir``. That folder
must be shared storage on a cluster; only a local-mode session without the
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All feed times are UTC instants. Parsing in this library never depends
    on the session zone, but rendering timestamps (``show``, ``toPandas``,
    ``date_format``) does, so jobs pin it for stable output.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local-mode session gets a new temporary folder, which is
    also registered as its checkpoint folder; any other master raises, since a
    machine-local folder cannot serve a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared "
                "storage that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any storage Spark reaches."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root and read back.

    Later steps start from these files, which outlive any executor.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, on local disk with changelog
    checkpoints, instead of executor memory.

    Dedup and first-sighting state lasts for the life of a query, so large
    feeds need it. Set before a query first starts; a checkpoint keeps the
    store it was created with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
