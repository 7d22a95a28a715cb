"""Session, table and scratch-folder helpers shared by every job.

Jobs never pick machine-local folders on their own: anything they write for
themselves (materialised intermediates, scratch outputs, stream checkpoints)
goes under the folder the cluster names in ``spark.checkpoint.dir``, which is
a shared file system on a real cluster.  Only a local-mode session without
that setting gets a private folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "millrace", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs assume.

    UTC session time, ANSI mode, adaptive execution with skew-join splitting
    and partition coalescing, RocksDB stream state, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state (seen ids, running counts) in RocksDB on executor disk, with
        # changelog checkpoints, so state larger than memory stays cheap to commit.
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the folder the cluster configured.  When none is set, a local-mode
    session gets a fresh private folder (tests and single-machine runs); any
    other session must be given ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running these jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-ckpt-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/millrace/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Compute ``df`` once into a Parquet table under the checkpoint folder and read it back.

    Cuts the lineage, so a lost executor never recomputes the upstream plan,
    and the read-back is a columnar scan that later steps can prune.  Used
    where one result feeds several outputs, or where later steps need row
    numbers that must not change if a task is recomputed.  (An RDD
    ``checkpoint()`` would compute the plan twice unless cached.)  With
    ``partition_by`` (low-cardinality columns) a later filter on those
    columns reads only the matching folders.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder, e.g. ``flow_log``."""
    return spark.read.parquet(table_path(tables_dir, name))
