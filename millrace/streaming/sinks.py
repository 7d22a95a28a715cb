"""Repeat-safe streaming sinks.

``foreachBatch`` may run the same batch id twice after a failure, so every
sink here writes absolute values in a way that a repeated batch overwrites
itself: one folder per batch id, replaced whole, or a keyed upsert.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

# Statement timeout, in seconds, for relational upserts.
JDBC_TIMEOUT_S = 30


# The most tasks that Spark looks up a batch's files in.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_available(query_builder, checkpoint: str) -> None:
    """Run a query over everything available now, in micro-batches, then stop.

    Progress and state live in ``checkpoint``; calling again later resumes
    exactly where the previous run stopped.  The files of a batch are looked up
    in one task per core; Spark would start a task for every file.
    """
    spark = SparkSession.active()
    most = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(most), spark.sparkContext.defaultParallelism)))
    try:
        query: StreamingQuery = (query_builder.option("checkpointLocation", checkpoint)
                                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, most)
    if query.exception() is not None:
        raise query.exception()


def batch_table_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to its own ``batch_id=N`` folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    return write


def write_updates(updates: DataFrame, table_dir: str, checkpoint: str,
                  mode: str = "update") -> None:
    """Run an aggregating stream, landing each batch's changed rows in ``table_dir``."""
    run_available(updates.writeStream.outputMode(mode).foreachBatch(batch_table_writer(table_dir)),
                  checkpoint)


# Snapshots of a batch table live in a folder that partition discovery skips.
SNAPSHOTS = "_snapshots"


def committed_snapshot(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """``(batch id covered, folder)`` of the newest fully written snapshot, if any."""
    try:
        marks = spark.read.parquet(f"{table_dir}/{SNAPSHOTS}/committed")
    except AnalysisException:
        return None
    newest = marks.agg(F.max_by(F.struct("upto", "folder"), F.col("upto")).alias("m")).first()["m"]
    return None if newest is None else (newest["upto"], newest["folder"])


def _latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    grouped = rows.groupBy(*keys) if keys else rows.groupBy()
    return grouped.agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def current_view(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """The latest written row per key (the whole latest row when there are no keys).

    Reads the newest committed snapshot plus only the batch folders after it,
    so the cost of a read stops growing with the number of batches once
    ``compact_view`` runs now and then.
    """
    rows = spark.read.parquet(table_dir)
    snapshot = committed_snapshot(spark, table_dir)
    if snapshot is not None:
        upto, folder = snapshot
        snap = spark.read.parquet(f"{table_dir}/{SNAPSHOTS}/{folder}").withColumn(
            "batch_id", F.lit(upto).cast(rows.schema["batch_id"].dataType))
        rows = rows.where(F.col("batch_id") > upto).unionByName(snap)
    return _latest_rows(rows, keys)


def compact_view(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> int | None:
    """Write the current view as a snapshot covering every batch written so far.

    Run it between stream runs.  Nothing is removed or overwritten: the
    snapshot goes to a new, uniquely named folder, and a one-row marker
    written after it commits the snapshot, so a snapshot cut short by a
    failure is never read.  Returns the batch id the snapshot covers
    (``None`` when there are no batches yet).
    """
    try:
        rows = spark.read.parquet(table_dir)
    except AnalysisException:
        return None
    upto = rows.agg(F.max("batch_id")).first()[0]
    current = committed_snapshot(spark, table_dir)
    if upto is None or (current is not None and current[0] >= upto):
        return upto
    folder = f"upto-{int(upto)}-{uuid.uuid4().hex}"
    current_view(spark, table_dir, keys).write.mode("errorifexists").parquet(
        f"{table_dir}/{SNAPSHOTS}/{folder}")
    spark.createDataFrame([(int(upto), folder)], "upto BIGINT, folder STRING").write.mode(
        "append").parquet(f"{table_dir}/{SNAPSHOTS}/committed")
    return upto


def _connection(spark: SparkSession, url: str):
    jvm = spark.sparkContext._jvm
    return jvm.java.sql.DriverManager.getConnection(url)


def jdbc_execute(spark: SparkSession, url: str, statements: Sequence[str]) -> None:
    """Run SQL statements through the JVM's JDBC driver, each with the statement timeout."""
    conn = _connection(spark, url)
    try:
        for sql in statements:
            stmt = conn.createStatement()
            stmt.setQueryTimeout(JDBC_TIMEOUT_S)
            stmt.execute(sql)
            stmt.close()
    finally:
        conn.close()


def jdbc_upsert_writer(url: str, table: str, keys: Sequence[str], cols: Sequence[str],
                       column_types: str | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function upserting each batch into a relational table by ``keys``.

    The batch is written in parallel to a staging table, then one ``MERGE``
    replaces the values of existing keys and inserts new ones.  Rows carry
    absolute values, so a repeated batch leaves the table unchanged.
    ``column_types`` declares staging column types the database needs for
    comparing keys (e.g. ``"word VARCHAR(32672)"`` instead of a CLOB).
    """
    stage = f"{table}_stage"

    def q(c: str) -> str:
        return f'"{c}"'

    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in cols if c not in keys)
    merge = (f"MERGE INTO {table} t USING {stage} s ON {on} "
             f"WHEN MATCHED THEN UPDATE SET {sets} "
             f"WHEN NOT MATCHED THEN INSERT ({', '.join(q(c) for c in cols)}) "
             f"VALUES ({', '.join('s.' + q(c) for c in cols)})")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        writer = (batch.select(*cols).write.mode("overwrite").option("truncate", "true")
                  .option("queryTimeout", JDBC_TIMEOUT_S))
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(url, stage)
        jdbc_execute(spark, url, [merge])
    return write
