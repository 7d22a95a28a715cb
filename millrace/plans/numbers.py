"""The per-message trace of the summing streams, as a table.

A stream reports one update per key per micro-batch; this job gives the
total after every single message instead, per source task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.windows import running_total
from millrace.runtime import read_table


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per message id: its earliest delivery."""
    first = F.min(F.struct("emitted", "source_task", "num"))
    return feed.groupBy("msg_id").agg(first.alias("_f")).select(
        "msg_id", F.col("_f.source_task").alias("source_task"), F.col("_f.num").alias("num"),
        F.col("_f.emitted").alias("emitted"))


def number_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``msg_id, source_task, num, running_total`` in emitted order within each source task.

    Null numbers count as 0.  The running sum is spread over range
    partitions, so a source task holding a third of all messages does not
    run in one task.
    """
    msgs = first_deliveries(read_table(spark, tables_dir, "number_feed"))
    traced = running_total(msgs, "num", [F.col("emitted"), F.col("msg_id")], ["source_task"])
    return traced.select("msg_id", "source_task", "num", F.col("running_total").cast("bigint"))


# Reference SQL (DuckDB).
NUMBER_RUNNING_TOTAL_SQL = """WITH m AS (
  SELECT DISTINCT ON (msg_id) msg_id, source_task, num, emitted FROM number_feed
  ORDER BY msg_id, emitted, source_task, num)
SELECT msg_id, source_task, num,
       CAST(sum(coalesce(num, 0)) OVER (PARTITION BY source_task ORDER BY emitted, msg_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM m"""
