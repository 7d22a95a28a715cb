"""Streaming jobs: running sums over number messages, word counts over a watched
folder, log-segment ingestion and hourly landing, app-log cleaning and topic decoding.

Every job reads a file stream, keeps its progress and state in a checkpoint
folder, and runs over what is available before stopping (``availableNow``),
so a scheduler can run it repeatedly: each run resumes where the last one
stopped without losing or repeating input.  Results land in repeat-safe
sinks (see ``millrace.streaming.sinks``); ``current_*`` functions read them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.time import utc_hour
from millrace.operators.applogs import clean_app_logs
from millrace.operators.weblogs import join_visits, parse_access_lines, status_by_hour, visit_parts
from millrace.streaming import sinks
from millrace.streaming.sources import (
    NUMBER_SCHEMA,
    comma_words,
    decode_messages,
    log_line_stream,
    message_file_stream,
    number_lines,
    record_stream,
    text_file_stream,
)

ACCEPT_RANGE = (0, 10)  # numbers accepted by the accept/reject stream
JOB_SHARDS = 6  # deterministic shards of the sharded sum
JOB_CONSUMERS = list(range(6))  # consumers that each receive every number
HASH_KEY = "wordCount"  # the hash the word counts are kept in
ROLL_RECORDS = 500_000  # words per output file, about 5 MB of short words


def numbers(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    return record_stream(spark, source, NUMBER_SCHEMA, files_per_batch)


# --- running sums -----------------------------------------------------------

def number_sum(msgs: DataFrame) -> DataFrame:
    """Global ``total`` and ``messages`` over rows with a number."""
    valid = msgs.where(F.col("num").isNotNull())
    return valid.agg(F.sum("num").cast("bigint").alias("total"),
                     F.count(F.lit(1)).cast("bigint").alias("messages"))


def keyed_sum(msgs: DataFrame) -> DataFrame:
    """Sum per routing flag, taken before the increment: odd numbers have flag 0."""
    valid = msgs.where(F.col("num").isNotNull())
    return valid.groupBy(F.pmod(F.col("num") - 1, F.lit(2)).cast("int").alias("flag")).agg(
        F.sum("num").cast("bigint").alias("total"))


def sharded_sum(msgs: DataFrame, shards: int = JOB_SHARDS) -> DataFrame:
    """Partial sums over deterministic shards of the message id; they add up to the total."""
    valid = msgs.where(F.col("num").isNotNull())
    return valid.groupBy(F.pmod(F.col("msg_id"), F.lit(shards)).cast("int").alias("shard")).agg(
        F.sum("num").cast("bigint").alias("total"))


def fanout_sum(msgs: DataFrame, consumers: list[int] = JOB_CONSUMERS) -> DataFrame:
    """Every consumer receives every number, so each keeps the full total.

    Each row is copied once per consumer with ``explode`` over the fixed
    consumer list; the grouped sum then combines per consumer.
    """
    valid = msgs.where(F.col("num").isNotNull())
    copies = valid.select(F.explode(F.array(*[F.lit(c) for c in consumers])).alias("consumer"), "num")
    return copies.groupBy(F.col("consumer").cast("int").alias("consumer")).agg(
        F.sum("num").cast("bigint").alias("total"))


def route_by_range(msgs: DataFrame, low: int = ACCEPT_RANGE[0], high: int = ACCEPT_RANGE[1]) -> DataFrame:
    """Add ``status``: accepted for numbers in ``[low, high]``, otherwise rejected."""
    ok = F.col("num").between(low, high)
    return msgs.withColumn("status", F.when(ok.eqNullSafe(True), "accepted").otherwise("rejected"))


def status_totals(checked: DataFrame) -> DataFrame:
    return checked.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("messages"),
                                        F.sum("num").cast("bigint").alias("total"))


def replay_safe_sum(msgs: DataFrame) -> DataFrame:
    """Global sum where each message id counts once however often it is delivered.

    The set of seen ids is kept in the checkpointed state store.
    """
    return number_sum(msgs.dropDuplicates(["msg_id"]))


def run_number_job(spark: SparkSession, job: str, source: str, checkpoint: str,
                   table_dir: str, files_per_batch: int | None = None) -> None:
    """Run one number-summing job over the messages available in ``source``."""
    msgs = numbers(spark, source, files_per_batch)
    if job == "accept_reject":
        checked = route_by_range(msgs)
        totals_dir = f"{table_dir}/totals"
        rejects_dir = f"{table_dir}/rejects"

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            batch.where(F.col("status") == "rejected").drop("status").write.mode("overwrite") \
                .parquet(f"{rejects_dir}/batch_id={batch_id}")
            totals = status_totals(batch)
            totals.write.mode("overwrite").parquet(f"{totals_dir}/batch_id={batch_id}")
            batch.unpersist()

        sinks.run_available(checked.writeStream.outputMode("append").foreachBatch(write), checkpoint)
        return
    builders = {
        "number_sum": number_sum, "keyed_sum": keyed_sum, "sharded_sum": sharded_sum,
        "fanout_sum": fanout_sum, "replay_safe_sum": replay_safe_sum,
    }
    sinks.write_updates(builders[job](msgs), table_dir, checkpoint, "update")


NUMBER_JOB_KEYS = {"number_sum": [], "keyed_sum": ["flag"], "sharded_sum": ["shard"],
                   "fanout_sum": ["consumer"], "replay_safe_sum": []}


def current_number_result(spark: SparkSession, job: str, table_dir: str) -> DataFrame:
    """The running result of a number job after its runs so far."""
    if job == "accept_reject":
        per_batch = spark.read.parquet(f"{table_dir}/totals")
        return per_batch.groupBy("status").agg(
            F.sum("messages").cast("bigint").alias("messages"),
            F.sum("total").cast("bigint").alias("total"))
    view = sinks.current_view(spark, table_dir, NUMBER_JOB_KEYS[job])
    if job in ("number_sum", "replay_safe_sum"):
        return view.select("total", "messages")
    return view


def current_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows the accept/reject stream routed to its reject table."""
    return spark.read.parquet(f"{table_dir}/rejects").drop("batch_id")


# --- word counts over a watched folder -----------------------------------------

def feed_words(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    return comma_words(text_file_stream(spark, source, "*.txt", files_per_batch))


def word_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def run_word_count(spark: SparkSession, source: str, checkpoint: str, table_dir: str,
                   files_per_batch: int | None = None) -> None:
    """Running count per word; each batch lands the counts it changed."""
    sinks.write_updates(word_counts(feed_words(spark, source, files_per_batch)), table_dir, checkpoint)


def current_word_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.current_view(spark, table_dir, ["word"]).select("word", "count")


def run_word_count_hash(spark: SparkSession, source: str, checkpoint: str, table_dir: str,
                        files_per_batch: int | None = None) -> None:
    """Running counts set as text fields of the ``wordCount`` hash, one folder per batch."""
    counts = word_counts(feed_words(spark, source, files_per_batch))
    hashed = counts.select(F.lit(HASH_KEY).alias("hash_key"), F.col("word").alias("field"),
                           F.col("count").cast("string").alias("value"))
    sinks.write_updates(hashed, table_dir, checkpoint)


def current_hash(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current value of each hash field: the one from the latest batch that set it."""
    return sinks.current_view(spark, table_dir, ["hash_key", "field"]).select("hash_key", "field", "value")


def prepare_upsert_table(spark: SparkSession, url: str, table: str = "wordcount") -> None:
    """Create the target ``table(id, word, count)``.

    Databases compare text without its trailing spaces and cannot index long
    text, so the key is a hash of the word.
    """
    sinks.jdbc_execute(spark, url, [
        f'CREATE TABLE {table} ("id" CHAR(64) NOT NULL PRIMARY KEY, "word" CLOB, "count" BIGINT)'])


def run_word_count_upsert(spark: SparkSession, source: str, checkpoint: str, url: str,
                          table: str = "wordcount", files_per_batch: int | None = None) -> None:
    """Running counts upserted into a relational table; a new count replaces the old."""
    counts = word_counts(feed_words(spark, source, files_per_batch))
    writer = sinks.jdbc_upsert_writer(url, table, ["id"], ["id", "word", "count"], "id CHAR(64)")
    keyed = counts.withColumn("id", F.sha2("word", 256))
    sinks.run_available(keyed.writeStream.outputMode("update").foreachBatch(writer), checkpoint)


def read_upsert_table(spark: SparkSession, url: str, table: str = "wordcount") -> DataFrame:
    return spark.read.jdbc(url, table).select(F.col("word"), F.col("count").cast("bigint"))


def run_words_to_files(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                       files_per_batch: int | None = None, roll_records: int = ROLL_RECORDS) -> None:
    """Append every split word as one text line to rolling files.

    The file sink commits each batch in its own log, so a replayed batch
    adds no lines.
    """
    words = feed_words(spark, source, files_per_batch).select(F.col("word").alias("value"))
    sinks.run_available(
        words.writeStream.format("text").option("path", out_dir)
        .option("maxRecordsPerFile", roll_records).outputMode("append"), checkpoint)


# --- logs ---------------------------------------------------------------------

ROLLED_SEGMENT = r"(^|/)access\.log\.[0-9]+$"  # rolled segments: access.log.<digits>
COLLECTED_NAME = r"(^|/)access\.log\.[^/]*$"  # collected files: names starting access.log.


def run_resume_logs(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                    charset: str = "UTF-8", files_per_batch: int | None = None) -> None:
    """Ingest rolled log segments as numbered lines; after a restart, already-read files are skipped.

    Each batch replaces its own ``batch_id=N`` folder of ``out_dir``.
    """
    lines = log_line_stream(spark, source, "access.log.*", charset, files_per_batch)
    rolled = lines.where(F.col("file_path").rlike(ROLLED_SEGMENT))
    store = sinks.batch_table_writer(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        store(number_lines(batch).drop("collected"), batch_id)

    sinks.run_available(rolled.writeStream.outputMode("append").foreachBatch(write), checkpoint)


def run_ingest_hourly(spark: SparkSession, source: str, checkpoint: str, table_dir: str,
                      archive_dir: str | None = None, files_per_batch: int | None = None
                      ) -> list[tuple[str, int]]:
    """Land lines of collected ``access.log.*`` files under the hour they were collected.

    The hour comes from the collection time (the file's arrival), never from
    the text of a line.  Each batch replaces its own ``hour=H/batch_id=N``
    folders, so a repeated batch adds nothing; a path seen again is skipped.
    With ``archive_dir`` the source files of a batch are moved there when the
    next batch starts, which may be in the next run.
    Returns the ``(hour, batch_id)`` folders this run wrote.
    """
    lines = log_line_stream(spark, source, "access.log.*", "UTF-8", files_per_batch, archive_dir)
    collected = lines.where(F.col("file_path").rlike(COLLECTED_NAME))
    written: list[tuple[str, int]] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        (number_lines(batch).withColumn("hour", utc_hour(F.col("collected"))).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", "batch_id").parquet(table_dir))
        # Hours of one batch: a handful of rows, whatever the batch size.
        landed = batch.sparkSession.read.schema(LANDED_SCHEMA).parquet(table_dir).where(F.col("batch_id") == batch_id)
        written.extend((r["hour"], batch_id) for r in landed.select("hour").distinct().collect())

    sinks.run_available(collected.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    return written


LANDED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("collected", T.TimestampType()),
    T.StructField("hour", T.StringType()), T.StructField("batch_id", T.LongType()),
])


def landed_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed log table: ``hour, file_path, line_no, line, collected``."""
    return (spark.read.schema(LANDED_SCHEMA).parquet(table_dir)
            .select("hour", "file_path", "line_no", "line", "collected"))


def retained(landed: DataFrame, now: str, hours: int = 24) -> DataFrame:
    """Rows of hours whose start is at most ``hours`` before ``now`` (later hours stay too)."""
    start = F.to_timestamp(F.col("hour"), "yyyy-MM-dd-HH")
    cutoff = F.to_timestamp(F.lit(now)) - F.expr(f"INTERVAL {int(hours)} HOURS")
    return landed.where(start >= cutoff)


def expired_hours(spark: SparkSession, table_dir: str, now: str, hours: int = 24) -> list[str]:
    """Hour partitions whose start is strictly more than ``hours`` before ``now``."""
    start = F.to_timestamp(F.col("hour"), "yyyy-MM-dd-HH")
    cutoff = F.to_timestamp(F.lit(now)) - F.expr(f"INTERVAL {int(hours)} HOURS")
    rows = landed_hours(spark, table_dir).select("hour").distinct().where(start < cutoff).collect()
    return sorted(r["hour"] for r in rows)


def expire_landed(spark: SparkSession, table_dir: str, written: list[tuple[str, int]],
                  now: str, hours: int = 24) -> list[str]:
    """Delete the data of the expired ``hour=H/batch_id=N`` folders that one ingest run wrote.

    ``written`` is what ``run_ingest_hourly`` returned, so only folders this
    program created are ever removed; expired hours landed by earlier runs
    are reported by ``expired_hours`` and left to the owner of the table.
    Returns the paths of the emptied folders.
    """
    clock = dt.datetime.fromisoformat(now)
    if clock.tzinfo is not None:
        clock = clock.astimezone(dt.timezone.utc).replace(tzinfo=None)
    cutoff = clock - dt.timedelta(hours=int(hours))
    doomed = sorted({f"{table_dir}/hour={h}/batch_id={b}" for h, b in written
                     if h is not None and dt.datetime.strptime(h, "%Y-%m-%d-%H") < cutoff})
    # With limit(0) Spark plans no rows; else every write asks Python workers for them.
    nothing = spark.createDataFrame(
        [], "file_path STRING, line_no BIGINT, line STRING, collected TIMESTAMP").limit(0)
    for folder in doomed:
        nothing.write.mode("overwrite").parquet(folder)
    return doomed


# --- web requests ---------------------------------------------------------------

def _requests(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Readable requests of collected access logs as a stream."""
    lines = log_line_stream(spark, source, "access.log.*", files_per_batch=files_per_batch)
    collected = lines.where(F.col("file_path").rlike(COLLECTED_NAME))
    return parse_access_lines(collected).where(F.col("at").isNotNull())


def run_web_status(spark: SparkSession, source: str, checkpoint: str, table_dir: str,
                   files_per_batch: int | None = None) -> None:
    """Requests and bytes per hour of request and status, over all files so far.

    No line is too late: the state holds one small row per hour and status,
    so every hour can stay open.  Each batch lands the rows it changed.
    """
    sinks.write_updates(status_by_hour(_requests(spark, source, files_per_batch)), table_dir, checkpoint)


def current_web_status(spark: SparkSession, table_dir: str) -> DataFrame:
    return sinks.current_view(spark, table_dir, ["hour", "status"])


def run_web_visits(spark: SparkSession, source: str, checkpoint: str, table_dir: str,
                   files_per_batch: int | None = None) -> None:
    """Keep the parts that visits consist of, over all files so far.

    A late request changes the part of its own half hour.  ``current_web_visits`` joins the parts
    anew, so it may lengthen a visit, start one between two others or join two into one.
    """
    sinks.write_updates(visit_parts(_requests(spark, source, files_per_batch)), table_dir, checkpoint)


def current_web_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every client's visits after the runs so far: ``address, agent, started, ended, requests, errors, bytes``."""
    return join_visits(sinks.current_view(spark, table_dir, ["address", "agent", "slot"]))


# --- app logs and topics --------------------------------------------------------

APP_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("received", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def run_app_log_clean(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                      files_per_batch: int | None = None) -> None:
    """Clean app-log lines as they arrive and land them under ``android/`` and ``ios/``.

    Seen log ids are kept in checkpointed state, so a repeat arriving in a
    later batch is dropped.  Each batch replaces its own ``batch_id=N``
    folder under each platform.
    """
    logs = record_stream(spark, source, APP_LOG_SCHEMA, files_per_batch)
    cleaned = clean_app_logs(logs, "line", ("log_id",)).dropDuplicates(["log_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name in ("android", "ios"):
            part = batch.where(F.col("platform") == name)
            if part.limit(1).count():
                part.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        batch.unpersist()

    sinks.run_available(cleaned.writeStream.outputMode("append").foreachBatch(write), checkpoint)


def read_platform_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """All landed app-log rows of both platform folders."""
    return spark.read.option("recursiveFileLookup", "true").parquet(out_dir)


def run_messages_decode(spark: SparkSession, messages: DataFrame, checkpoint: str, out_dir: str) -> None:
    """Decode every consumed payload to text and append it to ``out_dir``."""
    sinks.run_available(decode_messages(messages).writeStream.format("parquet")
                        .option("path", out_dir).outputMode("append"), checkpoint)


def message_files(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    return message_file_stream(spark, source, files_per_batch)
