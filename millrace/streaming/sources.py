"""Streaming sources: typed record files, text files in a watched tree, log segments, topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.text import split_fields, utf8_text
from millrace.runtime import materialize

NUMBER_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("source_task", T.IntegerType()),
    T.StructField("num", T.IntegerType()), T.StructField("emitted", T.TimestampType()),
])

# Files older than this, relative to the newest file seen, are still picked up.
MAX_FILE_AGE = "36500d"


def record_stream(spark: SparkSession, path: str, schema: T.StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """Parquet record files arriving in a folder tree, oldest first."""
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFileAge", MAX_FILE_AGE))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def text_file_stream(spark: SparkSession, path: str, glob: str = "*.txt",
                     files_per_batch: int | None = None) -> DataFrame:
    """Lines of new files under a watched tree whose names match ``glob``.

    Each file is read once: the checkpoint remembers which paths were taken,
    which replaces renaming files after reading them.
    """
    reader = (spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
              .option("pathGlobFilter", glob).option("maxFileAge", MAX_FILE_AGE))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path).select(F.col("_metadata.file_path").alias("file_path"),
                                    F.col("value").alias("line"))


def comma_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per comma-separated word; inner and leading empty words kept, trailing dropped."""
    return lines.select(F.explode(split_fields(F.col(line), ",")).alias("word"))


def log_line_stream(spark: SparkSession, path: str, glob: str = "*",
                    charset: str = "UTF-8", files_per_batch: int | None = None,
                    archive_dir: str | None = None) -> DataFrame:
    """Lines of new log files: ``file_path, block_start, line, collected``.

    Large files are split into blocks that are read by separate tasks;
    ``number_lines`` numbers the lines of a batch.  ``charset`` decodes files not
    written in UTF-8; in it a newline must be the single byte 10, and only that
    byte.  ``collected`` is the file's modification time, i.e. when the
    collector placed it.  With ``archive_dir`` (outside ``path``) files that
    were read are moved there.
    """
    reader = (spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
              .option("pathGlobFilter", glob).option("maxFileAge", MAX_FILE_AGE))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    content = F.col("value").cast("binary")
    return reader.text(path).select(
        F.regexp_replace(F.col("_metadata.file_path"), r"^file:(//)?", "").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        (utf8_text(content) if charset.upper() in ("UTF-8", "UTF8") else F.decode(content, charset)).alias("line"),
        F.col("_metadata.file_modification_time").alias("collected"))


def number_lines(batch: DataFrame) -> DataFrame:
    """Number the lines of each file from 1: ``file_path, line_no, line, collected``.

    ``batch`` is one micro-batch of ``log_line_stream``.  A block's lines are read
    in order by one task, so their generated ids are consecutive; adding the
    lines of the file's earlier blocks gives the line number.  Only the counts,
    one row per block, are shuffled.
    """
    placed = batch.withColumn("_id", F.monotonically_increasing_id())
    blocks = placed.groupBy("file_path", "block_start").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")
    # Stored, so that Spark knows their size when it plans the join.
    shifts = materialize(blocks.select("file_path", "block_start", shift.alias("_shift")), "log_blocks")
    return placed.join(shifts, ["file_path", "block_start"]).select(
        "file_path", (F.col("_id") + F.col("_shift")).alias("line_no"), "line", "collected")


def topic_messages(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A message topic read from its latest offset, as ``value BINARY``.

    Needs the Kafka connector on the classpath; any other streaming source of
    binary payloads can be passed to ``decode_messages`` instead.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "latest").load()
            .select("value"))


def message_file_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Binary payload files (``value BINARY``) published to a folder, as a topic stand-in."""
    schema = T.StructType([T.StructField("value", T.BinaryType())])
    return record_stream(spark, path, schema, files_per_batch)


def decode_messages(messages: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Decode each payload to text; invalid UTF-8 becomes U+FFFD."""
    if charset.upper() in ("UTF-8", "UTF8"):
        return messages.select(utf8_text(F.col("value")).alias("line"))
    return messages.select(F.decode(F.col("value"), charset).alias("line"))


def number_sequence(spark: SparkSession, rows_per_second: int = 1, copies: int = 1) -> DataFrame:
    """Numbers 1, 2, 3, ... from the rate source, ``copies`` times each (one per source task).

    Each copy is a separate source, so ``copies=3`` behaves like three tasks
    each counting up on their own.  Columns: ``source_task, num, emitted``.
    """
    streams = []
    for task in range(copies):
        rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
        streams.append(rate.select(F.lit(task).alias("source_task"),
                                   (F.col("value") + 1).cast("int").alias("num"),
                                   F.col("timestamp").alias("emitted")))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
