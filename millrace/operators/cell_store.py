"""A stored cell table that separate loads bring up to date, with lasting version limits.

Rows are spread over buckets by a hash of their key.  A load rewrites only the buckets that it
touches, each to a new folder that holds nothing beyond the version limits.  A last small
write then names the new folders, all in one file, and only with it the load counts: a
reader sees a load whole or not at all, and a load cut short leaves no trace but unused
files.  Folders that a later load replaced stay on disk for readers that are still at work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.cells import CELL_COLUMNS, CELL_KEY, DEFAULT_VERSIONS, FAMILY_VERSIONS, delete_latest, put_cells
from millrace.runtime import materialize

CELLS = "row_key string, family string, qualifier string, version bigint, value binary"
COMMITS = "load bigint, bucket int, folder string, buckets int"


CELLS_A_BUCKET = 2_000_000  # in the first load; later loads keep its number of buckets


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int")


def _state(spark: SparkSession, location: str) -> tuple[int, int, dict[int, str]]:
    """Last load, number of buckets, and the current folder of each bucket (a row for each bucket)."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{location}/commits")
    except AnalysisException:
        return 0, 0, {}
    rows = commits.groupBy("bucket").agg(
        F.max_by("folder", "load").alias("folder"), F.max("load").alias("load"), F.max("buckets").alias("buckets")
    ).collect()
    return (max((row.load for row in rows), default=0), max((row.buckets for row in rows), default=0),
            {row.bucket: row.folder for row in rows if row.folder})


def _read(spark: SparkSession, location: str, folders: Mapping[int, str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], CELLS)
    paths = [f"{location}/cells/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())]
    return spark.read.schema(CELLS).parquet(*paths)


def stored_cells(spark: SparkSession, location: str) -> DataFrame:
    """All cell versions in the table, as after its last whole load."""
    return _read(spark, location, _state(spark, location)[2])


def _rewrite(location: str, keyed: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the cells of each bucket with rows in ``keyed`` by ``change(cells, keyed rows)``."""
    spark = keyed.sparkSession
    last, buckets, folders = _state(spark, location)
    keyed = materialize(keyed, "cell_load")
    buckets = buckets or 1 + keyed.count() // CELLS_A_BUCKET
    touched = [row.bucket for row in keyed.select(_bucket(buckets).alias("bucket")).distinct().collect()]
    if not touched:
        return
    old = _read(spark, location, {bucket: folders[bucket] for bucket in touched if bucket in folders})
    folder = f"load-{last + 1}-{uuid.uuid4().hex}"
    new = change(old, keyed).withColumn("bucket", _bucket(buckets))
    new.hint("rebalance", "bucket").sortWithinPartitions("bucket", *CELL_COLUMNS[:4]).write.partitionBy(
        "bucket").parquet(f"{location}/cells/{folder}")
    written = spark.read.schema(f"{CELLS}, bucket int").parquet(f"{location}/cells/{folder}")
    filled = {row.bucket for row in written.select("bucket").distinct().collect()}
    spark.createDataFrame([(last + 1, bucket, folder if bucket in filled else None, buckets) for bucket in touched],
                          COMMITS).coalesce(1).write.mode("append").parquet(f"{location}/commits")


def load_cells(location: str, cells: DataFrame, limits: Mapping[str, int] = FAMILY_VERSIONS,
               default: int = DEFAULT_VERSIONS) -> None:
    """Put ``cells`` into the table at ``location``, which the first load creates.

    A cell wins over a stored one of the same version.  Each column of a row keeps its family's
    newest versions; the others are gone for good.  Loads must run one after another.
    """
    _rewrite(location, cells.select(*CELL_COLUMNS), lambda old, new: put_cells(old, new, limits, default))


def load_batches(location: str, cells: DataFrame, batch: str, limits: Mapping[str, int] = FAMILY_VERSIONS,
                 default: int = DEFAULT_VERSIONS) -> None:
    """Put many batches of ``cells`` into the table, as if each were a load of its own, in the order of ``batch``.

    The table is rewritten once, however many batches there are, so the work grows with the cells.
    It ends up the same: loads only add versions, so a version that its limit drops after
    one batch has enough newer ones after all later batches too.  Of equal versions the last batch's stays.
    """
    last = cells.groupBy(*CELL_KEY, "version").agg(F.max_by("value", batch).alias("value"))
    load_cells(location, last, limits, default)


def withdraw_latest(location: str, keys: DataFrame, family: str, qualifier: str,
                    limits: Mapping[str, int] = FAMILY_VERSIONS, default: int = DEFAULT_VERSIONS) -> None:
    """Remove the newest version of one column in the rows of ``keys``, once however often a key occurs."""
    _rewrite(location, keys.select("row_key").distinct(),
             lambda old, chosen: delete_latest(old, family, qualifier, limits, default, chosen))
