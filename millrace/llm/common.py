"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.runtime import read_table

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_shipped: set[str] = set()  # applications whose executors have the package


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def prepare_workers(spark: SparkSession, megabytes: int = 4, rows: int = 2000) -> None:
    """Let Python workers import this package, and bound the texts that one holds at a time.

    Sets two session settings, so that batches stay small however long the
    texts are; Spark always sends at least one whole row.  The package is sent
    to the executors once for each application.
    """
    spark.conf.set(ARROW_BATCH_BYTES, str(megabytes << 20))
    spark.conf.set(ARROW_BATCH_ROWS, str(rows))
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parent.parent
        folder = tempfile.mkdtemp(prefix="millrace-package-")
        context.addPyFile(shutil.make_archive(f"{folder}/millrace", "zip", package.parent, package.name))
        _shipped.add(context.applicationId)


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` cannot hold yet."""
    return f"_{name}_{uuid.uuid4().hex[:8]}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``.

    The optimizer may copy a column's expression into each place that uses
    it; a lambda variable holds the computed value instead.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def crc_remainder(key: Column, modulus: int) -> Column:
    """crc32 of the key's text, modulo ``modulus``: a split that is stable across runs."""
    return F.crc32(key.cast("string").cast("binary")) % F.lit(modulus)


def chosen_share(key: Column, share: float | Column) -> Column:
    """Whether a key is among about ``share`` (0 to 1) of all keys, however small that is.

    The choice hangs on a hash, so it is the same in every run and for equal keys.
    """
    return F.pmod(F.xxhash64(key), F.lit(1 << 53)) < F.lit(share) * float(1 << 53)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    max_rows: int) -> DataFrame:
    """``doc_id, text`` and a 0/1 ``label`` of at most about ``max_rows`` labelled documents.

    Rows with a null label or id, or for which ``usable`` (over ``doc_id``) is
    false, stay out.  Rows are chosen by a hash of the id, so the same
    documents are chosen in every run.  The chosen labels are few by
    construction and are broadcast, so no text is shuffled.  Of an id with
    several labels the largest counts.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
             .groupBy("doc_id").agg(F.max(F.col(label)).cast("int").alias("label")))
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(chosen_share(F.col("doc_id"), share))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
