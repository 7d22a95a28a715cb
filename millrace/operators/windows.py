"""Running totals and global row numbers that stay parallel.

A window with no ``partitionBy`` (or with a key that holds a large share of
the rows) runs in a single task.  These helpers instead sort the data once
with a range exchange, number rows inside each sorted partition, and add
per-partition offsets computed from a small table of partition totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import broadcast_if_small
from millrace.runtime import materialize

_PID_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def _sorted_with_ids(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Globally sort, then tag each row with its partition and in-partition position.

    The tagged rows are checkpointed so positions cannot shift if a task is
    recomputed after an executor loss.
    """
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_rid", _PID_SHIFT))
    )
    return materialize(tagged)


def running_total(df: DataFrame, value: Column | str | None, order: Sequence[Column | str],
                  keys: Sequence[str] = (), name: str = "running_total") -> DataFrame:
    """Add the sum of ``value`` over all earlier-or-equal rows of the same keys.

    Rows are taken in ``order`` (which must make them unique within a key).
    ``value=None`` counts rows, which gives a 1-based row number.  Work is
    spread over range partitions, so one key holding most rows still runs
    in parallel.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key_cols = [F.col(k) for k in keys]
    val = F.lit(1) if value is None else (F.col(value) if isinstance(value, str) else value)
    base = df.withColumn("_v", F.coalesce(val.cast("bigint"), F.lit(0)))
    tagged = _sorted_with_ids(base, key_cols + order_cols)

    # Totals per (partition, key): at most one row per key per partition.
    part_totals = tagged.groupBy("_pid", *keys).agg(F.sum("_v").alias("_part_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = part_totals.withColumn(
        "_offset", F.coalesce(F.sum("_part_sum").over(earlier), F.lit(0))
    ).drop("_part_sum")

    within = Window.partitionBy("_pid", *keys).orderBy("_rid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.sum("_v").over(within))
    joined = local.join(broadcast_if_small(offsets, 200_000), ["_pid", *keys], "inner")
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop(
        "_v", "_rid", "_pid", "_offset", "_local")


def global_row_number(df: DataFrame, order: Sequence[Column | str],
                      name: str = "row_number") -> DataFrame:
    """1-based position of every row in ``order``, computed without a single-task window.

    The stored ids already hold each row's position in its sorted partition,
    so only one small row per partition is added up and broadcast.
    """
    tagged = _sorted_with_ids(df, [F.col(c) if isinstance(c, str) else c for c in order])
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_pid", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")))
    position = F.col("_rid").bitwiseAND(F.lit((1 << _PID_SHIFT) - 1))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_offset") + position + 1)
            .drop("_rid", "_pid", "_offset"))


def last_known(df: DataFrame, values: Sequence[str], order: Sequence[Column | str], key: str) -> DataFrame:
    """Fill each of ``values`` with its last non-null value in the earlier-or-equal rows of the same ``key``.

    Rows are taken in ``order``.  Only the first key of a sorted partition can continue from partitions
    before it, so one small row per partition carries on what is known, and a key that
    holds most rows is still worked on in parallel.
    """
    tagged = _sorted_with_ids(df, [F.col(key), *[F.col(c) if isinstance(c, str) else c for c in order]])
    within = Window.partitionBy("_pid", key).orderBy("_rid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    first_keys = tagged.groupBy("_pid").agg(F.min_by(key, "_rid").alias(key)).select(key).distinct()
    carried = tagged.join(F.broadcast(first_keys), key, "left_semi").groupBy("_pid", key).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_rid"))).alias(v) for v in values]).select(
        "_pid", key, *[F.last(v, ignorenulls=True).over(before).alias(f"_before_{v}") for v in values])
    filled = tagged.select(*[c for c in tagged.columns if c not in values],
                           *[F.last(v, ignorenulls=True).over(within).alias(v) for v in values])
    return filled.join(F.broadcast(carried), ["_pid", key], "left").select(
        *[F.coalesce(v, f"_before_{v}").alias(v) if v in values else v for v in df.columns])


def with_following(df: DataFrame, values: Sequence[str], order: Sequence[Column | str],
                   keys: Sequence[str]) -> DataFrame:
    """Add ``number`` (from 1) and ``following``, the ``values`` of the next row of the same ``keys``, null at the last.

    Keys must not be null.  Rows find the next one by its number, so a key that holds most rows is joined by
    many tasks.
    """
    numbered = materialize(running_total(df, None, order, keys, "number"), "numbered")
    ahead = numbered.select(*keys, (F.col("number") - 1).alias("number"), F.struct(*values).alias("following"))
    return numbered.join(ahead, [*keys, "number"], "left")
