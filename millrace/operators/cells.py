"""Sparse versioned tables kept as a long DataFrame of cells.

A cell is ``row_key STRING, family STRING, qualifier STRING, version BIGINT,
value BINARY``.  Reads see the latest version of each
``(row_key, family, qualifier)``; each family keeps a limited number of
versions.  Every operation is a set-at-a-time DataFrame transformation:
filters on keys, families and qualifiers are pushed into the Parquet scan,
latest-version picks are grouped ``max_by`` aggregates that combine on the
map side, and row-level filters are semi or anti joins on row keys.

Row keys order as UTF-8 bytes (Spark's string order), so ``"10"`` sorts
before ``"2"``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.binary import compare, int4_bytes
from millrace.operators.joins import DEFAULT_BROADCAST_ROWS
from millrace.operators.windows import global_row_number

CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]
CELL_KEY = ["row_key", "family", "qualifier"]

# Versions each family keeps; families not listed keep DEFAULT_VERSIONS.
FAMILY_VERSIONS = {"base_info": 3}
DEFAULT_VERSIONS = 1


def _limit_expr(limits: Mapping[str, int], default: int) -> Column:
    expr = F.lit(default)
    for fam, n in limits.items():
        expr = F.when(F.col("family") == fam, F.lit(n)).otherwise(expr)
    return expr


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell, as reads see the table.

    Exact repeated cells collapse naturally: the grouped ``max`` over
    ``(version, value)`` picks one row per cell key.
    """
    newest = F.max(F.struct(F.col("version"), F.col("value")))
    return cells.groupBy(*CELL_KEY).agg(newest.alias("_n")).select(
        *CELL_KEY, F.col("_n.version").alias("version"), F.col("_n.value").alias("value"))


def changes_between(cells: DataFrame, start: int, end: int) -> DataFrame:
    """Cells whose value at version ``end`` differs from the one at ``start``.

    Returns the cell key, ``change`` (``added`` or ``changed``), ``old_value``
    (null if added) and ``new_value``.  Both states come from one grouping.
    """
    cell = F.struct("version", "value")
    states = cells.where(F.col("version") <= end).groupBy(*CELL_KEY).agg(
        F.max(F.when(F.col("version") <= start, cell)).alias("old"), F.max(cell).alias("new"))
    return states.where(F.col("old").isNull() | ~F.col("old.value").eqNullSafe(F.col("new.value"))).select(
        *CELL_KEY, F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
        F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"))


def ranked_versions(cells: DataFrame, limits: Mapping[str, int] = FAMILY_VERSIONS,
                    default: int = DEFAULT_VERSIONS) -> DataFrame:
    """Cells within their family's version limit, with ``_rank`` 1 for the newest.

    ``dense_rank`` gives exact copies the same rank, so they survive the limit
    together and a distinct on the already-partitioned rows removes them
    without another shuffle.
    """
    top = max([default, *limits.values()])
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc())
    ranked = cells.withColumn("_rank", F.dense_rank().over(w))
    kept = ranked.where((F.col("_rank") <= top) & (F.col("_rank") <= _limit_expr(limits, default)))
    return kept.dropDuplicates([*CELL_KEY, "version"])


def keep_versions(cells: DataFrame, limits: Mapping[str, int] = FAMILY_VERSIONS,
                  default: int = DEFAULT_VERSIONS) -> DataFrame:
    """Apply family version limits: keep the newest ``limit`` versions of each cell."""
    return ranked_versions(cells, limits, default).select(*CELL_COLUMNS)


def put_cells(stored: DataFrame, puts: DataFrame, limits: Mapping[str, int] = FAMILY_VERSIONS,
              default: int = DEFAULT_VERSIONS) -> DataFrame:
    """Batch upsert: all stored cells plus all puts, a put winning on an equal version.

    Columns and rows no put names are unchanged; limits apply afterwards.
    """
    tagged = stored.select(*CELL_COLUMNS, F.lit(0).alias("_prio")).unionByName(
        puts.select(*CELL_COLUMNS, F.lit(1).alias("_prio")))
    merged = tagged.groupBy(*CELL_KEY, "version").agg(
        F.max_by("value", "_prio").alias("value"))
    return keep_versions(merged, limits, default)


def member_line_cells(lines: DataFrame, line: str = "line", batch_ts: str = "batch_ts",
                      line_id: str = "line_id", family: str = "info", name: str = "name",
                      by_batch: bool = False) -> DataFrame:
    """``key,name,age`` lines as cells of the columns ``name`` and ``age`` in ``family``.

    Lines with fewer than three fields or an empty key are skipped; extra
    fields are ignored.  The version is the batch time in epoch
    milliseconds; among lines giving the same cell and version, the highest
    line id wins.  With ``by_batch`` the cells of each batch stay apart, and
    ``batch`` holds its exact time.
    """
    # Split once per line: the one-element explode keeps the filter below from
    # being rewritten with its own copies of the split.
    once = lines.select(
        F.col(line_id).alias("_id"),
        F.col(batch_ts).alias("batch"),
        F.unix_millis(F.col(batch_ts)).alias("version"),
        F.explode(F.array(F.split(F.col(line), ",", -1))).alias("_f"))
    parsed = once.where((F.size("_f") >= 3) & (F.length(F.element_at("_f", 1)) > 0)).select(
        "_id", "batch", "version", F.element_at("_f", 1).alias("row_key"),
        F.element_at("_f", 2).alias("_name"), F.element_at("_f", 3).alias("_age"))
    cells = parsed.select(
        "_id", "batch", "version", "row_key", F.lit(family).alias("family"),
        F.explode(F.array(
            F.struct(F.lit(name).alias("q"), F.encode("_name", "UTF-8").alias("v")),
            F.struct(F.lit("age").alias("q"), F.encode("_age", "UTF-8").alias("v")),
        )).alias("_c"))
    winner = F.max_by(F.col("_c.v"), F.col("_id"))
    batch = ["batch"] if by_batch else []
    return cells.groupBy("row_key", "family", F.col("_c.q").alias("qualifier"), "version", *batch).agg(
        winner.alias("value")).select(*CELL_COLUMNS, *batch)


def write_key_sorted(cells: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write cells range-partitioned and sorted by row key bytes, ready to load.

    Each file holds one contiguous range of the full cell order (row key,
    family, qualifier, newest version first), so a reader can prune files by
    key and files never overlap.  Ranging on the whole cell key rather than
    the row key alone lets a row with very many cells span several files.
    """
    order = [F.col("row_key"), F.col("family"), F.col("qualifier"), F.col("version").desc()]
    cells.repartitionByRange(*order).sortWithinPartitions(*order).write.mode(mode).parquet(path)


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every cell of the rows in ``keys`` (a ``row_key`` DataFrame)."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_anti")


def delete_latest(cells: DataFrame, family: str, qualifier: str,
                  limits: Mapping[str, int] = FAMILY_VERSIONS,
                  default: int = DEFAULT_VERSIONS, keys: DataFrame | None = None) -> DataFrame:
    """Remove the newest version of one column, exposing the one before.

    Applies to the rows in ``keys`` (a ``row_key`` DataFrame), or to every row.
    Limits apply first, so a version they trimmed never comes back.
    """
    ranked = ranked_versions(cells, limits, default)
    target = (F.col("family") == family) & (F.col("qualifier") == qualifier) & (F.col("_rank") == 1)
    if keys is not None:
        chosen = keys.select("row_key").distinct().withColumn("_chosen", F.lit(True))
        ranked = ranked.join(chosen, "row_key", "left")
        target = target & F.col("_chosen").isNotNull()
    return ranked.where(~target).select(*CELL_COLUMNS)


def get_rows(cells: DataFrame, keys: Iterable[str], column: tuple[str, str] | None = None) -> DataFrame:
    """Latest cells of the rows whose key is one of ``keys``; the filter reaches the scan.

    With ``column=(family, qualifier)`` only that column's latest cell is returned.
    """
    wanted = cells.where(F.col("row_key").isin(list(keys)))
    if column is not None:
        wanted = wanted.where((F.col("family") == column[0]) & (F.col("qualifier") == column[1]))
    return latest_cells(wanted)


def range_scan(cells: DataFrame, start: str | None, stop: str | None) -> DataFrame:
    """Latest cells of rows with ``start <= row_key < stop`` in byte order."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    return latest_cells(cells.where(cond))


def latest_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``row_key, version, value`` of one column's newest version in every row that has it."""
    col = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return latest_cells(col).select("row_key", "version", "value")


def filter_row(cells: DataFrame, op: str, operand: str) -> DataFrame:
    """Latest cells of rows whose key satisfies ``row_key op operand``."""
    return latest_cells(cells.where(compare(F.col("row_key"), op, operand)))


def filter_family(cells: DataFrame, op: str, operand: str) -> DataFrame:
    """Latest cells whose family satisfies the comparison."""
    return latest_cells(cells.where(compare(F.col("family"), op, operand)))


def filter_qualifier(cells: DataFrame, op: str, operand: str) -> DataFrame:
    """Latest cells whose qualifier satisfies the comparison, in any family."""
    return latest_cells(cells.where(compare(F.col("qualifier"), op, operand)))


def filter_value(cells: DataFrame, op: str, operand: bytes | str) -> DataFrame:
    """Latest cells whose own value satisfies the comparison (not their whole rows).

    The value test runs after picking the latest version, so a cell whose
    older version matched is not returned.
    """
    operand = operand.encode("utf-8") if isinstance(operand, str) else operand
    return latest_cells(cells).where(compare(F.col("value"), op, operand))


def number_value(value: Column) -> Column:
    """A cell value read as a number: decimal text, or a 4-byte big-endian integer."""
    text = F.try_validate_utf8(value.cast("string")).try_cast("bigint")
    as_int = F.conv(F.hex(value), 16, 10).cast("bigint")
    signed = F.when(as_int >= F.lit(2 ** 31), as_int - F.lit(2 ** 32)).otherwise(as_int)
    return F.coalesce(text, F.when(F.length(value) == 4, signed))


def _numeric_compare(value: Column, op: str, operand: int) -> Column:
    n = number_value(value)
    lit = F.lit(operand)
    return {"=": n == lit, "!=": n != lit, "<": n < lit, "<=": n <= lit, ">": n > lit,
            ">=": n >= lit}[op]


def filter_column_value(cells: DataFrame, family: str, qualifier: str, op: str,
                        operand: bytes | str | int, drop_missing: bool = True,
                        exclude_column: bool = False) -> DataFrame:
    """Whole rows (latest cells) whose named column's latest value passes the comparison.

    Bytes and text operands compare as unsigned bytes; an ``int`` operand
    compares the value read as a number (decimal text or a 4-byte integer).
    With ``drop_missing`` rows lacking the column are dropped; otherwise
    only rows whose column fails are.  ``exclude_column`` leaves the tested
    column out of the returned rows.
    """
    if isinstance(operand, int):
        def passes(v: Column) -> Column:
            return _numeric_compare(v, op, operand).eqNullSafe(True)
    else:
        raw = operand.encode("utf-8") if isinstance(operand, str) else operand

        def passes(v: Column) -> Column:
            return compare(v, op, raw)
    latest = latest_cells(cells)
    tested = latest.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    if drop_missing:
        keys = tested.where(passes(F.col("value"))).select("row_key")
        rows = latest.join(keys, "row_key", "left_semi")
    else:
        failing = tested.where(~passes(F.col("value"))).select("row_key")
        rows = latest.join(failing, "row_key", "left_anti")
    if exclude_column:
        rows = rows.where(~((F.col("family") == family) & (F.col("qualifier") == qualifier)))
    return rows.select(*CELL_COLUMNS)


def filter_row_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Latest cells of rows whose key starts with ``prefix``; pushed into the scan."""
    return latest_cells(cells.where(F.col("row_key").startswith(prefix)))


def filter_column_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Latest cells whose qualifier starts with ``prefix``."""
    return latest_cells(cells.where(F.col("qualifier").startswith(prefix)))


def wide_rows(cells: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per row key with the latest value of each ``(family, qualifier)`` column.

    A single grouped aggregate: each output column is a ``max_by`` over only
    that column's cells, so no per-cell pre-aggregation or pivot pass is
    needed.  A missing column is null.
    """
    aggs = []
    for fam, qual in columns:
        match = (F.col("family") == fam) & (F.col("qualifier") == qual)
        aggs.append(F.max_by(F.when(match, F.col("value")), F.when(match, F.col("version")))
                    .alias(f"{fam}_{qual}"))
    return cells.groupBy("row_key").agg(*aggs)


def page_rows(cells: DataFrame, size: int) -> DataFrame:
    """Keyset pages of ``size`` row keys in byte order.

    Returns ``row_key, position, page, rows_total``; page ``p`` is what a
    scan resuming after the last key of page ``p - 1`` returns.
    """
    keys = cells.select("row_key").distinct()
    numbered = global_row_number(keys, [F.col("row_key")], "position")
    total = numbered.count()
    return numbered.select(
        "row_key", F.col("position").cast("bigint"),
        F.ceil(F.col("position") / F.lit(size)).cast("bigint").alias("page"),
        F.lit(total).cast("bigint").alias("rows_total"))


def next_page(cells: DataFrame, size: int, after: str | None = None) -> DataFrame:
    """The latest cells of the next ``size`` rows after key ``after`` (a keyset page)."""
    keys = cells.select("row_key").distinct()
    if after is not None:
        keys = keys.where(F.col("row_key") > after)
    page = keys.orderBy("row_key").limit(size)
    # A page holds at most ``size`` keys, so it is broadcast whenever that bound is small.
    page = F.broadcast(page) if size <= DEFAULT_BROADCAST_ROWS else page
    return latest_cells(cells.join(page, "row_key", "left_semi"))


def value_counts(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``value, count, count_bytes``: rows per latest value of one column.

    ``count_bytes`` is the count as a 4-byte big-endian integer.
    """
    values = latest_column(cells, family, qualifier)
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("value", F.col("count").cast("bigint"), int4_bytes(F.col("count")).alias("count_bytes"))


def counts_as_cells(counts: DataFrame, version: int, family: str = "info",
                    qualifier: str = "count") -> DataFrame:
    """Value counts as cells keyed by the bytes of the value, so a value's count is found by the value."""
    return counts.select(
        F.col("value").cast("string").alias("row_key"), F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"), F.lit(version).cast("bigint").alias("version"),
        F.col("count_bytes").alias("value"))
