"""Jobs over the wide-column user table stored as cells in ``cell_store``.

The parameters below are the ones the table's own jobs use; each library
operation in ``millrace.operators.cells`` takes them as arguments.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.binary import int4_literal
from millrace.operators import cell_store as S
from millrace.operators import cell_tables as T
from millrace.operators import cells as C
from millrace.operators.common import drop_copies
from millrace.operators.joins import broadcast_if_small
from millrace.operators.windows import last_known
from millrace.runtime import materialize, read_table, scratch_dir

# Columns of the wide row view, as (family, qualifier).
ROW_COLUMNS = [("base_info", "username"), ("base_info", "age"), ("extra_info", "address"),
               ("info", "name"), ("info", "age")]
GET_KEYS = ["0", "1", "10", "100", "00"]  # row keys fetched by the get job
AGE_COLUMN = ("base_info", "age")  # column tested, counted and deleted by the jobs below
AGE_THRESHOLD = int4_literal(20)  # the age filter's operand: 4-byte big-endian 20


def cell_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_store").select(*C.CELL_COLUMNS)


def cell_scan_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full scan as reads see it: the latest version of every cell."""
    return C.latest_cells(cell_store(spark, tables_dir))


def cell_keep_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest 3 versions of each base_info cell, newest 1 elsewhere."""
    return C.keep_versions(cell_store(spark, tables_dir))


def cell_changes_between(spark: SparkSession, tables_dir: str, start: int = 1773100800000,
                         end: int = 1773964800000) -> DataFrame:
    """Column values that differ between two instants, by default 10 and 20 March 2026, 00:00 UTC."""
    return C.changes_between(cell_store(spark, tables_dir), start, end)


def member_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_copies(read_table(spark, tables_dir, "member_lines"), ["line_id", "batch_ts", "line"])


def member_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.member_line_cells(member_lines(spark, tables_dir))


def cell_bulk_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Member lines as info:name/info:age cells, written as key-sorted files ready to load."""
    out_dir = out_dir or scratch_dir(spark, "cell_bulk_load")
    C.write_key_sorted(member_cells(spark, tables_dir), out_dir)
    return spark.read.parquet(out_dir)


def cell_put_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert member lines into the cell table and write the merged table to a new location."""
    out_dir = out_dir or scratch_dir(spark, "cell_put_merge")
    merged = C.put_cells(cell_store(spark, tables_dir), member_cells(spark, tables_dir))
    C.write_key_sorted(merged, out_dir)
    return spark.read.parquet(out_dir)


def member_table_upkeep(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Load the user table and then every member batch in turn; withdraw the newest age where asked to.

    A line with a name and an age puts both; one that holds just a key and one more field
    withdraws the newest age of that row after the last load.  Returns all
    versions that the stored table then holds.
    """
    location = location or scratch_dir(spark, "member_table")
    lines = materialize(member_lines(spark, tables_dir), "member_lines")
    S.load_cells(location, cell_store(spark, tables_dir))
    S.load_batches(location, C.member_line_cells(
        lines.where("batch_ts IS NOT NULL"), family="base_info", name="username", by_batch=True), "batch")
    fields = F.split("line", ",", -1)
    S.withdraw_latest(location, lines.where(F.size(fields) == 2).select(fields[0].alias("row_key")).where(
        "row_key <> ''"), *AGE_COLUMN)
    return S.stored_cells(spark, location)


def member_values_at_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every member line, the name and age that the user table held when its batch arrived.

    Only cells of rows that some line names are sorted in with the lines; a
    version written at the very time of the batch counts.
    """
    key = F.substring_index("line", ",", 1)
    lines = member_lines(spark, tables_dir).select("line_id", key.alias("row_key"), "batch_ts").where("row_key <> ''")
    keys = materialize(lines.select("row_key").distinct(), "member_keys")
    columns = {"name": ("base_info", "username"), "age": AGE_COLUMN}
    held = [F.when((F.col("family") == family) & (F.col("qualifier") == qualifier),
                   F.struct("value", "version")).alias(name) for name, (family, qualifier) in columns.items()]
    cells = cell_store(spark, tables_dir).where(F.col("family") == "base_info").join(
        broadcast_if_small(keys), "row_key", "left_semi").select(F.col("version").alias("at"), "row_key", *held)
    events = cells.unionByName(lines.withColumn("at", F.unix_millis("batch_ts")), allowMissingColumns=True)
    known = last_known(events, list(columns), ["at", F.col("line_id").asc_nulls_first()], "row_key")
    return known.where("line_id IS NOT NULL").select(
        "line_id", "row_key", "batch_ts", F.col("name.value").alias("name"), F.col("name.version").alias("name_version"),
        F.col("age.value").alias("age"), F.col("age.version").alias("age_version"))


def cell_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per row key with the latest value of each known column."""
    return C.wide_rows(cell_store(spark, tables_dir), ROW_COLUMNS)


def cell_delete_rows(spark: SparkSession, tables_dir: str, suffix: str = "3") -> DataFrame:
    """Delete every row whose key ends in ``suffix``; latest view of what remains."""
    store = cell_store(spark, tables_dir)
    doomed = store.select("row_key").where(F.col("row_key").endswith(suffix))
    return C.latest_cells(C.delete_rows(store, doomed))


def cell_delete_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the newest base_info:age version of every row."""
    return C.delete_latest(cell_store(spark, tables_dir), *AGE_COLUMN)


def cell_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cells of the rows with the job's row keys."""
    return C.get_rows(cell_store(spark, tables_dir), GET_KEYS)


def cell_range_scan(spark: SparkSession, tables_dir: str, start: str = "1", stop: str = "2") -> DataFrame:
    """Latest cells of rows whose key lies in ``[start, stop)`` in byte order."""
    return C.range_scan(cell_store(spark, tables_dir), start, stop)


def cell_latest_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of the age column in every row that has one."""
    return C.latest_column(cell_store(spark, tables_dir), *AGE_COLUMN)


def cell_filter_row(spark: SparkSession, tables_dir: str, op: str = "=", operand: str = "0") -> DataFrame:
    """Latest cells of rows whose key compares to ``operand`` by ``op``."""
    return C.filter_row(cell_store(spark, tables_dir), op, operand)


def cell_filter_family(spark: SparkSession, tables_dir: str, op: str = "=",
                       operand: str = "base_info") -> DataFrame:
    """Latest cells of the families that compare to ``operand`` by ``op``."""
    return C.filter_family(cell_store(spark, tables_dir), op, operand)


def cell_filter_qualifier(spark: SparkSession, tables_dir: str, op: str = "=",
                          operand: str = "age") -> DataFrame:
    """Latest cells whose qualifier compares to ``operand`` by ``op``, in any family."""
    return C.filter_qualifier(cell_store(spark, tables_dir), op, operand)


def cell_filter_value(spark: SparkSession, tables_dir: str, op: str = "=",
                      operand: bytes = b"28") -> DataFrame:
    """Latest cells whose own value compares to ``operand`` by ``op`` (not whole rows)."""
    return C.filter_value(cell_store(spark, tables_dir), op, operand)


def cell_filter_column_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows whose base_info:age is >= the 4-byte integer 20, compared as bytes."""
    return C.filter_column_value(cell_store(spark, tables_dir), *AGE_COLUMN, ">=", AGE_THRESHOLD)


def cell_filter_column_value_exclude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``cell_filter_column_value`` without the tested column."""
    return C.filter_column_value(cell_store(spark, tables_dir), *AGE_COLUMN, ">=", AGE_THRESHOLD,
                                 exclude_column=True)


def cell_filter_row_prefix(spark: SparkSession, tables_dir: str, prefix: str = "0") -> DataFrame:
    """Latest cells of rows whose key starts with ``prefix``."""
    return C.filter_row_prefix(cell_store(spark, tables_dir), prefix)


def cell_filter_column_prefix(spark: SparkSession, tables_dir: str, prefix: str = "a") -> DataFrame:
    """Latest cells whose qualifier starts with ``prefix``."""
    return C.filter_column_prefix(cell_store(spark, tables_dir), prefix)


def cell_page(spark: SparkSession, tables_dir: str, size: int = 1) -> DataFrame:
    """Keyset pages of ``size`` row keys: position, page number and the row total."""
    return C.page_rows(cell_store(spark, tables_dir), size)


def cell_value_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count rows per latest base_info:age value; write them as an ``info:count`` cell table."""
    out_dir = out_dir or scratch_dir(spark, "cell_value_counts")
    counts = materialize(C.value_counts(cell_store(spark, tables_dir), *AGE_COLUMN))
    C.write_key_sorted(C.counts_as_cells(counts, int(time.time() * 1000)), out_dir)
    return counts


# Reference SQL (DuckDB).
_LATEST = """latest AS (
  SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
  FROM cell_store GROUP BY row_key, family, qualifier)"""
_COLS = "row_key, family, qualifier, version, value"

CELL_SCAN_LATEST_SQL = f"WITH {_LATEST} SELECT {_COLS} FROM latest"
CELL_KEEP_VERSIONS_SQL = f"""WITH d AS (SELECT DISTINCT {_COLS} FROM cell_store),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rk FROM d)
SELECT {_COLS} FROM r WHERE rk <= CASE WHEN family = 'base_info' THEN 3 ELSE 1 END"""
CELL_GET_SQL = f"WITH {_LATEST} SELECT {_COLS} FROM latest WHERE row_key IN ('0', '1', '10', '100', '00')"
CELL_RANGE_SCAN_SQL = f"WITH {_LATEST} SELECT {_COLS} FROM latest WHERE row_key >= '1' AND row_key < '2'"
CELL_LATEST_COLUMN_SQL = (f"WITH {_LATEST} SELECT row_key, version, value FROM latest "
                          "WHERE family = 'base_info' AND qualifier = 'age'")
CELL_FILTER_ROW_SQL = f"WITH {_LATEST} SELECT {_COLS} FROM latest WHERE row_key = '0'"
CELL_FILTER_FAMILY_SQL = f"WITH {_LATEST} SELECT {_COLS} FROM latest WHERE family = 'base_info'"
CELL_FILTER_QUALIFIER_SQL = f"WITH {_LATEST} SELECT {_COLS} FROM latest WHERE qualifier = 'age'"
CELL_FILTER_VALUE_SQL = f"WITH {_LATEST} SELECT {_COLS} FROM latest WHERE value = '28'::BLOB"
CELL_FILTER_COLUMN_VALUE_SQL = f"""WITH {_LATEST},
ok AS (SELECT row_key FROM latest WHERE family = 'base_info' AND qualifier = 'age'
       AND value >= '\\x00\\x00\\x00\\x14'::BLOB)
SELECT {_COLS} FROM latest WHERE row_key IN (SELECT row_key FROM ok)"""
CELL_FILTER_COLUMN_VALUE_EXCLUDE_SQL = (CELL_FILTER_COLUMN_VALUE_SQL
                                        + " AND NOT (family = 'base_info' AND qualifier = 'age')")
CELL_FILTER_ROW_PREFIX_SQL = f"WITH {_LATEST} SELECT {_COLS} FROM latest WHERE starts_with(row_key, '0')"
CELL_FILTER_COLUMN_PREFIX_SQL = f"WITH {_LATEST} SELECT {_COLS} FROM latest WHERE starts_with(qualifier, 'a')"
CELL_DELETE_ROWS_SQL = f"WITH {_LATEST} SELECT {_COLS} FROM latest WHERE NOT ends_with(row_key, '3')"
CELL_DELETE_LATEST_SQL = f"""WITH d AS (SELECT DISTINCT {_COLS} FROM cell_store),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rk FROM d)
SELECT {_COLS} FROM r WHERE rk <= CASE WHEN family = 'base_info' THEN 3 ELSE 1 END
  AND NOT (family = 'base_info' AND qualifier = 'age' AND rk = 1)"""
CELL_ROWS_SQL = f"""WITH {_LATEST}
SELECT row_key,
  max(value) FILTER (WHERE family = 'base_info' AND qualifier = 'username') AS base_info_username,
  max(value) FILTER (WHERE family = 'base_info' AND qualifier = 'age') AS base_info_age,
  max(value) FILTER (WHERE family = 'extra_info' AND qualifier = 'address') AS extra_info_address,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'name') AS info_name,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'age') AS info_age
FROM latest GROUP BY row_key"""
CELL_PAGE_SQL = """WITH k AS (SELECT DISTINCT row_key FROM cell_store),
n AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS position FROM k)
SELECT row_key, CAST(position AS BIGINT) AS position, CAST(position AS BIGINT) AS page,
       CAST((SELECT count(*) FROM k) AS BIGINT) AS rows_total FROM n"""
CELL_VALUE_COUNTS_SQL = f"""WITH {_LATEST},
c AS (SELECT value, CAST(count(*) AS BIGINT) AS count FROM latest
      WHERE family = 'base_info' AND qualifier = 'age' GROUP BY value)
SELECT value, count, unhex(lpad(to_hex(count), 8, '0')) AS count_bytes FROM c"""
_MEMBER = """m AS (SELECT DISTINCT ON (line_id) line_id, batch_ts, line FROM member_lines),
p AS (SELECT line_id, epoch_us(batch_ts) // 1000 AS version, string_split(line, ',') AS f FROM m),
k AS (SELECT line_id, version, f[1] AS row_key, f[2] AS name, f[3] AS age FROM p
      WHERE len(f) >= 3 AND length(f[1]) > 0),
puts AS (
  SELECT row_key, 'info' AS family, q AS qualifier, version, arg_max(v, line_id) AS value
  FROM (SELECT row_key, version, line_id, 'name' AS q, encode(name) AS v FROM k
        UNION ALL SELECT row_key, version, line_id, 'age' AS q, encode(age) AS v FROM k)
  GROUP BY row_key, q, version)"""
CELL_BULK_LOAD_SQL = f"WITH {_MEMBER} SELECT {_COLS} FROM puts"
CELL_PUT_MERGE_SQL = f"""WITH {_MEMBER},
stored AS (SELECT DISTINCT {_COLS} FROM cell_store),
allc AS (SELECT {_COLS}, 1 AS prio FROM puts UNION ALL SELECT {_COLS}, 0 AS prio FROM stored),
merged AS (SELECT row_key, family, qualifier, version, arg_max(value, prio) AS value
           FROM allc GROUP BY row_key, family, qualifier, version),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rk
      FROM merged)
SELECT {_COLS} FROM r WHERE rk <= CASE WHEN family = 'base_info' THEN 3 ELSE 1 END"""

MEMBER_TABLE_UPKEEP_SQL = f"""WITH m AS (SELECT DISTINCT line_id, batch_ts, string_split(line, ',') AS f FROM member_lines),
k AS (SELECT * FROM m WHERE length(f[1]) > 0),
loads AS (
  SELECT row_key, family, qualifier, version, value, NULL::TIMESTAMPTZ AS load, 0 AS line_id FROM cell_store
  UNION ALL SELECT f[1], 'base_info', 'username', epoch_us(batch_ts) // 1000, encode(f[2]), batch_ts, line_id
  FROM k WHERE len(f) >= 3
  UNION ALL SELECT f[1], 'base_info', 'age', epoch_us(batch_ts) // 1000, encode(f[3]), batch_ts, line_id
  FROM k WHERE len(f) >= 3),
merged AS (SELECT DISTINCT ON (row_key, family, qualifier, version) {_COLS} FROM loads
           ORDER BY row_key, family, qualifier, version, load DESC NULLS LAST, line_id DESC),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rk FROM merged)
SELECT {_COLS} FROM r
WHERE rk <= CASE WHEN family = 'base_info' THEN 3 ELSE 1 END
  AND NOT (rk = 1 AND family = 'base_info' AND qualifier = 'age'
           AND row_key IN (SELECT f[1] FROM k WHERE len(f) = 2))"""
MEMBER_VALUES_AT_LOAD_SQL = """WITH m AS (
  SELECT DISTINCT line_id, batch_ts, string_split(line, ',')[1] AS row_key FROM member_lines),
k AS (SELECT *, epoch_us(batch_ts) // 1000 AS at FROM m WHERE row_key <> ''),
c AS (SELECT DISTINCT row_key, qualifier, version, value FROM cell_store WHERE family = 'base_info')
SELECT line_id, k.row_key, batch_ts, n.value AS name, n.version AS name_version, a.value AS age, a.version AS age_version
FROM k ASOF LEFT JOIN (SELECT * FROM c WHERE qualifier = 'username') n ON k.row_key = n.row_key AND k.at >= n.version
ASOF LEFT JOIN (SELECT * FROM c WHERE qualifier = 'age') a ON k.row_key = a.row_key AND k.at >= a.version"""


def cell_table_lifecycle(spark: SparkSession, tables_dir: str, location: str | None = None,
                         new_family: str = "info") -> DataFrame:
    """Create a cell table with per-family version limits, add a family, then drop it.

    The table starts with ``base_info`` (3 versions) and ``extra_info`` (1),
    is loaded from ``cell_store``, gains ``new_family`` with a
    row-and-column Bloom filter and that family's cells, and is dropped.
    Returns, per family, its limit, its Bloom filter kind and the cells
    loaded, as seen just before the drop.
    """
    location = location or scratch_dir(spark, "cell_table")
    name = f"cells_{uuid.uuid4().hex[:12]}"
    store = cell_store(spark, tables_dir)
    T.create_cell_table(spark, name, location, {"base_info": 3, "extra_info": 1})
    try:
        T.load_cells(spark, name, location, store.where(F.col("family").isin("base_info", "extra_info")))
        T.add_family(spark, name, new_family, 1, "ROWCOL")
        T.load_cells(spark, name, location, store.where(F.col("family") == new_family))
        settings = spark.createDataFrame(
            [(fam, n, bloom) for fam, (n, bloom) in T.family_settings(spark, name).items()],
            "family STRING, max_versions INT, bloom_filter STRING")
        counts = T.read_cells(spark, name).groupBy("family").agg(F.count(F.lit(1)).alias("cells"))
        summary = materialize(settings.join(counts, "family", "left").select(
            "family", "max_versions", "bloom_filter",
            F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells")))
    finally:
        T.drop_cell_table(spark, name)
    return summary

CELL_CHANGES_BETWEEN_SQL = """WITH
o AS (SELECT row_key, family, qualifier, arg_max(value, version) AS v FROM cell_store
      WHERE version <= 1773100800000 GROUP BY ALL),
n AS (SELECT row_key, family, qualifier, arg_max(value, version) AS v FROM cell_store
      WHERE version <= 1773964800000 GROUP BY ALL)
SELECT row_key, family, qualifier, CASE WHEN o.v IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.v AS old_value, n.v AS new_value
FROM n LEFT JOIN o USING (row_key, family, qualifier) WHERE o.v IS NULL OR o.v <> n.v"""
