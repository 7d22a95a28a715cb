import glob
import uuid

import pytest
from pyspark.sql import functions as F

from millrace.functions.binary import int4_bytes, int4_literal
from millrace.operators import cell_tables
from millrace.operators import cells as C
from millrace.plans import cells
from tests.oracle import assert_same

CASES = {
    "cell_scan_latest": (cells.cell_scan_latest, cells.CELL_SCAN_LATEST_SQL),
    "cell_keep_versions": (cells.cell_keep_versions, cells.CELL_KEEP_VERSIONS_SQL),
    "cell_get": (cells.cell_get, cells.CELL_GET_SQL),
    "cell_range_scan": (cells.cell_range_scan, cells.CELL_RANGE_SCAN_SQL),
    "cell_latest_column": (cells.cell_latest_column, cells.CELL_LATEST_COLUMN_SQL),
    "cell_filter_row": (cells.cell_filter_row, cells.CELL_FILTER_ROW_SQL),
    "cell_filter_family": (cells.cell_filter_family, cells.CELL_FILTER_FAMILY_SQL),
    "cell_filter_qualifier": (cells.cell_filter_qualifier, cells.CELL_FILTER_QUALIFIER_SQL),
    "cell_filter_value": (cells.cell_filter_value, cells.CELL_FILTER_VALUE_SQL),
    "cell_filter_column_value": (cells.cell_filter_column_value, cells.CELL_FILTER_COLUMN_VALUE_SQL),
    "cell_filter_column_value_exclude": (cells.cell_filter_column_value_exclude,
                                         cells.CELL_FILTER_COLUMN_VALUE_EXCLUDE_SQL),
    "cell_filter_row_prefix": (cells.cell_filter_row_prefix, cells.CELL_FILTER_ROW_PREFIX_SQL),
    "cell_filter_column_prefix": (cells.cell_filter_column_prefix, cells.CELL_FILTER_COLUMN_PREFIX_SQL),
    "cell_delete_rows": (cells.cell_delete_rows, cells.CELL_DELETE_ROWS_SQL),
    "cell_delete_latest": (cells.cell_delete_latest, cells.CELL_DELETE_LATEST_SQL),
    "cell_rows": (cells.cell_rows, cells.CELL_ROWS_SQL),
    "cell_page": (cells.cell_page, cells.CELL_PAGE_SQL),
    "cell_value_counts": (cells.cell_value_counts, cells.CELL_VALUE_COUNTS_SQL),
    "cell_bulk_load": (cells.cell_bulk_load, cells.CELL_BULK_LOAD_SQL),
    "cell_put_merge": (cells.cell_put_merge, cells.CELL_PUT_MERGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql)


def _cells(spark, rows):
    return spark.createDataFrame(
        [(k, f, q, v, bytearray(val)) for k, f, q, v, val in rows],
        "row_key string, family string, qualifier string, version bigint, value binary")


SAMPLE = [
    ("1", "base_info", "age", 1, b"17"), ("1", "base_info", "age", 2, b"18"),
    ("1", "base_info", "age", 3, b"19"), ("1", "base_info", "age", 4, b"30"),
    ("10", "base_info", "age", 1, b"5"), ("2", "extra_info", "address", 1, b"Oslo"),
    ("1", "base_info", "age", 4, b"30"),
]


def test_versions_and_deletes(spark):
    df = _cells(spark, SAMPLE)
    kept = C.keep_versions(df).where("row_key = '1'").orderBy("version").collect()
    assert [r.version for r in kept] == [2, 3, 4]
    after = C.latest_cells(C.delete_latest(df, "base_info", "age")).where("row_key = '1'").collect()
    assert bytes(after[0].value) == b"19"
    assert C.keep_versions(C.keep_versions(df)).count() == C.keep_versions(df).count()


def test_byte_order_and_filters(spark):
    df = _cells(spark, SAMPLE)
    assert sorted(r.row_key for r in C.range_scan(df, "1", "2").collect()) == ["1", "10"]
    assert C.filter_value(df, "=", b"19").count() == 0
    bytes_ge = C.filter_column_value(df, "base_info", "age", ">=", int4_literal(20))
    assert sorted({r.row_key for r in bytes_ge.collect()}) == ["1", "10"]
    keep_missing = C.filter_column_value(df, "base_info", "age", ">=", b"20", drop_missing=False)
    # text "5" sorts after "20" byte-wise, so row 10 passes too
    assert sorted({r.row_key for r in keep_missing.collect()}) == ["1", "10", "2"]


def test_numeric_column_value(spark):
    # Made-up ages: text digits and one 4-byte integer.
    rows = SAMPLE + [("3", "base_info", "age", 1, int4_literal(25)), ("4", "base_info", "age", 1, b"7")]
    df = _cells(spark, rows)
    passing = C.filter_column_value(df, "base_info", "age", ">=", 20)
    assert sorted({r.row_key for r in passing.collect()}) == ["1", "3"]
    keep_missing = C.filter_column_value(df, "base_info", "age", ">=", 20, drop_missing=False)
    assert sorted({r.row_key for r in keep_missing.collect()}) == ["1", "2", "3"]


def test_pages_concatenate_to_full_scan(spark):
    df = _cells(spark, SAMPLE)
    seen, after = [], None
    while True:
        page = C.next_page(df, 2, after)
        keys = sorted({r.row_key for r in page.collect()})
        if not keys:
            break
        seen += keys
        after = keys[-1]
    assert seen == ["1", "10", "2"]
    pages = C.page_rows(df, 2).orderBy("position").collect()
    assert [(r.row_key, r.page, r.rows_total) for r in pages] == [("1", 1, 3), ("10", 1, 3), ("2", 2, 3)]


def test_lifecycle(spark, sf001, workdir):
    summary = {r.family: r for r in cells.cell_table_lifecycle(spark, sf001, f"{workdir}/t").collect()}
    assert summary["base_info"].max_versions == 3 and summary["info"].bloom_filter == "ROWCOL"
    assert summary["info"].cells > 0
    assert glob.glob(f"{workdir}/t/family=info/*.parquet")


def test_bulk_load_files_are_key_sorted(spark, sf001, workdir):
    cells.cell_bulk_load(spark, sf001, f"{workdir}/bl")
    ranges = []
    for part in sorted(glob.glob(f"{workdir}/bl/part-*.parquet")):
        keys = [r.row_key for r in spark.read.parquet(part).select("row_key").collect()]
        assert keys == sorted(keys, key=lambda k: k.encode())
        if keys:
            ranges.append((keys[0], keys[-1]))
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi.encode() <= lo.encode()


def test_key_sorted_files_split_a_hot_row(spark, workdir):
    # one row holds most cells; the files must still follow the full cell order
    hot = [("hot", "f", f"q{i % 50:02d}", i, b"v") for i in range(4000)]
    rest = [(f"k{i:03d}", "f", "q", 1, b"w") for i in range(200)]
    df = spark.createDataFrame(hot + rest, "row_key string, family string, qualifier string, "
                                           "version bigint, value binary").repartition(8)
    # keep the 8 range partitions apart; at this size adaptive execution would merge them
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        C.write_key_sorted(df, f"{workdir}/ks")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    order = []
    files_with_hot = 0
    for part in sorted(glob.glob(f"{workdir}/ks/part-*.parquet")):
        rows = [(r.row_key.encode(), r.family, r.qualifier, -r.version)
                for r in spark.read.parquet(part).collect()]
        assert rows == sorted(rows)
        files_with_hot += any(r[0] == b"hot" for r in rows)
        order.extend(rows)
    assert order == sorted(order) and len(order) == 4200
    assert files_with_hot > 1


def test_compare_operators_on_bytes(spark):
    from millrace.functions.binary import compare
    df = spark.createDataFrame([(bytearray(b"\x12\x34\x56"),), (bytearray(b"ab"),), (bytearray(b"\xff"),)], "v binary")
    def hits(op, operand):
        return sorted(bytes(r.v) for r in df.where(compare(F.col("v"), op, operand)).collect())
    assert hits("contains", b"\x34\x56") == [b"\x12\x34\x56"]
    assert hits("contains", b"\x23") == []
    assert hits(">", b"a") == [b"ab", b"\xff"]
    assert hits("<", b"\x13") == [b"\x12\x34\x56"]
    assert hits("!=", b"ab") == [b"\x12\x34\x56", b"\xff"]


def test_integers_that_need_more_than_four_bytes_are_an_error(spark):
    numbers = spark.createDataFrame([(5,), (-1,), (None,)], "n bigint")
    assert [r.b and bytes(r.b) for r in numbers.select(int4_bytes("n").alias("b")).collect()] == [
        b"\0\0\0\x05", b"\xff" * 4, None]
    with pytest.raises(Exception, match="does not fit"):
        spark.createDataFrame([(4294967301,)], "n bigint").select(int4_bytes("n")).collect()


CELL_COLUMNS = "row_key string, family string, qualifier string, version bigint, value binary"


def test_loads_check_families_and_limits_hold_over_loads(spark, workdir):
    name = f"cells_{uuid.uuid4().hex[:8]}"
    cell_tables.create_cell_table(spark, name, f"{workdir}/{name}", {"info": 1})
    for version in (1, 2):
        load = spark.createDataFrame([("r", "info", "q", version, bytearray([version]))], CELL_COLUMNS)
        cell_tables.load_cells(spark, name, f"{workdir}/{name}", load)
    assert [r.version for r in cell_tables.read_cells(spark, name).collect()] == [2]
    with pytest.raises(ValueError, match="other"):
        cell_tables.load_cells(spark, name, f"{workdir}/{name}", load.withColumn("family", F.lit("other")))


def test_delete_latest_in_chosen_rows_and_counts_by_value(spark):
    rows = [(k, "base_info", "age", v, bytearray(b"28")) for k in "ab" for v in (1, 2)]
    table = spark.createDataFrame(rows, CELL_COLUMNS)
    chosen = spark.createDataFrame([("a",)], "row_key string")
    left = C.delete_latest(table, "base_info", "age", keys=chosen).collect()
    assert sorted((r.row_key, r.version) for r in left) == [("a", 1), ("b", 1), ("b", 2)]
    counts = C.counts_as_cells(C.value_counts(table, "base_info", "age"), 1)
    assert [(r.row_key, bytes(r.value)) for r in counts.collect()] == [("28", b"\0\0\0\x02")]
