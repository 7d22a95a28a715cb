"""Stored cell tables over several loads, values carried forward, phrases in long lines, weekly summaries."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from millrace.operators import cell_store
from millrace.operators.phrases import find_phrases
from millrace.operators.windows import last_known
from millrace.plans import cells, traffic


def put(spark, location, *cells):
    rows = [(key, family, "q", version, value) for key, family, version, value in cells]
    cell_store.load_cells(location, spark.createDataFrame(rows, cell_store.CELLS))


def stored(spark, location):
    return sorted((r.row_key, r.family, r.version, bytes(r.value)) for r in cell_store.stored_cells(spark, location).collect())


def test_limits_hold_over_loads_in_the_files(spark, workdir, monkeypatch):
    monkeypatch.setattr(cell_store, "CELLS_A_BUCKET", 2)
    put(spark, workdir, *[("a", "base_info", v, b"1") for v in (1, 2, 3, 4)], ("b", "info", 5, b"1"), ("c", "info", 1, b"c"))
    put(spark, workdir, ("a", "base_info", 4, b"2"), ("b", "info", 4, b"2"))
    put(spark, workdir, ("a", "base_info", 1, b"3"), ("a", "base_info", 9, b"3"))
    want = [("a", "base_info", 3, b"1"), ("a", "base_info", 4, b"2"), ("a", "base_info", 9, b"3"),
            ("b", "info", 5, b"1"), ("c", "info", 1, b"c")]
    assert stored(spark, workdir) == want
    # An unfinished load leaves files that no reader sees.
    spark.createDataFrame([("a", "info", "q", 1, b"")], cell_store.CELLS).write.parquet(f"{workdir}/cells/cut/bucket=0")
    assert stored(spark, workdir) == want
    keys = spark.createDataFrame([("a",), ("a",), ("c",), ("other",)], "row_key string")
    cell_store.withdraw_latest(workdir, keys, "base_info", "q")
    assert stored(spark, workdir) == want[:2] + want[3:]
    cell_store.withdraw_latest(workdir, keys, "info", "q")
    put(spark, workdir)
    assert stored(spark, workdir) == want[:2] + want[3:4]


def test_batches_equal_loads_one_by_one(spark, workdir):
    chance = random.Random(8)
    first = [(chance.choice("abc"), chance.choice(["base_info", "info"]), v, b"0") for v in range(12)]
    batches = [(chance.choice("abcd"), chance.choice(["base_info", "info"]), chance.randrange(15), b"%d" % i, i // 9)
               for i in range(45)]
    batches = list({(key, family, v, batch): (key, family, "q", v, value, batch)
                    for key, family, v, value, batch in batches}.values())
    put(spark, f"{workdir}/single", *first)
    for batch in range(5):
        put(spark, f"{workdir}/single", *[(r[0], r[1], r[3], r[4]) for r in batches if r[5] == batch])
    put(spark, f"{workdir}/together", *first)
    cell_store.load_batches(
        f"{workdir}/together", spark.createDataFrame(batches, f"{cell_store.CELLS}, batch int"), "batch")
    assert stored(spark, f"{workdir}/together") == stored(spark, f"{workdir}/single")


def test_upkeep_does_not_rewrite_the_table_for_each_batch(spark, workdir):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # The last two batches fall into the same millisecond; the later one wins with the lower line id.
    times = [at + dt.timedelta(hours=i) for i in range(6)] + [at + dt.timedelta(hours=9, microseconds=us) for us in (1, 2)]
    lines = [(100 - i, when, f"k,n{i},{i}") for i, when in enumerate(times)] + [(200, at, "k,"), (201, at, "other,x")]
    spark.createDataFrame(lines, "line_id long, batch_ts timestamp, line string").write.parquet(f"{workdir}/member_lines.parquet")
    spark.createDataFrame([("k", "base_info", "age", 1, b"0"), ("z", "info", "q", 1, b"z")], cell_store.CELLS).write.parquet(
        f"{workdir}/cell_store.parquet")
    table = cells.member_table_upkeep(spark, workdir, f"{workdir}/table")
    assert sorted((r.row_key, r.qualifier, bytes(r.value)) for r in table.collect()) == [
        ("k", "age", b"4"), ("k", "age", b"5"), ("k", "username", b"n4"), ("k", "username", b"n5"),
        ("k", "username", b"n7"), ("z", "q", b"z")]
    assert len(os.listdir(f"{workdir}/table/cells")) <= 3  # the first load, all batches, the withdrawal


def test_last_known_value_with_a_hot_key(spark):
    chance = random.Random(4)
    rows = [("hot" if chance.random() < 0.7 else chance.choice("abc"), at,
             chance.randrange(100) if chance.random() < 0.01 else None) for at in range(4000)]
    known, want = {}, set()
    for key, at, value in rows:
        known[key] = known.get(key) if value is None else value
        want.add((key, at, known[key]))
    table = spark.createDataFrame(rows, "key string, at int, value int").repartition(7)
    assert {tuple(r) for r in last_known(table, ["value"], ["at"], "key").collect()} == want


def test_phrases_in_long_lines(spark):
    chance = random.Random(6)
    lines = [[chance.choice(["a", "b", "B", "c,", "d\t"]) for _ in range(n)] for n in (0, 1, 2, 700, 3000)]
    phrases = {tuple(chance.choice(["a", "b", "B", "c,", "d\t"]) for _ in range(n)) for n in (2, 2, 3, 4, 5, 6, 300)}
    phrases |= {tuple(lines[4][250:560]), ("a", "a", "a"), ("a", "x"), ("a", "b", "x")}
    want = {(" ".join(p), i, at + 1) for i, line in enumerate(lines) for p in phrases
            for at in range(len(line) - len(p) + 1) if tuple(line[at:at + len(p)]) == p}
    found = find_phrases(
        spark.createDataFrame([(i, "f", " " + "  ".join(words)) for i, words in enumerate(lines)],
                              "line_id int, file_name string, line string"),
        spark.createDataFrame([(list(p),) for p in phrases], "words array<string>"))
    rows = [(r.phrase, r.line_id, r.position) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_weekly_reach_is_within_its_bounds(spark, sf001):
    exact = {}
    for r in traffic._timed_records(spark, sf001, with_file=False).where("record_time IS NOT NULL").select(
            F.to_date("record_time").alias("day"), "phone", (F.col("up_flow") + F.col("down_flow")).alias("size")).collect():
        exact.setdefault(r.day, []).append((r.phone, r.size))
    found = {r.day: r for r in traffic.traffic_weekly_reach(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for day, row in found.items():
        week = [r for back in range(7) for r in exact.get(day - dt.timedelta(days=back), [])]
        assert row.records == len(week)
        phones = len({phone for phone, _ in week})
        assert abs(row.phones - phones) <= 0.05 * phones
        for q, value in ((0.5, row.median_bytes), (0.95, row.p95_bytes)):
            assert sum(size < value for _, size in week) <= (q + 0.01) * len(week)
            assert sum(size <= value for _, size in week) >= (q - 0.01) * len(week)
