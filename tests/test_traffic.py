import glob
import os

from pyspark.sql import functions as F

from millrace.operators.traffic import assign_province, flow_totals, parse_flow_records
from millrace.plans import traffic
from tests.oracle import assert_same


def test_parse_matches_sql(spark, sf001):
    assert assert_same(traffic.flow_records_parsed(spark, sf001), sf001,
                       traffic.FLOW_RECORDS_PARSED_SQL) > 0


def test_rejects_cover_the_rest(spark, sf001, workdir):
    rejects = traffic.flow_record_rejects(spark, sf001, workdir)
    assert_same(rejects, sf001, traffic.FLOW_RECORD_REJECTS_SQL)
    parsed = traffic.flow_records_parsed(spark, sf001)
    ids = spark.read.parquet(f"{sf001}/flow_log.parquet").select("rec_id").distinct().count()
    assert parsed.count() + rejects.count() == ids
    assert spark.read.text(f"{workdir}/quarantine").count() == rejects.count()


def test_totals_and_province_folders(spark, sf001, workdir):
    out = f"{workdir}/totals"
    totals = traffic.traffic_totals_by_province(spark, sf001, out)
    assert_same(totals, sf001, traffic.TRAFFIC_TOTALS_SQL)
    dirs = sorted(os.path.basename(d) for d in glob.glob(f"{out}/province=*"))
    assert dirs == [f"province={i}" for i in range(5)]
    for d in dirs:
        lines = []
        for part in sorted(glob.glob(f"{out}/{d}/part-*")):
            with open(part, encoding="utf-8") as fh:
                lines += fh.read().splitlines()
        phones = [ln.split("\t")[0] for ln in lines]
        assert phones == sorted(phones, key=lambda p: p.encode("utf-8"))


def test_ranking(spark, sf001, workdir):
    ranked = traffic.traffic_ranking(spark, sf001, f"{workdir}/rank")
    n = assert_same(ranked, sf001, traffic.TRAFFIC_RANKING_SQL)
    lines = []
    for part in sorted(glob.glob(f"{workdir}/rank/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert [int(ln.split("\t")[0]) for ln in lines] == list(range(1, n + 1))


def test_small_cases(spark):
    # Hand-made collector lines: a wider row with a trailing tab, a tie, an unknown prefix.
    rows = [
        (1, "f", "t1\t13600000001\thost\t10\t20\t200"),
        (2, "f", "t2\t13600000001\thost\tvideo\t5\t5\t200\t"),
        (3, "f", "t3\t13900000002\t30\t10\t200"),
        (4, "f", "t4\t5550003\t\t1\t0\t200"),
        (5, "f", "t5\t13600000001\tx\t 3\t1\t200"),
        (6, "f", ""),
        (7, "f", "t7\t12\ta\t4\t4\t200\r"),
    ]
    df = spark.createDataFrame(rows, "rec_id bigint, file_name string, line string")
    got = assign_province(flow_totals(parse_flow_records(df))).orderBy("phone").collect()
    assert [(r.phone, r.up_flow, r.down_flow, r.total_flow, r.province) for r in got] == [
        ("12", 4, 4, 8, 4),
        ("13600000001", 15, 25, 40, 0),
        ("13900000002", 30, 10, 40, 3),
        ("5550003", 1, 0, 1, 4),
    ]


def test_hourly_totals_add_up_to_phone_totals(spark, sf001):
    hourly = traffic.traffic_hourly_by_province(spark, sf001).groupBy("province").agg(
        F.sum("up_flow").alias("u"), F.sum("down_flow").alias("d"))
    totals = traffic.traffic_totals(spark, sf001).groupBy("province").agg(
        F.sum("up_flow").alias("u"), F.sum("down_flow").alias("d"))
    assert sorted(hourly.collect()) == sorted(totals.collect())
