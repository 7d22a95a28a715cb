"""The web-log job on a table with a file that was collected twice."""

from millrace.plans import weblogs


def test_a_path_collected_twice_counts_once(spark, workdir):
    line = '192.0.2.1 - - [05/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 10 "-" "made-up"'
    rows = [("/logs/a/access.log.1", 1, hour, line) for hour in ("10", "11")]
    spark.createDataFrame(rows, "file_path string, line_no bigint, hour string, line string").selectExpr(
        "file_path", "line_no", "timestamp('2026-03-05 ' || hour || ':00:00') AS collected",
        "replace(line, '10:00', hour || ':00') AS line").write.parquet(f"{workdir}/access_log.parquet")
    visits = weblogs.web_log_visits(spark, workdir).collect()
    assert [(v.requests, v.started.hour) for v in visits] == [(1, 10)]
