"""Streams over small made-up inputs, run in two parts with a restart in between."""

import datetime as dt
import os

from pyspark.sql import functions as F

from millrace.streaming import jobs, sinks

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _numbers(spark, rows, path):
    spark.createDataFrame(rows, "msg_id bigint, source_task int, num int, emitted timestamp") \
        .repartition(2).write.parquet(path)


def _run_numbers(spark, job, workdir, extra=()):
    first = [(i, 0, i, T0 + dt.timedelta(seconds=i)) for i in range(1, 7)]
    second = [(i, 0, i, T0 + dt.timedelta(seconds=i)) for i in range(7, 13)] + list(extra)
    for i, rows in enumerate((first, second)):
        _numbers(spark, rows, f"{workdir}/src/part{i}")
        jobs.run_number_job(spark, job, f"{workdir}/src", f"{workdir}/ckpt", f"{workdir}/table")
    return jobs.current_number_result(spark, job, f"{workdir}/table")


def test_global_and_keyed_sums(spark, workdir):
    assert [tuple(r) for r in _run_numbers(spark, "number_sum", f"{workdir}/a").collect()] == [(78, 12)]
    keyed = {r.flag: r.total for r in _run_numbers(spark, "keyed_sum", f"{workdir}/b").collect()}
    assert keyed == {0: 36, 1: 42}
    shards = _run_numbers(spark, "sharded_sum", f"{workdir}/c").collect()
    assert sum(r.total for r in shards) == 78 and len(shards) == 6
    fan = _run_numbers(spark, "fanout_sum", f"{workdir}/d").collect()
    assert sorted((r.consumer, r.total) for r in fan) == [(c, 78) for c in range(6)]


def test_accept_reject_and_replay(spark, workdir):
    res = {r.status: (r.messages, r.total) for r in _run_numbers(spark, "accept_reject", f"{workdir}/a").collect()}
    assert res == {"accepted": (10, 55), "rejected": (2, 23)}
    rejects = sorted(r.num for r in jobs.current_rejects(spark, f"{workdir}/a/table").collect())
    assert rejects == [11, 12]
    again = [(11, 0, 11, T0 + dt.timedelta(seconds=40)), (12, 0, 12, T0 + dt.timedelta(seconds=41))]
    safe = _run_numbers(spark, "replay_safe_sum", f"{workdir}/b", again).collect()
    assert [tuple(r) for r in safe] == [(78, 12)]
    plain = _run_numbers(spark, "number_sum", f"{workdir}/c", again).collect()
    assert [tuple(r) for r in plain] == [(101, 14)]


def _write(path, text, when=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if when is not None:
        os.utime(path, (when.timestamp(), when.timestamp()))


def test_word_count_over_watched_tree(spark, workdir):
    src = f"{workdir}/feed/in"
    _write(f"{src}/a/one.txt", "x,y,,y\n\n")
    _write(f"{src}/skip.log", "x,x\n")
    _write(f"{src}/skip.txt.tmp", "x,x\n")
    jobs.run_word_count(spark, src, f"{workdir}/ckpt", f"{workdir}/table")
    _write(f"{src}/b/two.txt", "Y, y,y,\n")
    jobs.run_word_count(spark, src, f"{workdir}/ckpt", f"{workdir}/table")
    jobs.run_word_count(spark, src, f"{workdir}/ckpt", f"{workdir}/table")
    got = {r.word: r["count"] for r in jobs.current_word_counts(spark, f"{workdir}/table").collect()}
    assert got == {"x": 1, "y": 3, "": 2, "Y": 1, " y": 1}


def test_compacted_view_equals_full_view(spark, workdir):
    from millrace.streaming import sinks

    src, table = f"{workdir}/feed", f"{workdir}/table"
    assert sinks.compact_view(spark, table, ["word"]) is None
    _write(f"{src}/one.txt", "a,b,b\n")
    jobs.run_word_count(spark, src, f"{workdir}/ckpt", table)
    _write(f"{src}/two.txt", "b,c\n")
    jobs.run_word_count(spark, src, f"{workdir}/ckpt", table)
    upto = sinks.compact_view(spark, table, ["word"])
    assert sinks.committed_snapshot(spark, table)[0] == upto
    assert sinks.compact_view(spark, table, ["word"]) == upto
    _write(f"{src}/three.txt", "c,d\n")
    jobs.run_word_count(spark, src, f"{workdir}/ckpt", table)
    got = {r.word: r["count"] for r in jobs.current_word_counts(spark, table).collect()}
    assert got == {"a": 1, "b": 3, "c": 2, "d": 1}
    full = {r.word: r["count"] for r in sinks._latest_rows(spark.read.parquet(table), ["word"]).collect()}
    assert full == got
    sinks.compact_view(spark, table, ["word"])
    assert {r.word: r["count"] for r in jobs.current_word_counts(spark, table).collect()} == got


def test_upsert_table_replaces_counts(spark, workdir):
    src = f"{workdir}/feed/in"
    url = "jdbc:derby:memory:wc_test;create=true"
    jobs.prepare_upsert_table(spark, url)
    _write(f"{src}/one.txt", "a,b\n")
    jobs.run_word_count_upsert(spark, src, f"{workdir}/ckpt", url)
    long = "w" * 40_000
    _write(f"{src}/two.txt", f"a,y,y ,{long},{long}x,{long}\n")
    jobs.run_word_count_upsert(spark, src, f"{workdir}/ckpt", url)
    got = {r.word: r["count"] for r in jobs.read_upsert_table(spark, url).collect()}
    assert got == {"a": 2, "b": 1, "y": 1, "y ": 1, long: 2, long + "x": 1}


def test_one_batch_takes_all_waiting_files(spark, workdir):
    for n in range(10):
        _write(f"{workdir}/in/{n}.txt", f"w{n}\n")
    jobs.run_word_count(spark, f"{workdir}/in", f"{workdir}/ckpt", f"{workdir}/table")
    assert {r.batch_id for r in spark.read.parquet(f"{workdir}/table").select("batch_id").collect()} == {0}


def test_landed_logs_are_archived(spark, workdir):
    for n in range(3):
        _write(f"{workdir}/logs/access.log.{n}", f"line {n}\n")
        jobs.run_ingest_hourly(spark, f"{workdir}/logs", f"{workdir}/ckpt", f"{workdir}/table", f"{workdir}/archive")
    archived = sorted(name for _, _, names in os.walk(f"{workdir}/archive") for name in names)
    assert archived[:1] == ["access.log.0"]
    assert sorted(r.line for r in jobs.landed_hours(spark, f"{workdir}/table").collect()) == ["line 0", "line 1", "line 2"]


def test_ingest_hourly_and_retention(spark, workdir):
    src = f"{workdir}/logs"
    t1 = dt.datetime(2024, 1, 1, 9, 30, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 1, 1, 10, 5, tzinfo=dt.timezone.utc)
    _write(f"{src}/n1/access.log.1", "l1\nl2\n", t1)
    _write(f"{src}/n1/access.log", "active\n", t1)
    _write(f"{src}/n1/error.log.1", "err\n", t1)
    written = jobs.run_ingest_hourly(spark, src, f"{workdir}/ckpt", f"{workdir}/table")
    _write(f"{src}/n2/access.log.2.tmp", "l3\n", t2)
    written += jobs.run_ingest_hourly(spark, src, f"{workdir}/ckpt", f"{workdir}/table")
    assert sorted(h for h, _ in written) == ["2024-01-01-09", "2024-01-01-10"]
    landed = jobs.landed_hours(spark, f"{workdir}/table")
    got = sorted((r.hour, r.file_path.split("/logs")[1], r.line_no, r.line) for r in landed.collect())
    assert got == [("2024-01-01-09", "/n1/access.log.1", 1, "l1"), ("2024-01-01-09", "/n1/access.log.1", 2, "l2"),
                   ("2024-01-01-10", "/n2/access.log.2.tmp", 1, "l3")]
    assert jobs.expired_hours(spark, f"{workdir}/table", "2024-01-02 10:00:00", 24) == ["2024-01-01-09"]
    kept = jobs.retained(landed, "2024-01-02 10:00:00", 24).select("hour").distinct().collect()
    assert [r.hour for r in kept] == ["2024-01-01-10"]
    # exactly 24 hours before the clock stays; only this run's expired folders go
    assert jobs.expire_landed(spark, f"{workdir}/table", written, "2024-01-02 09:00:00", 24) == []
    removed = jobs.expire_landed(spark, f"{workdir}/table", written, "2024-01-02T10:00:00+00:00", 24)
    assert [p.split("/table/")[1] for p in removed] == [f"hour=2024-01-01-09/batch_id={written[0][1]}"]
    left = jobs.landed_hours(spark, f"{workdir}/table").select("hour").distinct().collect()
    assert [r.hour for r in left] == ["2024-01-01-10"]


def test_emptying_an_expired_hour_takes_one_task(spark, workdir):
    for n in range(3):
        _write(f"{workdir}/logs/access.log.{n}", f"line {n}\n", dt.datetime(2024, 1, 1, 9 + n, tzinfo=dt.timezone.utc))
    written = jobs.run_ingest_hourly(spark, f"{workdir}/logs", f"{workdir}/ckpt", f"{workdir}/table")
    spark.sparkContext.setJobGroup(workdir, "expire")
    try:
        removed = jobs.expire_landed(spark, f"{workdir}/table", written, "2024-01-02 11:00:00", 24)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(removed) == 2
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup(workdir) for s in status.getJobInfo(job).stageIds]
    assert [status.getStageInfo(s).numTasks for s in stages] == [1, 1]
    assert [r.line for r in jobs.landed_hours(spark, f"{workdir}/table").collect()] == ["line 2"]


def test_resume_logs_reads_each_rolled_segment_once(spark, workdir):
    src = f"{workdir}/logs"
    _write(f"{src}/access.log.1", "a\n\nb\n")
    _write(f"{src}/access.log.1.tmp", "no\n")
    jobs.run_resume_logs(spark, src, f"{workdir}/ckpt", f"{workdir}/out")
    _write(f"{src}/access.log.1", "a\n\nb\n")
    _write(f"{src}/access.log.2", "c")
    jobs.run_resume_logs(spark, src, f"{workdir}/ckpt", f"{workdir}/out")
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line)
                 for r in spark.read.parquet(f"{workdir}/out").collect())
    assert got == [("access.log.1", 1, "a"), ("access.log.1", 2, ""), ("access.log.1", 3, "b"),
                   ("access.log.2", 1, "c")]


def test_lines_of_a_file_read_in_blocks_are_numbered_through(spark, workdir):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1000")
    try:
        for name, count in (("access.log.1", 900), ("access.log.2", 3)):
            _write(f"{workdir}/logs/{name}", "".join(f"{name} {n}\n" for n in range(1, count + 1)))
        jobs.run_resume_logs(spark, f"{workdir}/logs", f"{workdir}/ckpt", f"{workdir}/out")
    finally:
        spark.conf.set(size, before)
    rows = spark.read.parquet(f"{workdir}/out").collect()
    assert len(rows) == 903
    assert all(r.line == f"{os.path.basename(r.file_path)} {r.line_no}" for r in rows)


def test_decode_messages(spark, workdir):
    src = f"{workdir}/topic"
    spark.createDataFrame([(bytearray("héllo".encode()),), (bytearray(b"\xff ok"),)], "value binary") \
        .write.parquet(f"{src}/p1")
    jobs.run_messages_decode(spark, jobs.message_files(spark, src), f"{workdir}/ckpt", f"{workdir}/out")
    got = sorted(r.line for r in spark.read.parquet(f"{workdir}/out").collect())
    assert got == ["héllo", "� ok"]


def test_number_sequence_counts_from_one_per_task(spark):
    import time

    from millrace.streaming.sources import number_sequence

    query = (number_sequence(spark, rows_per_second=20, copies=3).writeStream
             .format("memory").queryName("seq_check").outputMode("append").start())
    try:
        time.sleep(3)
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.sql("SELECT source_task, num FROM seq_check").collect()
    by_task = {}
    for r in rows:
        by_task.setdefault(r.source_task, []).append(r.num)
    assert set(by_task) == {0, 1, 2}
    for nums in by_task.values():
        assert sorted(nums) == list(range(1, len(nums) + 1))


def _request(minute, agent="made-up", status=200):
    at = (T0 + dt.timedelta(minutes=minute)).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'192.0.2.1 - - [{at}] "GET / HTTP/1.1" {status} 10 "-" "{agent}"'


def test_late_requests_change_live_visits(spark, workdir):
    def run():
        jobs.run_web_visits(spark, f"{workdir}/logs", f"{workdir}/ckpt-v", f"{workdir}/visits", files_per_batch=1)
        jobs.run_web_status(spark, f"{workdir}/logs", f"{workdir}/ckpt-s", f"{workdir}/status", files_per_batch=1)
        return sorted((int((r.started.replace(tzinfo=None) - T0).total_seconds() // 60), r.requests, r.errors)
                      for r in jobs.current_web_visits(spark, f"{workdir}/visits").collect())

    def collect(name, *lines):
        _write(f"{workdir}/logs/{name}", "".join(line + "\n" for line in lines), T0)

    collect("access.log.1", _request(0), _request(50), "unreadable")
    collect("access.log.2", _request(200, status=500))
    assert run() == [(0, 1, 0), (50, 1, 0), (200, 1, 1)]
    collect("access.log.3", _request(25))  # joins the first two visits
    collect("access.log.4", _request(120))  # a visit between two others
    collect("access.log", _request(1))  # still being written, not collected
    assert run() == [(0, 3, 0), (120, 1, 0), (200, 1, 1)] == run()
    status = {(r.hour[-2:], r.status): (r.requests, r.bytes)
              for r in jobs.current_web_status(spark, f"{workdir}/status").collect()}
    assert status == {("00", 200): (3, 30), ("02", 200): (1, 10), ("03", 500): (1, 10)}


def test_files_of_a_batch_are_listed_in_a_task_per_core(spark, workdir):
    for n in range(40):
        _write(f"{workdir}/in/{n}.txt", f"w{n}\n")
    tracker, tasks = spark.sparkContext.statusTracker(), []

    def look(batch, batch_id):
        group = spark.sparkContext.getLocalProperty("spark.jobGroup.id")
        tasks.extend(tracker.getStageInfo(s).numTasks for job in tracker.getJobIdsForGroup(group)
                     for s in tracker.getJobInfo(job).stageIds)

    before = spark.conf.get(sinks.LISTING_TASKS)
    sinks.run_available(jobs.feed_words(spark, f"{workdir}/in").writeStream.foreachBatch(look), f"{workdir}/ckpt")
    assert tasks and max(tasks) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(sinks.LISTING_TASKS) == before
