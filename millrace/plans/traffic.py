"""Traffic jobs: totals per phone by province, then a global ranking.

``traffic_totals_by_province`` parses the collected lines, counts each
collector record once, totals up and down bytes per phone and writes five
province folders sorted by phone.  ``traffic_ranking`` reads those folders
back, numbers the phones by total bytes and writes one globally sorted
output.  The parse-only and reject-only views serve data checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import from_epoch_millis_text, utc_hour
from millrace.operators.traffic import (
    assign_province,
    drop_copies,
    flow_totals,
    parse_flow_records,
    reject_flow_records,
)
from millrace.operators.orders import top_n_per_group
from millrace.operators.windows import global_row_number, running_total
from millrace.runtime import materialize, read_table, scratch_dir
from millrace.sinks.files import write_globally_sorted, write_records, write_sorted_by_partition

PHONE_SKETCH, SIZE_SKETCH = 14, 1000  # accuracy of the sketches in hourly summaries
TOTAL_COLUMNS = ["phone", "up_flow", "down_flow", "total_flow"]


def flow_records_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid collector record once: ``rec_id, file_name, phone, up_flow, down_flow``.

    The parse is narrow; only the parsed, narrow rows are shuffled to drop
    repeated deliveries of a record.
    """
    return drop_copies(parse_flow_records(read_table(spark, tables_dir, "flow_log")))


def flow_record_rejects(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Each unparseable collector record once, unchanged, also written to a quarantine folder."""
    out_dir = out_dir or scratch_dir(spark, "flow_rejects")
    rejects = materialize(drop_copies(
        reject_flow_records(read_table(spark, tables_dir, "flow_log").select("rec_id", "file_name", "line"))))
    write_records(rejects, f"{out_dir}/quarantine", ["rec_id", "file_name", "line"], "\t")
    return rejects


def traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-phone totals with province, computed but not written.

    Copies share their ``rec_id``, so the copy removal keys on the id and the
    parsed numbers only; the file name never crosses the shuffle.
    """
    records = read_table(spark, tables_dir, "flow_log").select("rec_id", "line")
    parsed = drop_copies(parse_flow_records(records, keep=("rec_id",))).select(
        "phone", "up_flow", "down_flow")
    return assign_province(flow_totals(parsed)).select(*TOTAL_COLUMNS, "province")


def traffic_totals_by_province(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Whole first traffic job: totals per phone, written as five sorted province folders.

    Output folder ``province=N`` holds ``phone, up, down, total`` tab
    separated, ordered by phone.  Returns the totals with their province.
    """
    out_dir = out_dir or scratch_dir(spark, "traffic_totals")
    totals = materialize(traffic_totals(spark, tables_dir))
    write_sorted_by_partition(totals, out_dir, "province", ["phone"], TOTAL_COLUMNS, "\t")
    return totals


def read_province_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the province folders written by ``traffic_totals_by_province``."""
    raw = spark.read.option("lineSep", "\n").text(path)
    fields = F.split("value", "\t", -1)
    return raw.select(
        F.element_at(fields, 1).alias("phone"),
        F.element_at(fields, 2).cast("bigint").alias("up_flow"),
        F.element_at(fields, 3).cast("bigint").alias("down_flow"),
        F.element_at(fields, 4).cast("bigint").alias("total_flow"),
        F.col("province").cast("int").alias("province"),
    )


def traffic_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    totals_dir: str | None = None) -> DataFrame:
    """Whole second traffic job: every phone ranked by total bytes, largest first.

    Reads the first job's output (running it when ``totals_dir`` is not
    given).  Ties in total bytes are ordered by phone, so ranks run 1..N
    without gaps.  The ranking uses range partitions and per-partition
    offsets rather than a single-task window.
    """
    if totals_dir is None:
        totals_dir = scratch_dir(spark, "traffic_totals")
        traffic_totals_by_province(spark, tables_dir, totals_dir)
    out_dir = out_dir or scratch_dir(spark, "traffic_ranking")
    totals = read_province_totals(spark, totals_dir)
    order = [F.col("total_flow").desc(), F.col("phone").asc()]
    # The numbered rows are stored once inside global_row_number, so the
    # ranks are fixed; writing and returning only re-join the small offsets.
    ranked = global_row_number(totals, order, "rank").select(
        F.col("rank").cast("bigint"), *TOTAL_COLUMNS, "province")
    write_globally_sorted(ranked, out_dir, ["rank"], ["rank", *TOTAL_COLUMNS], "\t")
    return ranked


def traffic_top_phones_by_province(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` phones with the most total bytes in each province.

    Ties in total bytes are ordered by phone.  The per-province limit runs
    before the shuffle as well as after it, so a province holding most phones
    ships at most ``n`` rows from each task.  Returns ``province, rank`` and
    the phone's totals.
    """
    order = [F.col("total_flow").desc(), F.col("phone").asc()]
    ranked = top_n_per_group(traffic_totals(spark, tables_dir), "province", order, n)
    return ranked.select("province", F.col("rank").cast("int"), *TOTAL_COLUMNS)


def _timed_records(spark: SparkSession, tables_dir: str, with_file: bool = True) -> DataFrame:
    """Valid records once each, with the record's own time (first field, epoch ms).

    The file name is carried (and shuffled) only when ``with_file``.
    """
    records = read_table(spark, tables_dir, "flow_log")
    carried = ("rec_id", "file_name") if with_file else ("rec_id",)
    with_time = records.select(
        *carried, "line",
        from_epoch_millis_text(F.substring_index(F.col("line"), "\t", 1)).alias("record_time"))
    parsed = parse_flow_records(with_time, keep=(*carried, "record_time"))
    return drop_copies(parsed)


def hourly_summaries(records: DataFrame) -> DataFrame:
    """One mergeable summary for each record hour: count, a sketch of the phones and one of the record sizes.

    Sketches have a fixed size of some kilobytes, however busy the hour.
    """
    size = F.col("up_flow") + F.col("down_flow")
    return records.where("record_time IS NOT NULL").groupBy(F.date_trunc("hour", "record_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("phone", F.lit(PHONE_SKETCH)).alias("phones"),
        F.kll_sketch_agg_bigint(size, F.lit(SIZE_SKETCH)).alias("sizes"))


def merged_summaries(summaries: DataFrame, period: str) -> DataFrame:
    return summaries.groupBy(period).agg(
        F.sum("records").alias("records"), F.hll_union_agg("phones").alias("phones"),
        F.kll_merge_agg_bigint("sizes", F.lit(SIZE_SKETCH)).alias("sizes"))


def traffic_weekly_reach(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Records, distinct phones and record sizes over the ``days`` days up to each day.

    The records are read once, for the stored hourly summaries; every
    figure comes from those.  Phones are within about 2 %, and the quantiles within
    half a percent of the records.
    """
    stored = materialize(hourly_summaries(_timed_records(spark, tables_dir, with_file=False)), "hourly_summaries")
    daily = materialize(merged_summaries(stored.withColumn("day", F.to_date("hour")), "day"), "daily_summaries")
    covered = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add("day", n)))
    weeks = merged_summaries(daily.select(covered.alias("upto"), "records", "phones", "sizes"), "upto")
    quantile = F.kll_sketch_get_quantile_bigint
    return weeks.join(F.broadcast(daily.select(F.col("day").alias("upto"))), "upto", "left_semi").select(
        F.col("upto").alias("day"), "records", F.hll_sketch_estimate("phones").cast("double").alias("phones"),
        quantile("sizes", F.lit(0.5)).cast("double").alias("median_bytes"),
        quantile("sizes", F.lit(0.95)).cast("double").alias("p95_bytes"))


def traffic_hourly_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per record hour and province: phones seen, up, down and total bytes.

    The hour is the record's own time in UTC (null when the time field is
    not a number), so late-arriving records count in the hour they happened.
    Summed over hours, the byte totals equal the per-phone totals.
    """
    recs = assign_province(_timed_records(spark, tables_dir, with_file=False)).withColumn(
        "hour", utc_hour(F.col("record_time")))
    return recs.groupBy("hour", "province").agg(
        F.count_distinct("phone").cast("bigint").alias("phones"),
        F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"),
    ).withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))


def flow_late_arrivals(spark: SparkSession, tables_dir: str, min_hours: int = 1) -> DataFrame:
    """Valid records that reached the collector at least ``min_hours`` after their own hour.

    The arrival hour comes from the hourly file name ``flow-YYYYMMDDHH.log`` (UTC); records of files with other names are left out.
    Returns ``rec_id, file_name, phone, record_hour, file_hour, hours_late``.
    """
    recs = _timed_records(spark, tables_dir)
    file_hour = F.try_to_timestamp(
        F.concat(F.regexp_extract("file_name", r"flow-([0-9]{10})\.log$", 1), F.lit("+00")), F.lit("yyyyMMddHHx"))
    record_hour = F.date_trunc("hour", F.col("record_time"))
    late = recs.select(
        "rec_id", "file_name", "phone", record_hour.alias("_rh"), file_hour.alias("_fh"))
    hours = ((F.unix_seconds(F.col("_fh")) - F.unix_seconds(F.col("_rh"))) / 3600).cast("int")
    return late.where(hours >= min_hours).select(
        "rec_id", "file_name", "phone", utc_hour(F.col("_rh")).alias("record_hour"),
        utc_hour(F.col("_fh")).alias("file_hour"), hours.alias("hours_late"))


def traffic_allowance_alerts(spark: SparkSession, tables_dir: str, allowance: int = 1_000_000) -> DataFrame:
    """For each phone that uses more than ``allowance`` bytes, the record at which it went over.

    Records count in order of arrival (file, then record id).  Running totals
    are taken over range partitions, so a phone with very many records is
    spread over several tasks.  Returns ``phone, rec_id, file_name,
    used_bytes, total_flow``.
    """
    used = running_total(flow_records_parsed(spark, tables_dir), F.col("up_flow") + F.col("down_flow"),
                         ["file_name", "rec_id"], keys=["phone"], name="used_bytes")
    over = F.when(F.col("used_bytes") > allowance, F.struct("file_name", "rec_id", "used_bytes"))
    # Byte counts are never negative, so the largest running total is the whole one.
    phones = used.groupBy("phone").agg(F.min(over).alias("first"), F.max("used_bytes").alias("total_flow"))
    return phones.where("first IS NOT NULL").select(
        "phone", "first.rec_id", "first.file_name", "first.used_bytes", "total_flow")


# Reference SQL (DuckDB) for the parse, reject, totals and ranking results.
FLOW_FIELDS_SQL = r"""
recs AS (SELECT DISTINCT ON (rec_id) rec_id, file_name, line FROM flow_log),
split AS (
  SELECT rec_id, file_name, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM recs),
checked AS (
  SELECT *, coalesce(len(f) >= 5 AND length(f[2]) > 0
             AND regexp_full_match(f[-3], '[0-9]{1,18}')
             AND regexp_full_match(f[-2], '[0-9]{1,18}'), false) AS valid
  FROM split)"""

FLOW_RECORDS_PARSED_SQL = f"""WITH {FLOW_FIELDS_SQL}
SELECT rec_id, file_name, f[2] AS phone, CAST(f[-3] AS BIGINT) AS up_flow,
       CAST(f[-2] AS BIGINT) AS down_flow
FROM checked WHERE valid"""

FLOW_RECORD_REJECTS_SQL = f"""WITH {FLOW_FIELDS_SQL}
SELECT rec_id, file_name, line FROM checked WHERE NOT valid"""

TRAFFIC_TOTALS_SQL = f"""WITH {FLOW_FIELDS_SQL},
parsed AS (SELECT f[2] AS phone, CAST(f[-3] AS BIGINT) AS up, CAST(f[-2] AS BIGINT) AS down
           FROM checked WHERE valid),
totals AS (SELECT phone, CAST(sum(up) AS BIGINT) AS up_flow, CAST(sum(down) AS BIGINT) AS down_flow
           FROM parsed GROUP BY phone)
SELECT phone, up_flow, down_flow, up_flow + down_flow AS total_flow,
       CAST(CASE substr(phone, 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
            WHEN '139' THEN 3 ELSE 4 END AS INTEGER) AS province
FROM totals"""

TRAFFIC_RANKING_SQL = f"""WITH t AS ({TRAFFIC_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_flow DESC, phone) AS BIGINT) AS rank,
       phone, up_flow, down_flow, total_flow, province
FROM t"""

TRAFFIC_TOP_PHONES_BY_PROVINCE_SQL = f"""WITH t AS ({TRAFFIC_TOTALS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY total_flow DESC, phone) AS rank FROM t)
SELECT province, CAST(rank AS INTEGER) AS rank, phone, up_flow, down_flow, total_flow
FROM r WHERE rank <= 3"""

_TIMED_SQL = f"""WITH {FLOW_FIELDS_SQL},
timed AS (
  SELECT rec_id, file_name, f[2] AS phone, CAST(f[-3] AS BIGINT) AS up, CAST(f[-2] AS BIGINT) AS down,
         CASE WHEN regexp_full_match(split_part(line, chr(9), 1), '[0-9]{{1,18}}')
              THEN make_timestamp(CAST(split_part(line, chr(9), 1) AS BIGINT) * 1000) END AS record_time
  FROM checked WHERE valid)"""

TRAFFIC_HOURLY_BY_PROVINCE_SQL = f"""{_TIMED_SQL}
SELECT strftime(record_time, '%Y-%m-%d-%H') AS hour,
       CAST(CASE substr(phone, 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
            WHEN '139' THEN 3 ELSE 4 END AS INTEGER) AS province,
       CAST(count(DISTINCT phone) AS BIGINT) AS phones, CAST(sum(up) AS BIGINT) AS up_flow,
       CAST(sum(down) AS BIGINT) AS down_flow, CAST(sum(up) + sum(down) AS BIGINT) AS total_flow
FROM timed GROUP BY 1, 2"""

FLOW_LATE_ARRIVALS_SQL = f"""{_TIMED_SQL},
h AS (SELECT rec_id, file_name, phone, date_trunc('hour', record_time) AS rh,
             strptime(regexp_extract(file_name, 'flow-([0-9]{{10}})\\.log$', 1), '%Y%m%d%H') AS fh
      FROM timed WHERE record_time IS NOT NULL)
SELECT rec_id, file_name, phone, strftime(rh, '%Y-%m-%d-%H') AS record_hour,
       strftime(fh, '%Y-%m-%d-%H') AS file_hour,
       CAST(trunc((epoch(fh) - epoch(rh)) / 3600) AS INTEGER) AS hours_late
FROM h WHERE (epoch(fh) - epoch(rh)) / 3600 >= 1"""

TRAFFIC_ALLOWANCE_ALERTS_SQL = f"""WITH p AS ({FLOW_RECORDS_PARSED_SQL}),
u AS (SELECT *, sum(up_flow + down_flow) OVER (PARTITION BY phone ORDER BY file_name, rec_id) AS used,
             sum(up_flow + down_flow) OVER (PARTITION BY phone) AS total FROM p)
SELECT phone, rec_id, file_name, CAST(used AS BIGINT) AS used_bytes, CAST(total AS BIGINT) AS total_flow
FROM u WHERE used > 1000000
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY file_name, rec_id) = 1"""
