"""App-log cleaning job: valid, flat, user-keyed records split by platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.time import utc_format
from millrace.operators.applogs import OPTIONAL_FIELDS, OUTPUT_FIELDS, REQUIRED_FIELDS, clean_app_logs
from millrace.operators.common import drop_copies
from millrace.operators.windows import with_following
from millrace.runtime import materialize, read_table, scratch_dir
from millrace.sinks.files import delimited

FIELD_SEPARATOR = "\u0001"
PLATFORMS = ("android", "ios")


def clean_log_records(logs: DataFrame) -> DataFrame:
    """Cleaned records, one per ``log_id``.

    Parsing and validation are narrow; only the surviving records are
    shuffled to drop repeated deliveries of a log id (exact copies).
    """
    return drop_copies(clean_app_logs(logs, "line", ("log_id",)))


def write_by_platform(records: DataFrame, out_dir: str) -> None:
    """``android/`` and ``ios/`` folders of ``\\u0001``-joined records; no empty files.

    ``records`` stored partitioned by platform makes each pass read only its
    own platform's files.
    """
    for name in PLATFORMS:
        part = records.where(F.col("platform") == name)
        if part.limit(1).count() == 0:
            continue
        part.select(delimited(["log_id", *OUTPUT_FIELDS], FIELD_SEPARATOR).alias("value")) \
            .write.mode("errorifexists").text(f"{out_dir}/{name}")


def app_log_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole cleaning job over ``app_log``: returns the kept records, also written by platform."""
    out_dir = out_dir or scratch_dir(spark, "app_log_clean")
    records = materialize(clean_log_records(read_table(spark, tables_dir, "app_log")),
                          "app_log_records", partition_by=("platform",))
    write_by_platform(records, out_dir)
    return records


def app_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per UTC day of receipt and platform, over cleaned records.

    Exact distinct counts: the (day, platform, user) keys are de-duplicated
    on the map side first, so a very active device costs one row per task.
    """
    logs = read_table(spark, tables_dir, "app_log")
    # Copies share their log id, so only the id and the fields counted here
    # cross the copy-removing shuffle.
    records = drop_copies(clean_app_logs(logs, "line", ("log_id", "received")),
                          ["log_id", "received", "platform", "user_id"])
    return records.groupBy(utc_format(F.col("received"), "yyyy-MM-dd").alias("day"), "platform").agg(
        F.count_distinct("user_id").cast("bigint").alias("users"),
        F.count(F.lit(1)).cast("bigint").alias("records"))


def app_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are active again on each later day.

    Returns ``first_day, days_after, active_users, new_users, share`` for days
    in UTC with at least one active user.  A user's days are gathered in one
    set, which combines on the map side and is never longer than the calendar,
    so repeated deliveries need no step of their own.
    """
    logs = clean_app_logs(read_table(spark, tables_dir, "app_log"), "line", ("received",))
    day = utc_format(F.col("received"), "yyyy-MM-dd").cast("date")
    users = logs.select("user_id", day.alias("day")).groupBy("user_id").agg(F.collect_set("day").alias("days"))
    active = users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counted = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(
        F.count(F.lit(1)).alias("active_users"))
    new_users = F.first("active_users").over(Window.partitionBy("first_day").orderBy("days_after"))
    return counted.withColumn("new_users", new_users).withColumn("share", F.col("active_users") / F.col("new_users"))


def app_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which version of each app every user ran, from when until when.

    A period ends where the next log line of the user and app names another version; the
    latest has no ``valid_to``.  Of lines received at the same time the last ``log_id`` counts.
    """
    history = ["user_id", "app_id"]
    logs = clean_app_logs(read_table(spark, tables_dir, "app_log"), "line", ("log_id", "received"))
    lines = logs.groupBy(*history, "received").agg(F.max_by("app_ver_name", "log_id").alias("app_ver_name"))
    ordered = materialize(with_following(lines, ["received", "app_ver_name"], ["received"], history), "version_lines")
    own = F.struct("received", "app_ver_name", F.col("number").alias("first"))
    changed = F.struct("following.received", "following.app_ver_name", (F.col("number") + 1).alias("first"))
    starts = F.filter(F.array(
        F.when(F.col("number") == 1, own),
        F.when(F.col("following.app_ver_name") != F.col("app_ver_name"), changed)), lambda start: start.isNotNull())
    periods = with_following(ordered.select(*history, F.explode(starts).alias("start")).select(*history, "start.*"),
                             ["received", "first"], ["first"], history)
    totals = ordered.groupBy(*history).agg(F.count(F.lit(1)).alias("lines"))
    return periods.join(totals, history).select(
        *history, F.col("received").alias("valid_from"), F.col("following.received").alias("valid_to"), "app_ver_name",
        (F.coalesce("following.first", F.col("lines") + 1) - F.col("first")).alias("log_lines"))


def _blank_sql(expr: str) -> str:
    # Blank: null, or only whitespace other than the no-break spaces.
    return (f"({expr} IS NULL OR regexp_full_match({expr}, "
            "'[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}"
            "\\x{2028}\\x{2029}\\x{205F}\\x{3000}]*'))")


def _field_sql(name: str) -> str:
    return (f"CASE WHEN json_type(line, '$.header.{name}') IN ('NULL') THEN NULL "
            f"ELSE json_extract_string(line, '$.header.{name}') END AS {name}")


def _clean_sql(carry: str = "") -> str:
    """Cleaning as DuckDB SQL; ``carry`` lists extra app_log columns kept after ``log_id``."""
    extra = "".join(f", {c}" for c in carry.split(",") if c.strip()) if carry else ""
    fields = ", ".join(_field_sql(n) for n in REQUIRED_FIELDS + OPTIONAL_FIELDS)
    blanks = " OR ".join(_blank_sql(n) for n in REQUIRED_FIELDS)
    return f"""WITH
logs AS (SELECT DISTINCT ON (log_id) log_id{extra}, line FROM app_log),
ok AS (SELECT log_id{extra}, line FROM logs
       WHERE json_valid(line) AND json_type(line, '$.header') = 'OBJECT'),
f AS (SELECT log_id{extra}, {fields} FROM ok),
kept AS (SELECT * FROM f WHERE NOT ({blanks}))
SELECT log_id{extra}, {", ".join(REQUIRED_FIELDS + OPTIONAL_FIELDS)},
       CASE WHEN regexp_replace(os_name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = 'android'
                 AND NOT {_blank_sql("android_id")} THEN android_id ELSE device_id END AS user_id,
       CASE WHEN os_name = 'android' THEN 'android' ELSE 'ios' END AS platform
FROM kept"""


# Reference SQL (DuckDB).  Lines that are not valid JSON or lack a header
# object are dropped before fields are read.
APP_LOG_CLEAN_SQL = _clean_sql()

APP_DAILY_ACTIVE_USERS_SQL = f"""WITH c AS ({_clean_sql("received")})
SELECT strftime(received AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, platform,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS records
FROM c GROUP BY 1, 2"""

APP_USER_RETENTION_SQL = f"""WITH c AS ({_clean_sql("received")}),
d AS (SELECT DISTINCT user_id, CAST(received AT TIME ZONE 'UTC' AS DATE) AS day FROM c),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
n AS (SELECT first_day, count(*) AS new_users FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INT) AS days_after, count(*) AS active_users, new_users,
       count(*) / new_users AS share
FROM d JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY first_day, days_after, new_users"""

APP_VERSION_HISTORY_SQL = f"""WITH c AS ({_clean_sql("received")}),
o AS (SELECT user_id, app_id, received, arg_max(app_ver_name, log_id) AS app_ver_name FROM c GROUP BY ALL),
f AS (SELECT *, app_ver_name IS DISTINCT FROM lag(app_ver_name) OVER w AS fresh FROM o
      WINDOW w AS (PARTITION BY user_id, app_id ORDER BY received)),
p AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY user_id, app_id ORDER BY received) AS period FROM f),
g AS (SELECT user_id, app_id, min(received) AS valid_from, any_value(app_ver_name) AS app_ver_name, count(*) AS log_lines
      FROM p GROUP BY user_id, app_id, period)
SELECT user_id, app_id, valid_from, lead(valid_from) OVER (PARTITION BY user_id, app_id ORDER BY valid_from) AS valid_to,
       app_ver_name, log_lines FROM g"""
