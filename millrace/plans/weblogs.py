"""Web-log job: readable access lines grouped into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.common import drop_copies
from millrace.operators.weblogs import ACCESS_LINE, click_moves, join_visits, parse_access_lines, visit_parts
from millrace.runtime import materialize, read_table, scratch_dir
from millrace.sinks.files import write_records

LANDED_NAME = r"(^|/)access\.log\.[^/]*\z"  # rolled access logs, by the last part of their path
def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the collected access logs; a path counts only as first collected."""
    landed = read_table(spark, tables_dir, "access_log").where(F.col("file_path").rlike(LANDED_NAME))
    first = landed.groupBy("file_path").agg(F.min("collected").alias("collected"))
    return drop_copies(landed.join(first, ["file_path", "collected"]), ["file_path", "line_no", "line"])


def web_log_visits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visits of each client over the landed access logs; unreadable lines go to a quarantine folder."""
    out_dir = out_dir or scratch_dir(spark, "web_log_visits")
    parsed = materialize(parse_access_lines(landed_lines(spark, tables_dir)), "access_lines")
    write_records(parsed.where("at IS NULL"), f"{out_dir}/quarantine", ["file_path", "line_no", "line"])
    return join_visits(visit_parts(parsed.where("at IS NOT NULL")))


def web_click_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where visitors enter the site, which page they go to next, and where they leave."""
    parsed = materialize(parse_access_lines(landed_lines(spark, tables_dir)).where("at IS NOT NULL"), "web_requests")
    return click_moves(parsed)


# Reference SQL (DuckDB): each request against the one before it, without slots.
READABLE_REQUESTS_SQL = fr"""WITH firsts AS (SELECT file_path, min(collected) AS collected FROM access_log GROUP BY file_path),
l AS (SELECT DISTINCT file_path, line_no, line FROM access_log JOIN firsts USING (file_path, collected)
      WHERE regexp_matches(file_path, '(^|/)access\.log\.[^/]*$')),
p AS (SELECT *, regexp_extract(line, '{ACCESS_LINE}$', ['address', 'ts', 'status', 'bytes', 'agent']) AS p FROM l),
r AS (SELECT * FROM (
  SELECT file_path, line_no, line, p.address AS address, p.agent AS agent, try_strptime(p.ts, '%d/%b/%Y:%H:%M:%S %z') AS ts,
         TRY_CAST(p.status AS INT) AS status, coalesce(TRY_CAST(p.bytes AS BIGINT), 0) AS bytes FROM p)
  WHERE ts IS NOT NULL)"""

WEB_LOG_VISITS_SQL = f"""{READABLE_REQUESTS_SQL},
g AS (SELECT *, ts - lag(ts) OVER w > INTERVAL 30 MINUTE AS fresh FROM r
      WINDOW w AS (PARTITION BY address, agent ORDER BY ts)),
v AS (SELECT *, sum(CASE WHEN fresh THEN 1 ELSE 0 END) OVER (PARTITION BY address, agent ORDER BY ts) AS visit FROM g)
SELECT address, agent, min(ts) AS started, max(ts) AS ended, count(*) AS requests,
       count(*) FILTER (status >= 400) AS errors, CAST(sum(bytes) AS BIGINT) AS bytes
FROM v GROUP BY address, agent, visit"""

WEB_STATUS_HOURLY_SQL = f"""{READABLE_REQUESTS_SQL}
SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS hour, status, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM r GROUP BY 1, 2"""

WEB_CLICK_PATHS_SQL = fr"""{READABLE_REQUESTS_SQL},
g AS (SELECT *, ts - lag(ts) OVER w > INTERVAL 30 MINUTE AS fresh FROM r
      WINDOW w AS (PARTITION BY address, agent ORDER BY ts)),
v AS (SELECT *, sum(CASE WHEN fresh THEN 1 ELSE 0 END) OVER (PARTITION BY address, agent ORDER BY ts) AS visit,
             string_split(regexp_extract(line, '\] "([^"]*)"', 1), ' ') AS words FROM g),
q AS (SELECT *, string_split(words[2], '?')[1] AS page FROM v
      WHERE len(words) = 3 AND words[1] <> '' AND words[2] <> '' AND words[3] <> ''),
n AS (SELECT page, lead(page) OVER w AS next, row_number() OVER w AS i FROM q
      WINDOW w AS (PARTITION BY address, agent, visit ORDER BY ts, file_path, line_no)),
m AS (SELECT page AS from_page, next AS to_page FROM n UNION ALL SELECT NULL, page FROM n WHERE i = 1)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM m GROUP BY from_page, to_page"""
