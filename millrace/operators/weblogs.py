"""Web access logs: readable lines, and the visits that requests form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import utc_hour
from millrace.operators.joins import broadcast_if_small
from millrace.operators.windows import with_following
from millrace.runtime import materialize

# Address, two words, [time], "request", status, bytes, "referrer", "agent".
ACCESS_LINE = (r'^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
               r'"[^"]*" ([0-9]{3}) ([0-9]{1,18}|-) "[^"]*" "([^"]*)"')
# The second of exactly three words of the request, without its query.
REQUESTED_PAGE = r'^[^ ]+ [^ ]+ [^ ]+ \[[^\]]*\] "[^" ]+ (?=[^" ])([^"? ]*)(?:\?[^" ]*)? [^" ]+"'
ACCESS_TIME = "dd/MMM/yyyy:HH:mm:ss Z"


def parse_access_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``address, agent, at, status, bytes``; ``at`` is null on an unreadable line.

    To extract each part with ``ACCESS_LINE`` would match the whole line once per part.  Here one match
    tells whether the line is readable; its spaces and quotes then tell where each part stands.
    """
    text = F.col(line)
    readable = text.rlike(ACCESS_LINE + r"\z")
    time = F.substring(text, F.length(F.substring_index(text, " ", 3)) + 3, F.lit(26))
    sizes = F.substring_index(text, '"', -5)  # from the space before the status on
    agent = F.substring_index(F.substring_index(text, '"', -2), '"', 1)

    def or_empty(part):
        return F.when(readable, part).when(text.isNotNull(), "")

    return lines.select(
        "*", or_empty(F.substring_index(text, " ", 1)).alias("address"), or_empty(agent).alias("agent"),
        F.when(readable, F.try_to_timestamp(time, F.lit(ACCESS_TIME))).alias("at"),
        F.when(readable, F.substring(sizes, 2, 3).try_cast("int")).alias("status"),
        F.coalesce(F.when(readable, F.substring_index(F.substring(sizes, 6, 19), " ", 1).try_cast("bigint")),
                   F.lit(0)).alias("bytes"))


def status_by_hour(requests: DataFrame) -> DataFrame:
    """``requests`` and ``bytes`` for each hour of request (UTC) and status."""
    return requests.groupBy(utc_hour(F.col("at")).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))


def visit_parts(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Totals of each client (``address, agent``) for each slot as long as the gap.

    Requests within one slot always belong to the same visit, so a client comes down to a
    few rows a day, however busy it is.  Late requests only change their own slot.
    """
    slot = F.floor(F.unix_seconds("at") / (gap_minutes * 60)).alias("slot")
    return requests.groupBy("address", "agent", slot).agg(
        F.min("at").alias("started"), F.max("at").alias("ended"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 400).alias("errors"), F.sum("bytes").alias("bytes"))


def numbered_visits(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``visit_parts`` with the ``visit`` each belongs to: runs of them without a pause longer than the gap."""
    in_order = Window.partitionBy("address", "agent").orderBy("slot")
    pause = F.unix_seconds("started") - F.unix_seconds(F.lag("ended").over(in_order))
    return parts.withColumn("pause", pause).withColumn(
        "visit", F.sum(F.when(F.col("pause") > gap_minutes * 60, 1).otherwise(0)).over(in_order)).drop("pause")


def join_visits(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits from ``visit_parts``."""
    return numbered_visits(parts, gap_minutes).groupBy("address", "agent", "visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes")).drop("visit")


def click_moves(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``from_page, to_page, moves, share``: steps from page to page within visits.

    ``requests`` are parsed lines with ``file_path`` and ``line_no``, which order those of the same second.
    Null stands for the outside: before a visit's first page and after its last.  ``share`` is the part
    of all moves from a page.  Requests without a readable page count for visits only.
    """
    client = ["address", "agent"]
    slot = F.floor(F.unix_seconds("at") / (gap_minutes * 60))
    visits = materialize(numbered_visits(visit_parts(requests, gap_minutes), gap_minutes).select(
        *client, "slot", "visit"), "visit_slots")
    pages = requests.withColumn("page", F.regexp_extract("line", REQUESTED_PAGE, 1)).where(
        F.col("line").rlike(REQUESTED_PAGE)).withColumn("slot", slot)
    steps = with_following(
        pages.join(broadcast_if_small(visits), [*client, "slot"]).select(*client, "visit", "at", "file_path", "line_no", "page"),
        ["page"], ["at", "file_path", "line_no"], [*client, "visit"])
    moves = steps.select(F.explode(F.concat(
        F.array(F.struct(F.col("page").alias("from_page"), F.col("following.page").alias("to_page"))),
        F.when(F.col("number") == 1, F.array(F.struct(
            F.lit(None).cast("string").alias("from_page"), F.col("page").alias("to_page")))).otherwise(F.array())
    )).alias("move")).groupBy("move.from_page", "move.to_page").agg(F.count(F.lit(1)).alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))
