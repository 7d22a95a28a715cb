"""Mobile traffic accounting: parse collector lines, total per phone, route by province.

A traffic line is tab separated and of varying width.  Only three fields are
read: the phone (second field) and the up and down byte counts, which sit
third and second from the end once trailing empty fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import ascii_digits
from millrace.operators.common import drop_copies

__all__ = ["assign_province", "classify_flow_lines", "drop_copies", "flow_fields", "flow_totals",
           "parse_flow_records", "reject_flow_records"]

# Phone prefix to province number; any other prefix gets DEFAULT_PROVINCE.
PROVINCE_BY_PREFIX = {"136": 0, "137": 1, "138": 2, "139": 3}
DEFAULT_PROVINCE = 4


def _field_count_at_least(text: Column, n: int, sep: str) -> Column:
    """True when ``text`` has at least ``n`` fields, i.e. ``n - 1`` separators."""
    return F.length(F.substring_index(text, sep, n - 1)) < F.length(text)


def flow_fields(line: Column) -> tuple[Column, Column, Column, Column]:
    """``(valid, phone, up, down)`` of one traffic line, as column expressions.

    Trailing tabs are trimmed first (trailing empty fields do not count);
    fields are then cut with ``substring_index``, so the parse allocates no
    arrays and runs no regular expression on the whole line.
    """
    trimmed = F.rtrim(line, F.lit("\t"))
    phone = F.substring_index(F.substring_index(line, "\t", 2), "\t", -1)
    up = F.substring_index(F.substring_index(trimmed, "\t", -3), "\t", 1)
    down = F.substring_index(F.substring_index(trimmed, "\t", -2), "\t", 1)
    valid = (
        _field_count_at_least(trimmed, 5, "\t")
        & (F.length(phone) > 0)
        & ascii_digits(up)
        & ascii_digits(down)
    ).eqNullSafe(True)
    return valid, phone, up, down


def classify_flow_lines(records: DataFrame, line: str = "line") -> DataFrame:
    """Add ``valid``, ``phone``, ``up_flow`` and ``down_flow`` to raw traffic records."""
    valid, phone, up, down = flow_fields(F.col(line))
    return records.select(
        "*", valid.alias("valid"), phone.alias("phone"),
        F.when(valid, up.cast("bigint")).alias("up_flow"),
        F.when(valid, down.cast("bigint")).alias("down_flow"))


def parse_flow_records(records: DataFrame, line: str = "line",
                       keep: tuple[str, ...] = ("rec_id", "file_name")) -> DataFrame:
    """Valid lines as ``phone, up_flow, down_flow``; invalid lines are left out.

    Purely narrow: runs in the scan stage, so the parse never shuffles.
    """
    valid, phone, up, down = flow_fields(F.col(line))
    return records.where(valid).select(
        *keep, phone.alias("phone"), up.cast("bigint").alias("up_flow"),
        down.cast("bigint").alias("down_flow"))


def reject_flow_records(records: DataFrame, line: str = "line") -> DataFrame:
    """The records ``parse_flow_records`` leaves out, unchanged."""
    valid, _, _, _ = flow_fields(F.col(line))
    return records.where(~valid)


def assign_province(df: DataFrame, phone: str = "phone",
                    mapping: dict[str, int] | None = None,
                    default: int = DEFAULT_PROVINCE) -> DataFrame:
    """Province from the first three characters of the phone."""
    mapping = PROVINCE_BY_PREFIX if mapping is None else mapping
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    prefix = F.substring(F.col(phone), 1, 3)
    province = F.when(F.length(F.col(phone)) >= 3, F.try_element_at(lookup, prefix))
    return df.withColumn("province", F.coalesce(province, F.lit(default)).cast("int"))


def flow_totals(parsed: DataFrame) -> DataFrame:
    """Up, down and total bytes per phone.

    A plain grouped sum: Spark combines on the map side first, so a phone
    holding a large share of the records still reaches the reducer as one
    partial row per map task.
    """
    return (
        parsed.groupBy("phone")
        .agg(F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))
        .withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    )
