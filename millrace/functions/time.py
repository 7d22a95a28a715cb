"""Column expressions for instants: UTC formatting and epoch conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_format(ts: Column, fmt: str) -> Column:
    """Format an instant as its UTC wall-clock time, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def utc_hour(ts: Column) -> Column:
    """``yyyy-MM-dd-HH`` of an instant in UTC."""
    return utc_format(ts, "yyyy-MM-dd-HH")


def from_epoch_millis_text(text: Column) -> Column:
    """An instant from epoch milliseconds written as 1 to 15 digits; anything else is null."""
    return F.when(text.rlike(r"^[0-9]{1,15}\z"), F.timestamp_millis(text.cast("bigint")))
