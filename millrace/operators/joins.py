"""Join helpers: broadcast only what a measured size proves small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows and value bytes a dimension may have and still be shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

# In-memory width of fixed-size values, in bytes.
_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4,
    T.DateType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def _value_bytes(field: T.StructField) -> Column:
    col = F.col(f"`{field.name}`")
    kind = type(field.dataType)
    if kind in _FIXED_WIDTH:
        return F.lit(_FIXED_WIDTH[kind])
    if kind in (T.StringType, T.BinaryType, T.VarcharType, T.CharType):
        return F.coalesce(F.octet_length(col), F.lit(0))
    # Nested values: their JSON text is a fair upper estimate of their size.
    return F.coalesce(F.octet_length(F.to_json(col)), F.lit(0))


def row_bytes(df: DataFrame) -> Column:
    """Approximate bytes of one row's values (variable-width values by their length)."""
    parts = [_value_bytes(f) for f in df.schema.fields]
    total = F.lit(8)  # per-row overhead
    for p in parts:
        total = total + p
    return total.cast("bigint")


def measure(df: DataFrame) -> tuple[int, int]:
    """``(rows, value bytes)`` of ``df``, from one fully parallel aggregate.

    Each task sends one partial row, so measuring a large input never
    funnels it through a single task.
    """
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(df)).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
             max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of values."""
    rows, size = measure(df)
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when measured small; else leave it to a shuffle join.

    A shuffle join still gets adaptive skew splitting at run time.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df
