"""Column expressions for byte values: integer encodings and byte comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The comparison operators a cell filter accepts.
COMPARE_OPS = ("=", "!=", "<", "<=", ">", ">=", "contains")


def int4_bytes(value: Column | str) -> Column:
    """A 32-bit signed integer as 4 big-endian bytes (two's complement); others are an error."""
    value = F.col(value) if isinstance(value, str) else value
    fits = value.isNull() | value.between(-(1 << 31), (1 << 31) - 1)
    return F.when(fits, F.unhex(F.lpad(F.hex(value.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))).otherwise(
        F.raise_error(F.concat(value.cast("string"), F.lit(" does not fit in 4 bytes"))))


def int4_literal(n: int) -> bytes:
    """The 4 big-endian bytes of a 32-bit signed integer, as a Python value."""
    return int(n).to_bytes(4, "big", signed=True)


def as_bytes(value: bytes | str) -> bytes:
    return value.encode("utf-8") if isinstance(value, str) else bytes(value)


def compare(column: Column, op: str, operand: bytes | str) -> Column:
    """``column op operand`` on unsigned bytes, lexicographic, shorter prefix smaller.

    String columns compare by their UTF-8 bytes, binary columns by their
    bytes; both are how Spark orders these types.  ``contains`` tests for
    the operand as a substring.
    """
    if op not in COMPARE_OPS:
        raise ValueError(f"unknown comparison {op!r}; expected one of {COMPARE_OPS}")
    if isinstance(operand, str):
        lit = F.lit(operand)
    else:
        lit = F.lit(bytearray(operand))
    if op == "contains":
        return F.contains(column, lit)
    return {
        "=": column == lit,
        "!=": column != lit,
        "<": column < lit,
        "<=": column <= lit,
        ">": column > lit,
        ">=": column >= lit,
    }[op]
