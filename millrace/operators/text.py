"""Word frequencies and configurable map/aggregate over text lines."""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import split_fields

# A mapper turns one line into an array of (key STRING, value BIGINT) structs.
Mapper = Callable[[Column], Column]


def tokens(df: DataFrame, line: str = "line", sep: str = " ", word: str = "word") -> DataFrame:
    """One row per token of each line, split on a literal separator.

    Leading and inner empty tokens are kept as the empty word; trailing ones
    are dropped; an empty line yields one empty word.
    """
    return df.select(F.explode(split_fields(F.col(line), sep)).alias(word))


def word_count(df: DataFrame, line: str = "line", sep: str = " ") -> DataFrame:
    """``word, count`` over all lines; case and punctuation are kept.

    Counting combines on the map side, so frequent words cost one partial
    row per task before the shuffle.
    """
    return tokens(df, line, sep).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def upper_full(text: Column) -> Column:
    """Locale-independent full upper-casing (ß becomes SS, ﬁ becomes FI)."""
    return F.upper(text)


def word_count_ignore_case(df: DataFrame, line: str = "line", sep: str = " ") -> DataFrame:
    """Word count after upper-casing each line, so reported words are upper case."""
    return word_count(df.select(upper_full(F.col(line)).alias("_upper")), "_upper", sep)


def _pairs(keys: Column, value: Column) -> Column:
    return F.transform(keys, lambda k: F.struct(k.alias("key"), value.cast("bigint").alias("value")))


def words_mapper(line: Column) -> Column:
    """Emit (word, 1) for every space-separated token."""
    return _pairs(split_fields(line, " "), F.lit(1))


def words_ignore_case_mapper(line: Column) -> Column:
    """Emit (WORD, 1) for every space-separated token of the upper-cased line."""
    return _pairs(split_fields(upper_full(line), " "), F.lit(1))


def word_length_mapper(line: Column) -> Column:
    """Emit (word, character length) for every space-separated token."""
    return F.transform(split_fields(line, " "), lambda w: F.struct(
        w.alias("key"), F.length(w).cast("bigint").alias("value")))


# Mappers a configuration may name without a module path.
MAPPERS: dict[str, Mapper] = {
    "words": words_mapper,
    "words_ignore_case": words_ignore_case_mapper,
    "word_length": word_length_mapper,
}

# Aggregates a configuration may name, merging the values of one key.
AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "count": F.count,
    "max": F.max,
    "min": F.min,
}


def resolve_mapper(name: str) -> Mapper:
    """A mapper by registry name, or by ``package.module:function`` path."""
    if name in MAPPERS:
        return MAPPERS[name]
    if ":" not in name:
        raise KeyError(f"unknown mapper {name!r}; known: {sorted(MAPPERS)} or 'module:function'")
    module, func = name.split(":", 1)
    return getattr(importlib.import_module(module), func)


def map_aggregate(df: DataFrame, mapper: str | Mapper, aggregate: str = "sum",
                  line: str = "line") -> DataFrame:
    """Run a mapper over each line and merge the emitted pairs per key.

    The mapper is a Column function, so the whole job stays in generated
    JVM code; pairs are merged with a map-side combine before the shuffle.
    """
    fn = resolve_mapper(mapper) if isinstance(mapper, str) else mapper
    agg = AGGREGATES[aggregate]
    pairs = df.select(F.inline(fn(F.col(line))))
    return pairs.groupBy("key").agg(agg("value").cast("bigint").alias("value"))
