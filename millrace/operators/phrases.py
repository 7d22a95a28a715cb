"""Phrase search: every place in many texts where one of many phrases occurs word for word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import broadcast_if_small
from millrace.runtime import materialize

BLOCK = 256  # words of a line that are looked at together


def words_of(text: Column, separators: str = "[ ]") -> Column:
    """The non-empty pieces of ``text`` between separators (a character class)."""
    return F.filter(F.split(text, separators, -1), lambda word: word != "")


def _pairs(words: Column, count: Column) -> Column:
    """Neighbouring words as ``position`` (from 0) and ``pair``, for the first ``count`` positions."""
    return F.transform(F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")),
                       lambda i: F.struct(i.alias("position"), F.concat_ws(" ", words[i], words[i + 1]).alias("pair")))


def find_phrases(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase, line_id, position, file_name`` for every occurrence of a phrase in a line.

    ``lines`` has ``line_id, file_name, line``; ``phrases`` has distinct ``words`` arrays of two words or more.
    Words are parted by spaces, compared exactly and numbered from 1.

    Each phrase is looked up by the one of its word pairs that is rarest in the texts, so
    common words cost nothing unless a phrase consists of them.  Only there the other words
    are compared, within a short block of the line, however long the line is.
    """
    wanted = materialize(phrases.select(F.array_join("words", " ").alias("phrase"), F.size("words").alias("length"),
                                        "words"), "phrases")
    longest = wanted.agg(F.max("length")).first()[0]
    if longest is None:
        return lines.select(F.lit("").alias("phrase"), "line_id", F.lit(0).alias("position"), "file_name").limit(0)
    step = max(BLOCK, longest)

    # Blocks overlap by the longest phrase, but each pair of words belongs to one block.
    cut = F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.lit(step)), lambda first: F.struct(
        first.alias("first"), F.slice("words", first + 1, F.lit(step + longest)).alias("words")))
    blocks = materialize(lines.select("line_id", "file_name", words_of(F.col("line")).alias("words")).where(
        F.size("words") > 1).select("line_id", "file_name", F.explode(cut).alias("block")).select(
        "line_id", "file_name", "block.first", "block.words"), "line_blocks")

    parts = wanted.select("phrase", "length", F.explode(_pairs(F.col("words"), F.col("length") - 1)).alias("at")).select(
        "phrase", "length", F.col("at.position").alias("offset"), "at.pair")
    own = F.least(F.size("words") - 1, F.lit(step))
    places = blocks.select("line_id", "first", F.explode(_pairs(F.col("words"), own)).alias("at")).select(
        "line_id", (F.col("first") + F.col("at.position")).alias("place"), "at.pair")
    places = materialize(places.join(broadcast_if_small(parts.select("pair").distinct()), "pair", "left_semi"),
                         "pair_places")
    counts = places.groupBy("pair").agg(F.count(F.lit(1)).alias("places"))
    rarest = parts.join(counts, "pair", "left").groupBy("phrase", "length").agg(
        F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "offset", "pair")).alias("rarest"))
    lookup = materialize(rarest.where("rarest.places > 0").select("phrase", "length", "rarest.offset", "rarest.pair"),
                         "phrase_lookup")

    start = F.col("place") - F.col("offset")
    candidates = places.join(broadcast_if_small(lookup), "pair").where(start >= 0).select(
        "phrase", "length", "line_id", start.alias("start"), (start - start % step).cast("int").alias("first"))
    here = F.slice("words", F.col("start") - F.col("first") + 1, F.col("length"))
    return candidates.join(blocks, ["line_id", "first"]).where(F.array_join(here, " ") == F.col("phrase")).select(
        "phrase", "line_id", (F.col("start") + 1).cast("int").alias("position"), "file_name")
