"""Circles of a directed graph: groups whose members can all reach one another.

Every vertex gets a random mark.  Two marks then spread over the graph: along the edges the
least one that reaches a vertex, and against them the least one that it reaches.
Members of a circle see the same two marks, so an edge between vertices that differ in
one of them joins two circles and is dropped.  Where both marks agree, their owner and
the vertex reach each other, and its circle is complete.  What remains starts again with new marks.

A mark is also the key of a vertex that has met other marks, so each step takes over what
that vertex knows.  The known stretch thus doubles, and long chains take few steps.

Joins are marked as merges: broadcasts would pass through the driver anew in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.runtime import materialize

FORTH, BACK = 0, 1


def _spread(links: DataFrame, turn: int) -> DataFrame:
    """``id, first, last``: the least marks that reach each vertex of ``a -> b`` links, and that it reaches."""
    both = materialize(
        links.select(F.lit(FORTH).alias("way"), F.col("a").alias("source"), F.col("b").alias("id")).unionByName(
            links.select(F.lit(BACK).alias("way"), F.col("b").alias("source"), F.col("a").alias("id"))), "circle_links")
    # The hash of a whole number is unique to it, so marks name vertices.
    mark = F.xxhash64("id", F.lit(turn))
    known = both.select("way", "id").unionByName(both.select("way", F.col("source").alias("id"))).distinct()
    known = materialize(known.select("way", "id", mark.alias("own"), mark.alias("mark")), "circle_marks")
    while True:
        met = both.join(known.select("way", F.col("id").alias("source"), "mark").hint("merge"), ["way", "source"]).groupBy(
            "way", "id").agg(F.min("mark").alias("met"))
        owner = known.select("way", F.col("own").alias("mark"), F.col("mark").alias("further"))
        after = materialize(known.join(met.hint("merge"), ["way", "id"], "left").join(owner.hint("merge"), ["way", "mark"]).select(
            "way", "id", "own", F.least("mark", "met", "further").alias("mark"),
            (F.least("met", "further") < F.col("mark")).alias("changed")), "circle_marks")
        known = after.drop("changed")
        if not after.where("changed").limit(1).count():
            return known.groupBy("id").agg(F.max(F.when(F.col("way") == FORTH, F.col("mark"))).alias("first"),
                                           F.max(F.when(F.col("way") == BACK, F.col("mark"))).alias("last"))


def _inner(links: DataFrame) -> DataFrame:
    """Without links at vertices that nothing leads to or from; these are circles of their own."""
    sources, ends = links.select(F.col("a").alias("b")).distinct(), links.select(F.col("b").alias("a")).distinct()
    return links.join(ends.hint("merge"), "a", "left_semi").join(sources.hint("merge"), "b", "left_semi")


def circles(edges: DataFrame) -> DataFrame:
    """``person, circle, size`` for everyone in the ``person, friend`` edges.

    Two people share a circle when each reaches the other along edges.  ``circle`` is its first
    name by code point.  People whom no way leads back to are circles of one.
    """
    names = edges.select("person").union(edges.select("friend")).distinct()
    people = materialize(names.withColumn("id", F.monotonically_increasing_id()), "circle_people")
    start, end = (people.select(F.col("person").alias(name), F.col("id").alias(key))
                  for name, key in (("person", "a"), ("friend", "b")))
    links = materialize(_inner(
        edges.where("person <> friend").join(start, "person").join(end, "friend").select("a", "b")), "circle_links")
    found, turn = [], 0
    while links.limit(1).count():
        turn += 1
        marks = materialize(_spread(links, turn), "circle_marks")
        found.append(marks.where("first = last").select("id", F.lit(turn).alias("turn"), F.col("first").alias("mark")))
        open_marks = marks.where("first <> last")
        a, b = (open_marks.select(F.col("id").alias(key), F.struct("first", "last").alias(f"at_{key}")).hint("merge")
                for key in "ab")
        links = materialize(_inner(links.join(a, "a").join(b, "b").where("at_a = at_b").select("a", "b")), "circle_links")
    members = people.withColumn("turn", F.lit(0)).withColumn("mark", F.col("id"))
    if found:
        grouped = found[0]
        for more in found[1:]:
            grouped = grouped.unionByName(more)
        members = materialize(people.join(grouped, "id", "left").select(
            "person", F.coalesce("turn", F.lit(0)).alias("turn"), F.coalesce("mark", "id").alias("mark")), "circle_members")
    sizes = members.groupBy("turn", "mark").agg(F.min("person").alias("circle"), F.count(F.lit(1)).alias("size"))
    # A circle of one is complete; only larger ones, far fewer, are joined back.
    shared = sizes.where("size > 1")
    return members.join(shared, ["turn", "mark"], "left").select(
        "person", F.coalesce("circle", "person").alias("circle"), F.coalesce("size", F.lit(1)).cast("bigint").alias("size"))
