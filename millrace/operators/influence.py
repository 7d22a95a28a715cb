"""Influence in a directed graph: PageRank by a converging series of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.runtime import materialize

STEPS = 4  # rounds between two stored results


def influence(edges: DataFrame, damping: float = 0.85, error: float = 0.005) -> DataFrame:
    """``person, listed_by, influence`` for everyone in the ``person, friend`` edges.

    ``influence`` is PageRank: who lists nobody spreads over all people alike, and all influences add
    up to 1.  ``edges`` must be distinct; self-edges are left out.

    The work is done on unscaled scores, ``score = 1 + damping * (sum of score / listed over all
    who list the person)``, which are in proportion to the wanted values.  They only grow from
    round to round.  Let the last half of the rounds have raised no score by more than the share ``rise``.
    The next as many rounds then add at most ``rise ** 2`` of a score, those after them ``rise ** 3``, and
    so on.  The job stops once all this is below ``error``: no result is off by more than this share.
    How many rounds that takes depends on how people are linked, not on how many they are.

    Where scores rise late, as at the end of a long chain, another limit can be reached first: all
    that the next rounds can add, over all people together, shrinks by ``damping`` a round.
    """
    links = edges.where("person <> friend")
    people = materialize(
        links.select("person", F.lit(1).alias("lists"), F.lit(0).alias("listing")).unionByName(
            links.select(F.col("friend").alias("person"), F.lit(0).alias("lists"), F.lit(1).alias("listing")))
        .groupBy("person").agg(F.sum("lists").alias("listed"), F.sum("listing").alias("listed_by"))
        .withColumn("id", F.monotonically_increasing_id()), "influence_people")
    # Every round moves all links, so they hold numbers instead of names.
    numbered = materialize(
        links.join(people.select("person", F.col("id").alias("source")), "person")
        .join(people.select(F.col("person").alias("friend"), F.col("id").alias("target")), "friend")
        .select("source", "target"), "influence_links")
    places = people.select("id", "listed")

    def step(scores: DataFrame) -> DataFrame:
        given = scores.where("listed > 0").select(
            F.col("id").alias("source"), (F.col("score") * damping / F.col("listed")).alias("given"))
        # Broadcasts would pass through the driver anew in every round.
        received = numbered.join(given.hint("merge"), "source").groupBy(
            F.col("target").alias("id")).agg(F.sum("given").alias("received"))
        return places.join(received.hint("merge"), "id", "left").select(
            "id", "listed", (F.coalesce("received", F.lit(0.0)) + 1).alias("score"))

    scores, rounds, stored = places.withColumn("score", F.lit(1.0)), 1, {}
    while True:
        while rounds % STEPS or rounds in stored:
            scores, rounds = step(scores), rounds + 1
        stored[rounds] = scores = materialize(scores, "influence")
        half = rounds // 2
        if half not in stored:
            continue
        earlier = stored[half].select("id", F.col("score").alias("earlier"))
        total, growth, rise = scores.join(earlier.hint("merge"), "id").agg(
            F.sum("score"), F.sum(F.col("score") - F.col("earlier")), F.max(F.col("score") / F.col("earlier") - 1)).first()
        fades = damping ** half
        if total is None or growth * fades / (1 - fades) <= error or rise < 1 and rise ** 2 / (1 - rise) <= error:
            return people.join(scores.select("id", "score"), "id").select(
                "person", F.col("listed_by").cast("bigint").alias("listed_by"), (F.col("score") / F.lit(total)).alias("influence"))
