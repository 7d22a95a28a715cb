"""Friend graphs: adjacency lines to edges, pairs sharing a friend, common friends.

Pairs grow with the square of a friend's in-degree, so a popular friend can
produce most of the output.  ``friend_pairs`` tiles the self-join of each
popular friend into square blocks of bounded size, so its pairs are produced
by many tasks however popular it is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import broadcast_if_small

# Friends listed by more than this many people are tiled over several tasks.
HOT_DEGREE = 2_000
# People per tile of a popular friend: one task pairs at most two tiles.
ROWS_PER_TILE = 1_000
# Pairs that one task makes or gathers: some 100 MB of rows while they are sorted.
PAIRS_PER_TASK = 500_000


def friend_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct directed edges ``person, friend`` from ``person:f1,f2,...`` lines.

    The person is the text before the first colon; lines without one are
    skipped.  Friend tokens are kept exactly; empty tokens are ignored.
    """
    pos = F.instr(F.col(line), ":")
    parsed = lines.where(pos > 0).select(
        F.substring(F.col(line), F.lit(1), pos - 1).alias("person"),
        F.split(F.substring(F.col(line), pos + 1, F.length(F.col(line))), ",", -1).alias("_friends"),
    )
    edges = parsed.select("person", F.explode("_friends").alias("friend")).where(F.length("friend") > 0)
    return edges.distinct()


def pair_tasks(edges: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> int:
    """How many tasks ``friend_pairs`` of these edges should be spread over.

    Spark sizes tasks by the bytes they read.  That says little here: a few
    megabytes of edges make millions of pairs, and pairs take far more room in
    memory than in a compressed shuffle.  A friend listed by ``n`` people gives
    ``n * (n - 1) / 2`` pairs, so the number of pairs is known beforehand.
    """
    listed_by = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("n"))
    pairs = listed_by.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0]
    return max(1, math.ceil((pairs or 0) / pairs_per_task))


def friend_pairs(edges: DataFrame, hot_degree: int = HOT_DEGREE,
                 rows_per_tile: int = ROWS_PER_TILE, tasks: int | None = None) -> DataFrame:
    """For each friend, every pair ``person_a < person_b`` who both list that friend.

    An equi self-join on the friend.  The people of a friend listed more than
    ``hot_degree`` times are hashed into ``t`` tiles of about
    ``rows_per_tile`` people, and the join runs per block ``(i, j)`` with
    ``i <= j``: a person of tile ``k`` joins as the left side of blocks
    ``(k, k..t-1)`` and as the right side of blocks ``(0..k, k)``.  Every pair
    then meets in exactly one block, each task pairs at most two tiles, and
    each person is copied ``t + 1`` times.  Other friends form one tile, which
    is the plain self-join.  The tile counts are broadcast when measured
    small, else joined by a shuffle.  The measuring runs as its own job and
    the join reads ``edges`` again, so pass a stored edge table.  ``tasks``
    sets how many tasks the join runs in.
    """
    degree = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("_deg"))
    hot = degree.where(F.col("_deg") > hot_degree).select(
        "friend", F.ceil(F.col("_deg") / rows_per_tile).cast("int").alias("_tiles"))
    tagged = edges.join(broadcast_if_small(hot), "friend", "left").select(
        "friend", "person", F.coalesce(F.col("_tiles"), F.lit(1)).alias("_tiles"))
    tile = F.pmod(F.xxhash64("person"), F.col("_tiles")).cast("int")
    tiled = tagged.select("friend", "person", "_tiles", tile.alias("_tile"))
    left = tiled.select(
        "friend", F.col("person").alias("_pl"), F.col("_tile").alias("_i"),
        F.explode(F.sequence(F.col("_tile"), F.col("_tiles") - 1)).alias("_j"))
    right = tiled.select(
        "friend", F.col("person").alias("_pr"), F.col("_tile").alias("_j"),
        F.explode(F.sequence(F.lit(0), F.col("_tile"))).alias("_i"))
    if tasks:
        left, right = (side.repartition(tasks, "friend", "_i", "_j") for side in (left, right))
    joined = left.join(right, ["friend", "_i", "_j"]).where(
        (F.col("_i") < F.col("_j")) | (F.col("_pl") < F.col("_pr")))
    return joined.select(F.least("_pl", "_pr").alias("person_a"), F.greatest("_pl", "_pr").alias("person_b"),
                         "friend")


def common_friends(pairs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per pair, the shared friends sorted by code point and joined by one space.

    ``pairs`` holds each (pair, friend) once, so a plain list needs no
    de-duplication.  A map-side partial list would not shrink anything (the
    whole list is the output row), so the rows are hash-partitioned by pair
    first and each list is built once, after the shuffle.  A task sorts all its
    rows for that; ``tasks`` sets over how many tasks they are spread.
    """
    pair = ["person_a", "person_b"]
    spread = pairs.repartition(tasks, *pair) if tasks else pairs.repartition(*pair)
    return spread.groupBy(*pair).agg(
        F.array_join(F.array_sort(F.collect_list("friend")), " ").alias("friends"))


def friend_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """Per person, up to ``k`` people they do not list, ranked by how many of their friends list them.

    Goes from each person to their friends and on to the people those list, so
    the work for a friend is the number of people who list them times the length
    of their own list; it does not pair up the people who list them.  Counts
    combine on the map side right after the join, which is where a popular
    friend is split if skewed.  People already listed are removed with an anti
    join, and a per-person limit that Spark applies before the shuffle keeps the
    best ``k`` (most friends first, then by name).  ``edges`` are distinct and read
    three times, so pass a stored table.  Returns ``person, suggested, shared, rank``.
    """
    onward = edges.select(F.col("person").alias("friend"), F.col("friend").alias("suggested"))
    shared = (edges.join(onward, "friend").where(F.col("person") != F.col("suggested"))
              .groupBy("person", "suggested").agg(F.count(F.lit(1)).alias("shared")))
    listed = edges.select("person", F.col("friend").alias("suggested"))
    fresh = shared.join(listed, ["person", "suggested"], "left_anti")
    w = Window.partitionBy("person").orderBy(F.col("shared").desc(), F.col("suggested").asc())
    ranked = fresh.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("person", "suggested", F.col("shared").cast("bigint"), F.col("rank").cast("int"))
