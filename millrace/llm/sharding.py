"""Sharding by balanced label propagation.

Documents with equal text are linked.  All documents start in a shard given
by a hash; then, round after round, joins tell each linked document which
shard most of its neighbours are in, and it moves there while that shard has
room.  Then every neighbourhood that is still scattered, or for which its shard has
no room, is placed whole where it fits.  Unlinked documents cut no link wherever
they lie, so at the end they fill the shards to exactly equal counts.

A set of copies too large for one shard is first split into as few equal
neighbourhoods as fit, each of which moves and stays together, so one text that
makes up a third of the corpus lies in little more than a third of the shards.  Only Spark expressions are used, and
only per-shard totals and the largest neighbourhoods (some fifty for each shard)
reach the driver.

Null texts count as empty ones.  Repeated rows and repeated ids are separate
documents, each with its own slot.  Empty tables give an empty result.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import documents
from millrace.operators.windows import global_row_number, running_total
from millrace.runtime import materialize

ROW_OVERHEAD = 16  # bytes a stored document takes besides its text
LARGE_SHARE = 50  # neighbourhoods of more than this part of a shard are placed one by one


def _starts(sizes: list[int]) -> list[int]:
    return [0, *accumulate(sizes)][:-1]


def _pick(values: list[int], index: Column) -> Column:
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)


def _per_shard(df: DataFrame, shard: str, shards: int) -> list[int]:
    counts = {r[0]: r[1] for r in df.groupBy(shard).count().collect()}
    return [counts.get(s, 0) for s in range(shards)]


def _neighbourhoods(nodes: DataFrame, total: int, shards: int) -> DataFrame:
    """The linked documents: ``node, place, copies, shard``; ``place`` names the neighbourhood."""
    part = max(2, total // shards)
    groups = (nodes.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"))
              .where("copies > 1")
              .select("text_key", "copies", F.ceil(F.col("copies") / part).cast("int").alias("parts")))
    groups = materialize(groups, "shard_groups")  # apart from the join, so that it can split hot texts
    part_of = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return nodes.join(groups, "text_key").select(
        "node", F.xxhash64("text_key", part_of).alias("place"), "copies", "shard")


def propagate(linked: DataFrame, targets: list[int], rounds: int) -> DataFrame:
    """Move documents to the shard of most neighbours, within each shard's quota."""
    shards = len(targets)
    for turn in range(rounds):
        tallies = materialize(linked.groupBy("place", "shard").agg(F.count(F.lit(1)).alias("n")), "shard_tallies")
        load = _per_shard(linked, "shard", shards)
        # A full shard is wished for last, or neighbours would wait for room in it for ever.
        # Equal counts are settled by a hash, so that they spread over the shards.
        has_room = _pick([int(n < t) for n, t in zip(load, targets)], F.col("shard"))
        best = F.max_by(F.struct("shard", "n"), F.struct(has_room.alias("room"), "n", F.xxhash64("place", "shard")))
        wish = materialize(tallies.groupBy("place").agg(
            best.alias("best"), F.sum("n").alias("n")).select(
            "place", "best.shard", (F.col("n") - F.col("best.n")).alias("movers")
        ).withColumnRenamed("shard", "wish"), "shard_wishes")
        leaving = tallies.join(wish, "place").where("shard <> wish")
        asked = {r.wish: r.n for r in leaving.groupBy("wish").agg(F.sum("n").alias("n")).collect()}
        if not asked:
            break
        left = {r.shard: r.n for r in leaving.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [max(0, targets[s] - load[s] + left.get(s, 0)) for s in range(shards)]
        # One in a million of the place hashes each; all of a neighbourhood moves or none.
        quota = [min(1_000_000, room[s] * 1_000_000 // max(1, asked.get(s, 0)))
                 for s in range(shards)]
        admitted = F.pmod(F.xxhash64("place", F.lit(turn)), F.lit(1_000_000)) < _pick(quota, F.col("wish"))
        moves = wish.where((F.col("movers") > 0) & admitted).select("place", "wish")
        linked = materialize(linked.join(moves, "place", "left").select(
            "node", "place", "copies", F.coalesce("wish", "shard").alias("shard")), "shard_labels")
    return linked


def _fit(wanted: list[tuple[int, int, int]], room: list[int]) -> tuple[dict[int, int], list[tuple[int, int, int]]]:
    """Place each ``place, shard, n`` whole, the largest first, and take its documents off ``room``.

    Its own shard is preferred, then the one with most room.  What fits nowhere is returned.
    """
    placed, left = {}, []
    for place, shard, n in sorted(wanted, key=lambda w: (-w[2], w[0])):
        if room[shard] < n:
            shard = room.index(max(room))
        if room[shard] < n:
            left.append((place, shard, n))
        else:
            placed[place] = shard
            room[shard] -= n
    return placed, left


def settle(linked: DataFrame, targets: list[int]) -> DataFrame:
    """Give every neighbourhood one shard, so that no shard exceeds its target if they fit whole.

    Large ones are placed one by one.  The small ones stay where most of their
    documents are while there is room; the others are laid out along the free
    places of all shards, and the few that would lie across a border are placed last.
    """
    shards, room = len(targets), list(targets)
    tallies = linked.groupBy("place", "shard").agg(F.count(F.lit(1)).alias("n"))
    homes = materialize(tallies.groupBy("place").agg(
        F.max_by("shard", F.struct("n", F.xxhash64("place", "shard"))).alias("shard"), F.sum("n").alias("n")), "shard_homes")
    is_large = F.col("n") > max(2, sum(targets) // shards // LARGE_SHARE)
    placed, left = _fit([tuple(r) for r in homes.where(is_large).collect()], room)

    def take(settled: DataFrame) -> None:
        for r in settled.groupBy("shard").agg(F.sum("n").alias("n")).collect():
            room[r.shard] -= r.n

    queued = materialize(running_total(homes.where(~is_large), "n", ["place"], keys=["shard"], name="end"), "shard_queues")
    fits = F.col("end") <= _pick(room, F.col("shard"))
    staying, moving = queued.where(fits), queued.where(~fits).drop("end")
    take(staying)
    borders = F.array(*[F.lit(b).cast("long") for b in accumulate(room)])
    laid = materialize(running_total(moving, "n", [F.col("n").desc(), "place"], name="end").select(
        "place", "n", F.size(F.filter(borders, lambda b: b <= F.col("end") - F.col("n"))).alias("shard"),
        F.size(F.filter(borders, lambda b: b < F.col("end"))).alias("last")), "shard_moves")
    whole = laid.where("shard = last")
    take(whole)
    across = [tuple(r) for r in laid.where("shard <> last").select("place", "shard", "n").collect()]  # one a border at most
    others, left = _fit(across + left, room)
    placed |= others
    for place, _, n in left:  # no shard has room for all of it, so some of it is cut off later
        placed[place] = shard = room.index(max(room))
        room[shard] -= n
    listed = F.from_json(F.lit(json.dumps([{"place": p, "shard": s} for p, s in placed.items()])),
                         "array<struct<place: bigint, shard: int>>")
    settled = (staying.select("place", "shard").union(whole.select("place", "shard"))
               .union(linked.sparkSession.range(1).select(F.inline(listed))))
    settled = materialize(settled.withColumnRenamed("shard", "final"), "shard_settled")
    return materialize(linked.join(settled, "place").select(
        "node", "place", "copies", F.col("final").alias("shard")), "shard_labels")


def balanced_shards(docs: DataFrame, shards: int, rounds: int = 8) -> DataFrame:
    """Every document with ``shard`` and ``slot``; shard counts differ by one at most.

    Returns ``doc_id, size, text_crc32, shard, slot``.  Slots run from 0 in
    each shard without gaps, equal texts of a shard next to each other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    binary = text.cast("binary")
    nodes = materialize(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(binary).alias("text_crc32"), F.unhex(F.md5(binary)).alias("text_key"),
        F.monotonically_increasing_id().alias("node"),
    ).withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")), "shard_nodes")
    total = nodes.count()
    targets = [total // shards + (s < total % shards) for s in range(shards)]
    linked = materialize(_neighbourhoods(nodes, total, shards), "shard_links")
    linked = settle(propagate(linked, targets, rounds), targets)

    # Linked documents first, by shard and neighbourhood; the others fill up what is left.
    # What exceeds a shard is taken from the end, so from the most copied text, which cuts fewest groups.
    labelled = nodes.drop("shard", "text_key").join(linked, "node", "left")
    ordered = global_row_number(labelled, [F.col("shard").asc_nulls_last(), "copies", "place", "node"], "at")
    held = _per_shard(linked, "shard", shards)
    kept = [min(h, t) for h, t in zip(held, targets)]
    over = [h - k for h, k in zip(held, kept)]
    free = [t - k for t, k in zip(targets, kept)]
    place = F.col("at") - 1 - F.coalesce(_pick(_starts(held), F.col("shard")), F.lit(sum(held)))
    stays = F.col("shard").isNotNull() & (place < _pick(kept, F.col("shard")))
    filler = F.when(F.col("shard").isNull(), place + sum(over)).otherwise(
        _pick(_starts(over), F.col("shard")) + place - _pick(kept, F.col("shard")))
    ends = F.array(*[F.lit(e).cast("long") for e in accumulate(free)])
    new_shard = F.size(F.filter(ends, lambda e: e <= F.col("filler")))
    return (ordered.withColumn("filler", F.when(~stays, filler)).withColumn("place", place)
            .withColumn("new", F.when(F.col("filler").isNotNull(), new_shard))
            .select("doc_id", "size", "text_crc32", F.coalesce("new", "shard").cast("int").alias("shard"),
                    F.when(F.col("new").isNull(), F.col("place")).otherwise(
                        _pick(kept, F.col("new")) + F.col("filler") - _pick(_starts(free), F.col("new"))
                    ).cast("long").alias("slot")))


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 40 shards of equal row counts, copies together."""
    placed = balanced_shards(documents(spark, tables_dir), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
