"""Mixing sources to target weights: how many words to take from every document.

A source's target says how often its documents are wanted on average, say 1.3 times.
Whole copies are taken outright.  The remainder is a chance, 0.3, which is
rounded to a copy or none so that the words of the source still add up: two documents
at a time, one hands as many words as possible to the other, in a direction drawn by lot,
until one of them is in or out (pivotal sampling).  The lot is weighted so that each
document keeps its chance.  Groups of documents are settled side by side; what each group
leaves over, a single document, goes into the next round of groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import documents
from millrace.operators.joins import broadcast_if_small
from millrace.operators.windows import global_row_number
from millrace.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
GROUP_BITS = 7  # leftovers of up to 128 groups make a group of the next round
FIRST_GROUP = 64  # documents in a group of the first round, on average


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: int) -> DataFrame:
    """``source, source_size, documents, target`` for each source of ``doc_id, source, size`` rows.

    The sources share ``share`` times all words in proportion to their weights, which are dealt to them in
    turn, in the order of their names, null last.  No target exceeds ``most`` times its source; what is
    above is shared among the others by weight, again and again.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    numbered = global_row_number(totals, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, len(weights)) + 1).cast("int"))
    sources = materialize(numbered.withColumn("weight", weight), "sources")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, full = 0.0, -1
    while True:
        at_limit = F.col("source_size") * most <= F.col("weight") * per_weight
        now, taken, left = sources.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, F.col("source_size") * most).otherwise(0)),
            F.sum(F.when(~at_limit, F.col("weight")).otherwise(0))).first()
        if now == full or not left:
            break
        full, per_weight = now, (words * share - taken) / left
    target = F.least(F.col("source_size") * float(most), F.col("weight") * per_weight)
    return sources.select("source", "source_size", "documents", target.alias("target"))


def _settle(kept: Column, other: Column, turn: int) -> Column:
    """One of two documents is settled; the other keeps the words that remain."""
    forth = F.least(kept["words"], other["size"] - other["words"])
    back = F.least(other["words"], kept["size"] - kept["words"])
    lot = F.pmod(F.xxhash64(other["doc_id"], other["size"], F.lit(turn)), F.lit(1 << 53)) / float(1 << 53)

    def state(open_doc: Column, words: Column, settled: Column, settled_words: Column) -> Column:
        done = F.struct(settled["doc_id"].alias("doc_id"), settled["size"].alias("size"),
                        settled_words.cast("double").alias("words"))
        return F.struct(open_doc["doc_id"].alias("doc_id"), open_doc["size"].alias("size"),
                        words.alias("words"), F.array_append(kept["settled"], done).alias("settled"))

    nothing = F.lit(0)
    return F.when(lot * (forth + back) < back, F.when(
        forth == kept["words"], state(other, other["words"] + forth, kept, nothing)).otherwise(
        state(kept, kept["words"] - forth, other, other["size"]))).otherwise(F.when(
            back == other["words"], state(kept, kept["words"] + back, other, nothing)).otherwise(
            state(other, other["words"] - back, kept, kept["size"])))


def _round(open_docs: DataFrame, turn: int) -> DataFrame:
    """Settle all but one document in each group of a source, the largest first."""
    prefix = F.greatest(F.col("bits") - turn * GROUP_BITS, F.lit(0))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62))
    group = F.floor(place / F.pow(F.lit(2.0), 62 - prefix))
    members = F.reverse(F.array_sort(F.collect_list(F.struct("size", "doc_id", "words"))))
    grouped = open_docs.groupBy("source", "source_size", "target", "bits", group.alias("group")).agg(
        members.alias("members"))
    first, kind = F.col("members")[0], open_docs.schema["doc_id"].dataType.simpleString()
    start = F.struct(first["doc_id"].alias("doc_id"), first["size"].alias("size"), first["words"].alias("words"),
                     F.array().cast(f"array<struct<doc_id: {kind}, size: bigint, words: double>>").alias("settled"))
    return grouped.select(
        "source", "source_size", "target", "bits",
        F.aggregate(F.slice("members", F.lit(2), F.size("members")), start,
                    lambda kept, other: _settle(kept, other, turn)).alias("left"))


def mix_sources(sizes: DataFrame, weights: Sequence[int], share: float, most: int = 2) -> DataFrame:
    """How many words to take of each document in ``doc_id, source, size``, so that every source meets its target.

    Returns ``doc_id, size, source_size, target`` (both of its source, see ``source_targets``) and
    ``taken``: the size times 0, 1, ... ``most``.  One document a source may be taken in part, so the taken
    words of a source differ from its target by less than one.

    The choice hangs on ids and sizes only, so reruns agree on any cluster.  Repeated rows
    each count, a null size is 0, null sources are one source, and an empty table gives no rows.
    """
    sizes = materialize(sizes.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")),
                        "sizes")
    targets = materialize(source_targets(sizes, weights, share, most), "targets")
    largest = targets.agg(F.max("documents")).first()[0] or 1
    own = targets.select(F.col("source").alias("own"), "source_size", "target", F.greatest(
        F.ceil(F.log2(F.col("documents") / FIRST_GROUP)), F.lit(0)).cast("int").alias("bits"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    docs = sizes.join(broadcast_if_small(own), F.col("source").eqNullSafe(F.col("own"))).drop("own")
    open_docs = docs.withColumn("words", (copies - F.floor(copies)) * F.col("size"))

    settled = []
    for turn in range(math.ceil(max(0, math.ceil(math.log2(largest / FIRST_GROUP))) / GROUP_BITS) + 1):
        done = materialize(_round(open_docs, turn), "mixed")
        settled.append(done.select("source_size", "target", F.explode("left.settled").alias("doc")))
        open_docs = done.select("source", "source_size", "target", "bits", "left.doc_id", "left.size", "left.words")
    last = open_docs.select("source_size", "target", F.struct("doc_id", "size", "words").alias("doc"))
    return reduce(DataFrame.unionByName, settled, last).select(
        "doc.doc_id", "doc.size", "source_size", "target",
        (F.floor(copies) * F.col("doc.size") + F.round("doc.words")).cast("bigint").alias("taken"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all ``documents``: sources weigh 5, 2 and 1 in turn and share one and a half times all words."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    return mix_sources(documents(spark, tables_dir).select("doc_id", "source", words.alias("size")), (5, 2, 1), 1.5)
