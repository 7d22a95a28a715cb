"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

Two fingerprints that differ in at most three of 64 bits agree in at least two
of five blocks of bits.  Fingerprints are grouped by each pair of blocks, and
in a group their Hamming distances to a fixed set of reference fingerprints
(pivots) are tabulated once.  By the triangle inequality a pair whose distances
to any pivot differ by more than three cannot be linked; pairs that survive
this test are verified bit by bit.  No link is lost.

A group keeps a spanning set of its links, not all pairs, and a group larger
than ``GROUP_ROWS`` is cut into tiles whose pairs are compared in separate tasks.

A-Z count as lower case; words are separated by ASCII white space.  Null and
empty texts have the fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import documents, prepare_workers, unused
from millrace.llm.components import connected_components
from millrace.runtime import materialize

HASH_SEED = 42
BLOCK_BITS = (13, 13, 13, 13, 12)  # at three changed bits two blocks stay equal
GROUP_ROWS = 20_000
SHORT_RUN = 12
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)


def simhash(text: str | None, shingle_words: int) -> int:
    """Majority bits of the shingles' hashes, as a signed 64-bit number."""
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    shingles = zip(*(w[k:] for k in range(shingle_words))) if len(w) >= shingle_words else [w]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in shingles), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _near(fps: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray | int, bits: int) -> np.ndarray:
    """Which of the pairs (i, j) are linked: pivot distances first, then the bits."""
    close = (np.abs(table[i] - table[j]) <= bits).all(axis=1)
    close[close] = np.bitwise_count(fps[i[close]] ^ (fps[j] if np.isscalar(j) else fps[j[close]])) <= bits
    return close


def _spanning_links(fps: np.ndarray, table: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect all linked fingerprints of one group, one for each newly reached."""
    left, links = np.arange(len(fps)), []
    while len(left):
        frontier, left = [int(left[0])], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = _near(fps, table, left, at, bits)
            found, left = left[near].tolist(), left[~near]
            links += [(at, x) for x in found]
            frontier += found
    return links


def _group_links(runs: np.ndarray, fps: np.ndarray, bits: int) -> pd.DataFrame:
    """Links within runs of equal ``runs`` values."""
    table = np.bitwise_count(fps[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    sizes = np.diff(np.r_[starts, len(runs)])
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    a, b = [], []
    for step in range(1, SHORT_RUN):
        i = np.flatnonzero((runs[step:] == runs[:-step]) & short[step:])
        i = i[_near(fps, table, i, i + step, bits)]
        a.append(i)
        b.append(i + step)
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        links = np.array(_spanning_links(fps[start:start + size], table[start:start + size], bits),
                         dtype=np.int64).reshape(-1, 2) + start
        a.append(links[:, 0])
        b.append(links[:, 1])
    signed = fps.view(np.int64)
    return pd.DataFrame({"a": signed[np.concatenate(a)], "b": signed[np.concatenate(b)]})


def near_links(fingerprints: DataFrame, bits: int = 3) -> DataFrame:
    """``a, b``: links between distinct fingerprints (column ``fp``) that connect all near ones."""
    if bits >= len(BLOCK_BITS) - 1:
        raise ValueError("fingerprints that differ in more than 3 bits need not share two blocks")
    shifts = np.cumsum((0, *BLOCK_BITS)).tolist()
    blocks = [F.shiftrightunsigned("fp", s).bitwiseAND(F.lit((1 << n) - 1)) for s, n in zip(shifts, BLOCK_BITS)]
    keys = F.array(*[F.lit(k << 26).cast("long") + F.shiftleft(blocks[i], 13) + blocks[j]
                     for k, (i, j) in enumerate(combinations(range(len(BLOCK_BITS)), 2))])
    keyed = fingerprints.select("fp", F.explode(keys).alias("key"))
    crowded = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP_ROWS)
               .select("key", F.ceil(F.col("n") / GROUP_ROWS).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda t: F.least(own, t) * F.lit(1 << 15) + F.greatest(own, t))
    tiled = keyed.join(crowded, "key", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1))).select(
        "fp", "key", F.explode(pairs).alias("pair"))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            run = ((kept["key"] != kept["key"].shift()) | (kept["pair"] != kept["pair"].shift())).cumsum().to_numpy()
            whole = int(np.searchsorted(run, run[-1])) if len(run) else 0  # the last run may go on
            if whole:
                yield _group_links(run[:whole], kept["fp"].to_numpy()[:whole].view(np.uint64), bits)
                kept = kept.iloc[whole:]
        if kept is not None and len(kept):
            yield _group_links(np.zeros(len(kept)), kept["fp"].to_numpy().view(np.uint64), bits)

    grouped = tiled.repartition("key", "pair").sortWithinPartitions("key", "pair")
    return grouped.mapInPandas(match, "a bigint, b bigint").distinct()


def near_classes(fingerprints: DataFrame, bits: int = 3) -> DataFrame:
    """``fp, root`` for every distinct fingerprint; near ones share their ``root``."""
    distinct = materialize(fingerprints.select("fp").distinct(), "fingerprints")
    roots = connected_components(near_links(distinct, bits))
    return distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """``doc_id, fp, component_id``: the smallest id that each document can reach over links."""
    prepare_workers(docs.sparkSession)
    printed = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")), "simhash")
    classes = materialize(near_classes(printed, bits), "near_classes")
    first = printed.groupBy("fp").agg(F.min("doc_id").alias("first"))
    component = (first.join(classes, "fp").groupBy("root").agg(F.min("first").alias("component_id")))
    return printed.join(classes.join(component, "root").select("fp", "component_id"), "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of repeated ids any one row stays; a group whose ids are all null also
    keeps one row.  All columns of ``docs`` are kept.
    """
    prepare_workers(docs.sparkSession)
    fp, row = unused(docs, "fp"), unused(docs, "row")
    stored = materialize(docs.withColumn(fp, fingerprint(F.col("text"), shingle_words))
                         .withColumn(row, F.monotonically_increasing_id()), "simhash_docs")
    classes = near_classes(stored.select(F.col(fp).alias("fp")), bits)
    slim = stored.select(F.col(fp).alias("fp"), F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row")).alias("who"))
    keep = (slim.groupBy("fp").agg(F.min("who").alias("who")).join(classes, "fp")
            .groupBy("root").agg(F.min("who").alias("who")).select(F.col("who.row").alias(row)))
    return stored.join(keep, row, "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints of 3-word shingles lie within 3 bits."""
    groups = near_duplicates(documents(spark, tables_dir), shingle_words=3, bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
