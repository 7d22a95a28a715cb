"""Benchmark decontamination: find and remove benchmark passages in training documents.

Every run of ``window`` consecutive words of a benchmark item is hashed into a
set that is broadcast while it is provably small.  All word windows of all
documents are scanned against that set, and each hash hit is verified by
comparing the words themselves.  Only Spark expressions are used.

Words are maximal runs of digits, letters and non-ASCII characters, with A-Z
lower-cased.  Null and empty texts have no words and are never contaminated.
Items with fewer than ``window`` words are searched whole; items with none
are ignored.  Equal texts get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import documents, let, unused
from millrace.runtime import materialize, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"  # between words, once A-Z are lower-cased
WORD_WITH_GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
LEADING_GAP = r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
BROADCAST_WINDOWS = 2_000_000  # at 8 bytes each; a larger set is joined by shuffling


def words(text: Column) -> Column:
    """The normalised words of a text; an empty array for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, GAP + "+"), "")


def digest(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def window_hash(tokens: Column, start: Column | int, length: int) -> Column:
    return F.xxhash64(*[F.get(tokens, F.lit(start) + k if isinstance(start, int) else start + k)
                        for k in range(length)])


def benchmark_windows(benchmark: DataFrame, window: int = 10, item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """``words, hash, length, items``: each distinct window and the items that hold it."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"),
                             words(F.col(text)).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    starts = items.select("item", "w", length.alias("length"),
                          F.explode(F.sequence(F.lit(0), F.size("w") - length)).alias("start"))
    cut = starts.select("item", "length", F.slice("w", F.col("start") + 1, F.col("length")).alias("s"))
    return (cut.select("item", "length", window_hash(F.col("s"), 0, window).alias("hash"),
                       F.array_join("s", " ").alias("words"))
            .groupBy("words", "hash", "length").agg(F.collect_set("item").alias("items")))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       text: str = "text") -> DataFrame:
    """One row per contaminated text: ``digest, hit_words, items``.

    ``hit_words`` are the 0-based positions of the words inside any benchmark
    window, ``items`` the sorted ids of the items with windows in the text.
    """
    known = materialize(benchmark_windows(benchmark, window), "benchmark_windows")
    lengths = sorted(r.length for r in known.select("length").distinct().collect())  # <= window
    hashes = known.select("hash").distinct()
    small = known.count() <= BROADCAST_WINDOWS
    texts = docs.select(digest(F.col(text)).alias("digest"), words(F.col(text)).alias("w"))
    at = texts.select("digest", "w", F.posexplode("w").alias("start", "first"))
    if len(lengths) == 1:
        at = at.withColumn("length", F.lit(lengths[0])).withColumn(
            "hash", window_hash(F.col("w"), F.col("start"), lengths[0]))
    else:
        at = at.withColumn("n", F.explode(F.array(*[
            F.struct(F.lit(n).alias("length"), window_hash(F.col("w"), F.col("start"), n).alias("hash"))
            for n in lengths]) if lengths else F.array().cast("array<struct<length:int,hash:bigint>>"))
        ).select("digest", "w", "start", "n.length", "n.hash")
    at = at.where(F.col("start") + F.col("length") <= F.size("w"))
    passage = F.array_join(F.slice("w", F.col("start") + 1, F.col("length")), " ").alias("words")
    if small:  # the words of a window are joined only once its hash is met
        found = at.join(F.broadcast(hashes), "hash", "left_semi").select("digest", "start", passage)
    else:  # windows are shuffled, each with its own words instead of the whole text's
        found = at.select("digest", "start", "hash", passage).join(hashes, "hash", "left_semi").drop("hash")
    verified = found.join(known.select("words", "length", "items"), "words")
    spans = F.collect_set(F.struct("start", "length"))
    return verified.groupBy("digest").agg(spans.alias("spans"), F.collect_set("items").alias("i")).select(
        "digest",
        F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(
            s["start"], s["start"] + s["length"] - 1)))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten("i"))).alias("items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, the words hit, and the benchmark items found in it."""
    # Stored apart from the join, so that it can split a text with very many copies.
    hits = materialize(contaminated_texts(docs, benchmark, window), "benchmark_hits")
    counted = docs.select("doc_id", digest(F.col("text")).alias("digest"),
                          F.size(words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    return counted.join(hits, "digest", "left").select(
        "doc_id", "n_words", F.when(F.col("hit_words").isNull(), F.lit(0)).otherwise(n_hit).alias("n_hit"),
        items.alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                        remove: str = "documents") -> DataFrame:
    """``docs`` without the contaminated documents, or without just the benchmark passages.

    ``remove="spans"`` keeps every document and cuts the hit words, each with
    the gap behind it, from its text.  All columns of ``docs`` are kept.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    key = unused(docs, "digest")
    hits = contaminated_texts(docs, benchmark, window).withColumnRenamed("digest", key)
    keyed = docs.withColumn(key, digest(F.col("text")))
    if remove == "documents":
        return keyed.join(hits.select(key), key, "left_anti").select(*[keyed[c] for c in docs.columns])
    cut = unused(docs, "cut")
    pieces = F.regexp_extract_all(F.col("text"), F.lit(WORD_WITH_GAP), F.lit(0))
    kept = let(pieces, lambda p: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(p) - 1), F.col(cut)), lambda i: F.get(p, i)), ""))
    clean = F.when(F.col(cut).isNull(), F.col("text")).otherwise(
        F.concat(F.regexp_extract("text", LEADING_GAP, 0), kept))
    joined = keyed.join(hits.select(key, F.col("hit_words").alias(cut)), key, "left")
    return joined.withColumn("text", clean).select(*docs.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for the benchmark's 10-word windows."""
    report = contamination_report(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
