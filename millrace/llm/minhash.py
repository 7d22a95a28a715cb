"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once.  The high 8 bits of a hash choose one
of 256 bins, and a bin keeps its smallest hash.  An empty bin takes the value
of the first filled bin in its own fixed random order (optimal densification),
so short texts compare as well as long ones.  The low 4 bits of each bin's
hash are packed as one hexadecimal digit.  Two different bins agree in 4 bits once in 16
by chance; ``likeness`` takes that out.  Only Spark expressions are used.

Words are separated by white space.  A text of fewer than five words is one
shingle.  Null texts count as empty; a text without words has the fingerprint
of the empty shingle, so all such texts are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.common import documents, let

SHINGLE_WORDS = 5
BINS = 256
PROBES = 8
EMPTY_LOW = (1 << 56) - 1  # no hash of a text is expected to end in 56 ones
DIGITS = "0123456789abcdef"
CHANCE = 1 / 16


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 56).cast("int")


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(EMPTY_LOW)) == EMPTY_LOW


def shingle_hashes(text: Column) -> Column:
    tokens = F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")
    return let(tokens, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])))


def _bin_minima(hashes: Column) -> Column:
    """The smallest hash of each bin, in a fixed order of bins; all ones where there is none."""
    fences = F.array(*[F.lit(((b << 56) | EMPTY_LOW) - ((b >> 7) << 64)) for b in range(BINS)])
    return let(F.sort_array(F.concat(hashes, fences)), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))


def _densified(minima: Column) -> Column:
    def fill(bins: Column) -> Column:
        def donor(x: Column) -> Column:
            def probe(t: int) -> Column:
                y = F.get(bins, F.pmod(F.xxhash64(_bin(x), F.lit(t)), F.lit(BINS)).cast("int"))
                return F.when(~_is_empty(y), y)

            ranked = F.transform(F.filter(bins, lambda y: ~_is_empty(y)), lambda y: F.struct(
                F.xxhash64(_bin(x), _bin(y)).alias("rank"), y.alias("value")))
            return F.coalesce(*[probe(t) for t in range(PROBES)], F.array_min(ranked)["value"])

        return F.transform(bins, lambda x: F.when(_is_empty(x), donor(x)).otherwise(x))

    return let(minima, fill)


def fingerprint(text: Column) -> Column:
    """256 hexadecimal digits, one for each bin."""
    filled = _densified(_bin_minima(shingle_hashes(F.coalesce(text, F.lit("")))))
    # Hashed once more with its bin, or bins with the same donor would agree by chance all together.
    return F.array_join(F.transform(filled, lambda x, i: F.substring(
        F.lit(DIGITS), F.xxhash64(x, i).bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1), without the agreements due to chance."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)),
                           lambda i: F.substring(a, i, F.lit(1)) == F.substring(b, i, F.lit(1))))
    share = (same / BINS - CHANCE) / (1 - CHANCE)
    return F.greatest(F.lit(0.0), share)


def partition_labels(spark: SparkSession, parts: int) -> list[int]:
    """Numbers that a shuffle into ``parts`` partitions deals to a different one each."""
    numbers = spark.range(30 * parts).select(F.col("id").cast("int").alias("label"))
    found = numbers.groupBy(F.pmod(F.hash("label"), F.lit(parts)).alias("part")).agg(F.min("label").alias("label"))
    return sorted(row.label for row in found.collect())


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next``: the ``columns`` of the document with the next smaller ``key``.

    The smallest key is followed by the largest.  Rows are dealt into key
    ranges that start at existing keys, and each range also gets a copy of the
    document that starts the following one, so that one shuffle is enough.
    Null keys come last; repeated keys follow each other in the order of
    ``columns``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(
        F.percentile_approx(key, [k / parts for k in range(1, parts)] or [0.5], 20 * parts).alias("cuts"),
        F.max(key).alias("first"), F.count(F.when(F.col(key).isNull(), 1)).alias("nulls")).first()
    starts = sorted(set(cuts.cuts or []) - {cuts.first}, reverse=True)
    bounds = F.array(*[F.lit(s) for s in starts]).cast("array<bigint>")
    last = len(starts)
    block = F.when(F.col(key).isNull(), last).otherwise(F.size(F.filter(bounds, lambda s: F.col(key) <= s)))
    row = docs.select(F.struct(*docs.columns).alias("row"), key, block.alias("block"))
    # A start also follows the range before its own; the very first follows the last.
    starts_block = F.array_contains(bounds, F.col(key))
    follows = F.when(F.col(key) == F.lit(cuts.first).cast("bigint"), F.lit(last)).when(starts_block, F.col("block") - 1)
    real = F.struct(F.lit(0).alias("guest"), F.col("block").alias("block"))
    guest = F.struct(F.lit(1).alias("guest"), follows.cast("int").alias("block"))
    dealt = row.withColumn("seat", F.explode(F.when(
        follows.isNotNull(), F.array(real, guest)).otherwise(F.array(real))))
    # Ranges are alike in size, so each gets a partition of its own.
    labels = F.array(*map(F.lit, partition_labels(docs.sparkSession, max(parts, last + 1))))
    dealt = dealt.withColumn("label", labels[F.col("seat.block")])
    order = Window.partitionBy("label").orderBy(
        "seat.guest", F.col(key).desc_nulls_last(), *[f"row.{c}" for c in columns])
    ahead = F.lead(F.struct(*[f"row.{c}" for c in columns])).over(order)
    return dealt.withColumn("next", ahead).where("seat.guest = 0").select("row.*", "next")


def edited_text(text: Column, following: Column) -> Column:
    """The last half of ``text`` replaced by as much of the start of ``following``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy that ends like the next document."""
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = docs.withColumn("fingerprint", fingerprint(F.col("text")))
    paired = with_next(printed, "doc_id", ["text", "fingerprint"])
    edited = paired.select("doc_id", F.length("text").cast("long").alias("n_chars"), "fingerprint",
                           F.col("next.fingerprint").alias("next_fingerprint"),
                           edited_text(F.col("text"), F.col("next.text")).alias("edited"))
    both = edited.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         "fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint"),
                         "next_fingerprint")
    return both.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
