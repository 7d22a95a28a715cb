"""Word-count jobs over the lines of a folder of text files.

The ``text_lines`` table holds every line with its file and a line id;
repeated deliveries of a line id are copies and count once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import split_fields
from millrace.operators import text
from millrace.operators.common import drop_copies
from millrace.operators.phrases import find_phrases, words_of
from millrace.runtime import materialize, read_table, scratch_dir
from millrace.sinks.files import delimited, write_with_mode


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_copies(read_table(spark, tables_dir, "text_lines"), ["line_id", "line"]).select("line")


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               replace: bool = False) -> DataFrame:
    """Whole word-count job: count space-separated tokens and write ``word<TAB>count`` lines.

    ``replace`` chooses between replacing an existing output folder and
    refusing to run.
    """
    out_dir = out_dir or scratch_dir(spark, "word_count")
    counts = materialize(text.word_count(distinct_lines(spark, tables_dir)))
    write_with_mode(counts.select(delimited(["word", "count"], "\t").alias("value")),
                    out_dir, replace)
    return counts


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines; the count follows the last tab, as words may hold tabs."""
    raw = spark.read.text(path)
    return raw.select(
        F.regexp_extract("value", r"^(.*)\t[0-9]+$", 1).alias("word"),
        F.regexp_extract("value", r"\t([0-9]+)$", 1).cast("bigint").alias("count"),
    )


def word_count_ignore_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count of upper-cased lines."""
    return text.word_count_ignore_case(distinct_lines(spark, tables_dir))


def phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where in the text files the lines of ``word_feed``, taken as search requests, occur word for word.

    A request's words are parted by commas or spaces; requests of fewer than two words are left out.
    """
    lines = drop_copies(read_table(spark, tables_dir, "text_lines"), ["line_id", "file_name", "line"])
    requests = read_table(spark, tables_dir, "word_feed").select(words_of(F.col("line"), "[, ]").alias("words"))
    return find_phrases(lines, requests.where(F.size("words") > 1).distinct())


def word_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index: for every word the files it occurs in, as ``file:count``.

    Returns ``word, file_count, occurrences, postings``, the files with most
    occurrences first.  Occurrences are counted per word and file before
    anything is gathered, so a frequent word costs one entry for each file.
    """
    lines = drop_copies(read_table(spark, tables_dir, "text_lines"), ["line_id", "file_name", "line"])
    counts = (lines.select("file_name", F.explode(split_fields(F.col("line"), " ")).alias("word"))
              .where("word <> ''").groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n")))
    files = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "file_name")))
    return counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("n").alias("occurrences"),
        F.transform(files, lambda f: F.concat_ws(":", f["file_name"], -f["less"])).alias("postings"))


def word_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty words: ``rank, word, count``.

    Ties in count are ordered by word (code point).  The limit is applied in
    each task before the final merge, so only ``k`` rows per task reach it;
    the ranks are then numbered over those ``k`` rows.
    """
    counts = text.word_count(distinct_lines(spark, tables_dir)).where(F.length("word") > 0)
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "word", F.col("count").cast("bigint"))


DEFAULT_MAP_AGGREGATE = json.dumps({"mapper": "words", "aggregate": "sum"})


def map_aggregate(spark: SparkSession, tables_dir: str, config: str = DEFAULT_MAP_AGGREGATE) -> DataFrame:
    """Configured map/aggregate over every distinct line: ``key, value``.

    ``config`` is JSON naming the mapper (registry name or
    ``module:function``) and the aggregate (sum, count, max, min).
    """
    conf = json.loads(config)
    return text.map_aggregate(distinct_lines(spark, tables_dir), conf["mapper"],
                              conf.get("aggregate", "sum"))


_SPLIT_SQL = r"""
lines AS (SELECT DISTINCT ON (line_id) line_id, {expr} AS line FROM text_lines),
toks AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word
  FROM lines)"""

# Reference SQL (DuckDB).  DuckDB's upper() maps ß and the Latin ligatures to
# single characters, so they are expanded first.
_UPPER = ("upper(replace(replace(replace(replace(replace(replace(replace(replace(line, "
          "'ß', 'SS'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬀ', 'FF'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), "
          "'ﬅ', 'ST'), 'ﬆ', 'ST'))")

WORD_COUNT_SQL = ("WITH " + _SPLIT_SQL.format(expr="line")
                  + "\nSELECT word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY word")
WORD_COUNT_IGNORE_CASE_SQL = ("WITH " + _SPLIT_SQL.format(expr=_UPPER)
                              + "\nSELECT word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY word")
MAP_AGGREGATE_SQL = ("WITH " + _SPLIT_SQL.format(expr="line")
                     + "\nSELECT word AS key, CAST(count(*) AS BIGINT) AS value FROM toks GROUP BY word")
WORD_TOP_K_SQL = ("WITH " + _SPLIT_SQL.format(expr="line") + """,
counts AS (SELECT word, count(*) AS count FROM toks WHERE length(word) > 0 GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word,
       CAST(count AS BIGINT) AS count
FROM counts ORDER BY count DESC, word LIMIT 20""")

WORD_FILE_INDEX_SQL = """WITH l AS (SELECT DISTINCT line_id, file_name, line FROM text_lines),
w AS (SELECT file_name, unnest(string_split(line, ' ')) AS word FROM l),
c AS (SELECT word, file_name, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL)
SELECT word, count(*) AS file_count, CAST(sum(n) AS BIGINT) AS occurrences,
       list(file_name || ':' || n ORDER BY n DESC, file_name) AS postings
FROM c GROUP BY word"""

PHRASE_SEARCH_SQL = """WITH l AS (
  SELECT DISTINCT line_id, file_name, list_filter(string_split(line, ' '), lambda w: w <> '') AS w FROM text_lines),
q AS (SELECT DISTINCT list_filter(string_split(replace(line, ',', ' '), ' '), lambda w: w <> '') AS q FROM word_feed),
p AS (SELECT array_to_string(q, ' ') AS phrase, len(q) AS n FROM q WHERE len(q) > 1),
i AS (SELECT *, unnest(range(1, len(w) + 1)) AS i FROM l),
g AS (SELECT line_id, file_name, i, n, array_to_string(w[i:i + n - 1], ' ') AS phrase
      FROM i, (SELECT DISTINCT n FROM p) WHERE i + n - 1 <= len(w))
SELECT phrase, line_id, CAST(i AS INT) AS position, file_name FROM g JOIN p USING (phrase, n)"""
