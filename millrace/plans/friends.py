"""Common-friends jobs over ``person:friend,friend,...`` adjacency lines.

Step one lists, for every friend, each pair of people who both list that
friend; step two gathers, per pair, all the friends they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import graph
from millrace.operators.circles import circles
from millrace.operators.influence import influence
from millrace.runtime import materialize, read_table, scratch_dir
from millrace.sinks.files import write_records


def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed ``person, friend`` edges of every adjacency line."""
    return graph.friend_edges(read_table(spark, tables_dir, "friend_lists"))


def stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct edges, computed once and stored as Parquet.

    The pair join reads the edges three times (size check of the tile
    counts, degrees, both join sides) in more than one job; a stored table
    avoids redoing the parse and its de-duplicating shuffle each time.
    """
    return materialize(friend_edges(spark, tables_dir), "friend_edges")


def friend_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Step one: ``person_a, person_b, friend`` rows, written for step two."""
    out_dir = out_dir or scratch_dir(spark, "friend_pairs")
    pairs = materialize(graph.friend_pairs(stored_edges(spark, tables_dir)))
    write_records(pairs, out_dir, ["person_a", "person_b", "friend"], "\t")
    return pairs


def common_friends(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both steps: per pair of people, their shared friends, one text line per pair."""
    out_dir = out_dir or scratch_dir(spark, "common_friends")
    edges = stored_edges(spark, tables_dir)
    tasks = graph.pair_tasks(edges)
    shared = materialize(graph.common_friends(graph.friend_pairs(edges, tasks=tasks), tasks))
    write_records(shared, out_dir, ["person_a", "person_b", "friends"], "\t")
    return shared


def friend_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """People you may know: per person, the ``k`` people they do not list whom most of their friends list."""
    return graph.friend_suggestions(stored_edges(spark, tables_dir), k)


def friend_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How influential each person is: being listed counts more the more influential the person who lists."""
    return influence(stored_edges(spark, tables_dir))


def friend_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The circle of each person: all who reach one another by following friend lists."""
    return circles(stored_edges(spark, tables_dir))


# Reference SQL (DuckDB).
_EDGES_SQL = """
parsed AS (
  SELECT substr(line, 1, strpos(line, ':') - 1) AS person,
         string_split(substr(line, strpos(line, ':') + 1), ',') AS fs
  FROM friend_lists WHERE strpos(line, ':') > 0),
edges AS (
  SELECT DISTINCT person, friend FROM (SELECT person, unnest(fs) AS friend FROM parsed)
  WHERE length(friend) > 0)"""

FRIEND_EDGES_SQL = f"WITH {_EDGES_SQL}\nSELECT person, friend FROM edges"

FRIEND_PAIRS_SQL = f"""WITH {_EDGES_SQL}
SELECT a.person AS person_a, b.person AS person_b, a.friend
FROM edges a JOIN edges b ON a.friend = b.friend AND a.person < b.person"""

COMMON_FRIENDS_SQL = f"""WITH {_EDGES_SQL},
pairs AS (SELECT a.person AS person_a, b.person AS person_b, a.friend
          FROM edges a JOIN edges b ON a.friend = b.friend AND a.person < b.person)
SELECT person_a, person_b, array_to_string(list_sort(list(friend)), ' ') AS friends
FROM pairs GROUP BY person_a, person_b"""

FRIEND_SUGGESTIONS_SQL = f"""WITH {_EDGES_SQL},
shared AS (SELECT a.person, b.friend AS suggested, count(*) AS shared
           FROM edges a JOIN edges b ON a.friend = b.person WHERE a.person <> b.friend GROUP BY 1, 2),
fresh AS (SELECT * FROM shared w
          WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.person = w.person AND e.friend = w.suggested)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY shared DESC, suggested) AS rank
           FROM fresh)
SELECT person, suggested, CAST(shared AS BIGINT) AS shared, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10"""
