"""Text sinks: delimited records, province/platform folders, clustered files.

Every sink writes with Spark's parallel writers; "one sorted output" means a
folder of part files whose name order is the sort order, never a single
writer task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TEXT = "null"  # how a missing value is spelled in text outputs


def delimited(cols: Sequence[Column | str], sep: str, null_text: str = NULL_TEXT) -> Column:
    """One text record from several columns; a null becomes ``null_text``.

    Each value is filled before joining because ``concat_ws`` would skip a
    null and shift the fields after it.
    """
    filled = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_text))
              for c in cols]
    return F.concat_ws(sep, *filled)


def labelled(cols: Sequence[str], sep: str = ", ", null_text: str = NULL_TEXT) -> Column:
    """``name=value`` pairs joined by ``sep``, for human-readable dumps."""
    return F.concat_ws(sep, *[
        F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(null_text)))
        for c in cols])


def write_records(df: DataFrame, path: str, cols: Sequence[str], sep: str = "\t",
                  mode: str = "errorifexists", partition_by: Sequence[str] = (),
                  null_text: str = NULL_TEXT, line_sep: str = "\n") -> None:
    """Write one delimited text line per row, optionally into ``col=value`` folders."""
    out = df.select(*partition_by, delimited(cols, sep, null_text).alias("value"))
    writer = out.write.mode(mode).option("lineSep", line_sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_with_mode(df: DataFrame, path: str, replace: bool) -> None:
    """Write a text or record DataFrame, replacing an existing folder or refusing to."""
    mode = "overwrite" if replace else "errorifexists"
    if df.columns == ["value"]:
        df.write.mode(mode).text(path)
    else:
        df.write.mode(mode).parquet(path)


def write_sorted_by_partition(df: DataFrame, path: str, partition_col: str,
                              sort_cols: Sequence[str], cols: Sequence[str], sep: str = "\t",
                              mode: str = "errorifexists") -> None:
    """One output folder per value of ``partition_col``, each sorted by ``sort_cols``.

    A range exchange on (partition, sort keys) lets many tasks write each
    folder; within a folder, part files in name order hold ascending ranges.
    """
    keys = [partition_col, *sort_cols]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    write_records(ordered, path, cols, sep, mode, partition_by=[partition_col])


def write_globally_sorted(df: DataFrame, path: str, order: Sequence[Column | str],
                          cols: Sequence[str], sep: str = "\t", mode: str = "errorifexists") -> None:
    """A folder whose part files, read in name order, list all rows in ``order``."""
    write_records(df.orderBy(*order), path, cols, sep, mode)


def write_clustered(df: DataFrame, path: str, key: str, order: Sequence[Column | str],
                    files: int, cols: Sequence[str], sep: str = "\t",
                    mode: str = "errorifexists") -> None:
    """Every row of a key in the same one of ``files`` files, each sorted by key then ``order``.

    Hash-partitions on the key (so a key never spans two files) and sorts
    within each partition; no global sort is needed.
    """
    clustered = df.repartition(files, key).sortWithinPartitions(key, *order)
    write_records(clustered, path, cols, sep, mode)
