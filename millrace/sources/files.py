"""File sources: text lines, positional delimited records, file inventories.

Each reader returns a DataFrame and leaves splitting and parsing to column
expressions, so the parse runs in the scan stage without Python.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.sinks.files import NULL_TEXT


def scan_lines(spark: SparkSession, path: str, recursive: bool = False,
               glob: str | None = None, with_file: bool = False, line_sep: str = "\n") -> DataFrame:
    """Every line of a file, or of every file in a folder, as ``line``.

    ``with_file`` adds ``file_name`` (the file's base name) from the scan's
    metadata, which costs nothing extra.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", line_sep)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(path)
    cols = [F.col("value").alias("line")]
    if with_file:
        cols.insert(0, F.col("_metadata.file_name").alias("file_name"))
    return df.select(*cols)


def scan_by_filename(spark: SparkSession, path: str, prefix: str, line_sep: str = "\n") -> tuple[DataFrame, DataFrame]:
    """Split one folder's lines into two relations by file name.

    Returns ``(lines of files whose name starts with prefix, lines of all
    other files)``, each with ``file_name`` and ``line``.  Both come from one
    scan definition; the name test uses the scan's file metadata.
    """
    lines = scan_lines(spark, path, with_file=True, line_sep=line_sep)
    match = F.col("file_name").startswith(prefix)
    return lines.where(match), lines.where(~match)


def _regex_literal(sep: str) -> str:
    return re.escape(sep)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   on_error: str = "fail", null_text: str | None = NULL_TEXT) -> DataFrame:
    """Positional records with no header and no quoting, typed by ``schema``.

    A line must have exactly as many fields as the schema.  Text fields
    spelled ``null_text`` read as null.  Numeric fields must parse: by
    default a bad line fails the job; ``on_error="drop"`` leaves it out
    (see ``delimited_rejects`` for the lines left out).
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    checked = _typed(scan_lines(spark, path), schema, sep, null_text)
    if on_error == "drop":
        return checked.where("_ok").select(*schema.names)
    bad = F.raise_error(F.concat(F.lit("malformed record: "), F.col("line")))
    return checked.select(
        *[F.when(F.col("_ok"), F.col(n)).otherwise(bad.cast(schema[n].dataType)).alias(n)
          for n in schema.names])


def delimited_rejects(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                      null_text: str | None = NULL_TEXT) -> DataFrame:
    """The lines ``read_delimited(..., on_error="drop")`` leaves out, as ``line``."""
    return _typed(scan_lines(spark, path), schema, sep, null_text).where(~F.col("_ok")).select("line")


def _typed(lines: DataFrame, schema: T.StructType, sep: str, null_text: str | None) -> DataFrame:
    fields = F.split(F.col("line"), _regex_literal(sep), -1)
    # Split once per line; a filter on ``_ok`` would otherwise be rewritten
    # with one copy of the split per tested field.
    staged = lines.select("*", F.explode(F.array(fields)).alias("_fields"))
    width_ok = F.size("_fields") == len(schema.fields)
    ok = width_ok
    cols = []
    for i, field in enumerate(schema.fields, start=1):
        raw = F.when(width_ok, F.element_at(F.col("_fields"), i))
        if isinstance(field.dataType, T.StringType):
            value = raw if null_text is None else F.when(raw != F.lit(null_text), raw)
        else:
            value = raw.try_cast(field.dataType)
            ok = ok & value.isNotNull()
        cols.append(value.alias(field.name))
    return staged.select("line", *cols, ok.alias("_ok"))


def file_inventory(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """``name, length`` of every file in a folder tree, without reading contents.

    Uses the binary-file source with only metadata columns selected, so the
    contents column is pruned and never loaded.  Empty files and names
    starting with ``_`` or ``.`` are not listed.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select(F.col("path"), F.col("length"))
    )
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return (
        files.select(name.alias("name"), F.col("length").cast("bigint").alias("length"))
        .where((F.col("length") > 0) & ~F.col("name").startswith("_") & ~F.col("name").startswith("."))
    )
