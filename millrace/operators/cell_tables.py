"""Cell tables in the session catalog: create, add a family, load, drop.

A cell table is a Parquet table partitioned by ``family``, so a family
filter prunes whole folders.  Per-family version limits and Bloom filter
settings are table properties (``versions.<family>``, ``bloom.<family>``);
loads apply the limits and write Bloom-filtered families with Parquet Bloom
filters on the row key (and qualifier for row-and-column filters).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.cells import DEFAULT_VERSIONS, keep_versions

TABLE_COLUMNS = ["row_key", "qualifier", "version", "value", "family"]
BLOOM_KINDS = ("NONE", "ROW", "ROWCOL")


def create_cell_table(spark: SparkSession, name: str, location: str,
                      families: Mapping[str, int]) -> None:
    """Create table ``name`` at ``location`` with a version limit per family."""
    props = ", ".join(f"'versions.{fam}' = '{int(n)}'" for fam, n in families.items())
    spark.sql(
        f"CREATE TABLE {name} (row_key STRING, qualifier STRING, version BIGINT, value BINARY, "
        f"family STRING) USING parquet PARTITIONED BY (family) LOCATION '{location}' "
        f"TBLPROPERTIES ({props})")


def add_family(spark: SparkSession, name: str, family: str, versions: int = DEFAULT_VERSIONS,
               bloom: str = "ROWCOL") -> None:
    """Declare a new family with its version limit and Bloom filter kind."""
    if bloom not in BLOOM_KINDS:
        raise ValueError(f"bloom must be one of {BLOOM_KINDS}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('versions.{family}' = '{int(versions)}', "
              f"'bloom.{family}' = '{bloom}')")


def family_settings(spark: SparkSession, name: str) -> dict[str, tuple[int, str]]:
    """``family -> (version limit, Bloom filter kind)`` from the table properties."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    out = {}
    for key, value in props.items():
        if key.startswith("versions."):
            fam = key.split(".", 1)[1]
            out[fam] = (int(value), props.get(f"bloom.{fam}", "NONE"))
    return out


def load_cells(spark: SparkSession, name: str, location: str, cells: DataFrame) -> None:
    """Append cells, keeping each family's newest versions; undeclared families are an error.

    Families with a Bloom filter are written with Parquet Bloom filters,
    range-partitioned and sorted by row key so each file covers one key range.
    """
    settings = family_settings(spark, name)
    limits = {fam: n for fam, (n, _) in settings.items()}
    unknown = cells.where(~F.coalesce(F.col("family").isin(list(settings)), F.lit(False))).select("family").distinct()
    names = [str(r.family) for r in unknown.limit(10).collect()]
    if names:
        raise ValueError(f"families not declared in {name}: {', '.join(sorted(names))}")
    kept = keep_versions(cells, limits, DEFAULT_VERSIONS)
    plain = [fam for fam, (_, bloom) in settings.items() if bloom == "NONE"]
    kept.where(F.col("family").isin(plain)).select(*TABLE_COLUMNS).write.mode("append").insertInto(name)
    for fam, (_, bloom) in settings.items():
        if bloom == "NONE":
            continue
        writer = (kept.where(F.col("family") == fam).select("row_key", "qualifier", "version", "value")
                  .repartitionByRange("row_key").sortWithinPartitions("row_key", "qualifier")
                  .write.mode("append").option("parquet.bloom.filter.enabled#row_key", "true"))
        if bloom == "ROWCOL":
            writer = writer.option("parquet.bloom.filter.enabled#qualifier", "true")
        writer.parquet(f"{location}/family={fam}")
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (family = '{fam}')")


def read_cells(spark: SparkSession, name: str) -> DataFrame:
    """The table's cells within the version limits, which hold over all its loads."""
    limits = {fam: n for fam, (n, _) in family_settings(spark, name).items()}
    return keep_versions(spark.table(name), limits, DEFAULT_VERSIONS)


def drop_cell_table(spark: SparkSession, name: str) -> None:
    """Drop the table from the catalog (its files stay where they were written)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
