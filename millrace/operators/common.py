"""Row-level helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_copies(records: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one of each set of identical rows (over ``cols``, or all columns).

    For inputs whose repeated record ids are exact copies this equals one row
    per id.  A whole-row distinct plans as a hash aggregate that drops local
    copies before the shuffle, so a record delivered many times costs one
    row per map task.
    """
    return (records.select(*cols) if cols else records).distinct()
