"""Ordered JSON-lines exports, as dashboards and services consume them.

The export is sorted once (range-partitioned, so no single task sorts all
rows) into a checkpoint, and each row gets its 1-based line number from it, so
the written files and the returned rows come from the same materialised order.
Part files are numbered in sort order: reading them in name order gives the
lines in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tagpulse.operators.ordering import with_position


def export_ordered_json(df: DataFrame, order: list[Column], path: str,
                        keep_nulls: bool = False) -> DataFrame:
    """Write ``df`` as JSON lines in ``order`` and return it with a ``position`` column."""
    positioned = with_position(df, order)
    fields = [c for c in positioned.columns if c != "position"]
    (positioned.sortWithinPartitions("position").select(*fields)
     .write.mode("overwrite").option("ignoreNullFields", str(not keep_nulls).lower()).json(path))
    return positioned.select("position", *fields)
