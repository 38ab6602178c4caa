"""Distributed ordering helpers: 1-based positions without a single-partition window.

A global ``row_number()`` pulls every row into one task. Instead the frame is
range-partitioned by the sort keys and checkpointed, each partition's size is
counted, and the running offsets of the (few) partitions are broadcast back, so
each row's position is its partition's offset plus its place inside the
partition. The checkpoint fixes the partitions, so a recomputed task (after a
lost executor) sees exactly the rows the counts were taken from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagpulse.session import checkpoint_root

def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` (keys should make the order total)."""
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order).checkpoint(eager=True)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = sizes.select(
        "_part", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    # One row per partition of the sorted frame: bounded by the partition count.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_row", "_first", "_offset")
    )
