"""The snapshot store: one folder per run, holding that run's (hashtag, counter) rows.

Writing a run overwrites exactly its own folder, so a rerun replaces the run
(even with no rows) and never touches other runs. Readers pass the schema, so
run labels stay text (``2027020800`` is not turned into a number).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.operators.snapshots import prunable_rank
from tagpulse.schemas import SNAPSHOT_SCHEMA


def run_path(root: str, run_ts: str) -> str:
    return os.path.join(root, f"run_ts={run_ts}")


def write_snapshot(counts: DataFrame, root: str, run_ts: str, files_per_run: int | None = None) -> str:
    """Store one run's ``(hashtag, counter)`` rows under ``run_ts``; the empty tag is never stored."""
    rows = counts.where(F.col("hashtag") != "").select("hashtag", F.col("counter").cast("bigint"))
    if files_per_run:
        rows = rows.coalesce(files_per_run)
    path = run_path(root, run_ts)
    rows.write.mode("overwrite").parquet(path)
    return path


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every stored run as ``(hashtag, counter, run_ts)``."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(root).select("hashtag", "counter", "run_ts")


def write_snapshot_series(series: DataFrame, root: str, gather: bool = True) -> None:
    """Store many runs at once (``run_ts, hashtag, counter``); each run present is replaced whole.

    Runs are written as dynamic partitions, so only the runs present in
    ``series`` are touched. With ``gather``, rows are rebalanced on the run so that one busy
    run is split over several writers instead of one. Without, they are written where they
    are, which suits a series whose runs each stand in one partition.
    """
    rows = series.where(F.col("hashtag") != "").select("hashtag", F.col("counter").cast("bigint"), "run_ts")
    ((rows.hint("rebalance", "run_ts") if gather else rows)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("run_ts").parquet(root))


def create_store(rows: DataFrame, table: str, root: str) -> None:
    """Start a snapshot store: a catalog table over its current version, a folder under ``root``."""
    rows.write.format("parquet").option("path", _new_version(root)).saveAsTable(table)


def _new_version(root: str) -> str:
    return os.path.join(root, f"version-{uuid.uuid4().hex[:12]}")


def prune_store(spark: SparkSession, table: str, root: str, versions: int = 3) -> DataFrame:
    """Keep each hashtag's newest ``versions`` rows of hourly runs and all rows with other labels.

    The rows that stay are written as a new version, and the table is then switched to it in one
    catalog change: readers see the old store or the new one, and a run that fails before
    changes nothing. Returns (run_ts, n_kept, n_deleted) for every run held before.
    """
    rows, path = spark.table(table), _new_version(root)
    before = rows.groupBy("run_ts").agg(F.count(F.lit(1)).alias("n"))
    rows.withColumn("_rank", prunable_rank()).where(F.col("_rank").isNull() | (F.col("_rank") <= versions)).drop("_rank").write.parquet(path)
    kept = spark.read.schema(rows.schema).parquet(path).groupBy("run_ts").agg(F.count(F.lit(1)).alias("n_kept"))
    n_kept = F.coalesce("n_kept", F.lit(0))
    report = before.join(kept, "run_ts", "left").select("run_ts", n_kept.alias("n_kept"), (F.col("n") - n_kept).alias("n_deleted"))
    report = report.checkpoint()  # counted while the table still shows the old version
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return report
