"""A store of running hashtag counts that keeps changes only.

A row says which count a tag had from one run to another, so the store grows with the changes
while any past run's snapshot can still be read in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

SCHEMA = "hashtag string, counter long, from_run string, to_run string"


def count_history(hour_tags: DataFrame, threshold: int = 3) -> DataFrame:
    """(hashtag, counter, from_run, to_run) from the rows of ``hour_tag_counts``; to_run is null if the count still holds.

    Runs are the hours that have tweets. Windows run over one tag's hourly counts, or over one row per run.
    """
    runs = hour_tags.where(F.col("hashtag").isNull()).select(
        F.col("datehour").alias("next_use"), F.lag("datehour").over(Window.orderBy("datehour")).alias("to_run"))
    by_tag = Window.partitionBy("hashtag").orderBy("datehour")
    totals = hour_tags.where(F.col("hashtag").isNotNull()).select(
        "hashtag", F.sum("counter").over(by_tag).alias("counter"), F.col("datehour").cast("string").alias("from_run"),
        F.lead("datehour").over(by_tag).alias("next_use"))
    return (totals.where(F.col("counter") >= threshold).join(runs, "next_use", "left")
            .select("hashtag", "counter", "from_run", F.col("to_run").cast("string")))


def write_history(history: DataFrame, root: str) -> None:
    """Store a history, replacing the one before it."""
    history.write.mode("overwrite").parquet(root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(root)


def snapshot_at(history: DataFrame, run_ts: str) -> DataFrame:
    """The whole snapshot (hashtag, counter) of one run; empty before the first run."""
    return history.where((F.col("from_run") <= run_ts) & (F.col("to_run").isNull() | (F.col("to_run") >= run_ts))).select("hashtag", "counter")
