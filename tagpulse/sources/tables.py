"""Readers for the stored tables (Parquet), always with an explicit column list.

Passing the columns up front lets Parquet prune nested fields: a hashtag count
reads only ``entities.hashtags.text`` instead of whole tweets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def tweets(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "tweets", columns)


def feed_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "feed_lines", columns)


def hashtag_snapshots(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "hashtag_snapshots", columns)


def team_list(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "team_list", ["team_name", "rank", "division", "synonyms"])


def track_list(spark: SparkSession, base: str, list_name: str) -> str | None:
    """The keyword string of one named track list (a job parameter, one short row)."""
    rows = (read_table(spark, base, "track_lists", ["list_name", "keywords"])
            .where(F.col("list_name") == list_name).select("keywords").limit(2).collect())
    if len(rows) > 1:
        raise ValueError(f"track list {list_name!r} is not unique")
    return rows[0]["keywords"] if rows else None
