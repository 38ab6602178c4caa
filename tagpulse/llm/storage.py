"""Intermediate tables of a job, kept in the session's shared checkpoint folder.

Writing a table cuts lineage: a lost executor costs a re-read, not a recomputation, and
the planner knows the table's true size when it picks a join.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tagpulse.session import job_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession):
    """Shuffle files of the queries run inside go as soon as these end, not when the driver happens to collect garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


class Workspace:
    """A new folder for one run of a job; every table is written once and read back."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = job_dir(spark, job)
        self._tables = 0

    def path(self, name: str) -> str:
        self._tables += 1
        return f"{self.folder}/{self._tables:03d}-{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_small(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``keep``, with as little disk as possible: packed tighter, and without the shuffles behind it."""
        path = self.path(name)
        with _shuffles_freed(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
