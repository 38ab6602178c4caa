"""Reports over stored snapshot runs: newest rows, versions, trends, top lists, chart scale.

Stored runs can be dirty: a run may be written twice unchanged, rewritten with a
higher count after late tweets, carry a hand-run label, or hold an unreadable
(null) counter. Every report states which of these it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Hourly run labels: yyyyMMddHH, exactly ten digits.
RUN_LABEL_PATTERN = r"^[0-9]{10}\z"


def hourly_runs(snapshots: DataFrame) -> DataFrame:
    """Rows of regular hourly runs; hand-run and malformed labels are left out."""
    return snapshots.where(F.col("run_ts").rlike(RUN_LABEL_PATTERN))


def _newest_first() -> list[Column]:
    return [F.col("run_ts").desc(), F.col("written_at").desc(), F.col("counter").desc_nulls_last()]


def prunable_rank() -> Column:
    """A row's place among its hashtag's rows of hourly runs, newest first; null for rows with other labels."""
    hourly = F.col("run_ts").rlike(RUN_LABEL_PATTERN)
    return F.when(hourly, F.row_number().over(Window.partitionBy("hashtag", hourly).orderBy(*_newest_first())))


def latest_write_per_run(snapshots: DataFrame) -> DataFrame:
    """One row per (hashtag, run_ts): the latest write, ties to the larger counter.

    An aggregate rather than a window: the maximum of (written_at, counter) is
    combined map-side, so a group written many times never lands whole in one
    task. Struct ordering puts a null counter below any number, as wanted.
    """
    return (
        snapshots.groupBy("hashtag", "run_ts")
        .agg(F.max(F.struct("written_at", "counter")).alias("_w"))
        .select("hashtag", "run_ts", F.col("_w.counter").alias("counter"), F.col("_w.written_at").alias("written_at"))
    )


def latest_versions(snapshots: DataFrame, versions: int = 3) -> DataFrame:
    """The newest ``versions`` rows per hashtag, numbered 1 (newest) upwards.

    Spark plans the rank filter as a per-partition group limit before the
    shuffle, so a tag with many runs never moves more than ``versions`` rows per
    input partition.
    """
    w = Window.partitionBy("hashtag").orderBy(*_newest_first())
    return (
        hourly_runs(snapshots)
        .withColumn("version", F.row_number().over(w))
        .where(F.col("version") <= versions)
        .select("hashtag", "version", "run_ts", "counter", "written_at")
    )


def current_counts(snapshots: DataFrame) -> DataFrame:
    """Each hashtag's newest row: largest run, latest write, larger counter."""
    return latest_versions(snapshots, 1).select("hashtag", "run_ts", "counter")


def hashtag_trend(snapshots: DataFrame) -> DataFrame:
    """Change of each tag's count since its own previous run; null for its first run."""
    rows = latest_write_per_run(hourly_runs(snapshots).where(F.col("hashtag") != ""))
    w = Window.partitionBy("hashtag").orderBy("run_ts")
    return rows.select(
        "hashtag", "run_ts", "counter",
        (F.col("counter") - F.lag("counter").over(w)).alias("delta"),
    )


def latest_run_label(snapshots: DataFrame) -> DataFrame:
    """A one-row frame holding the largest hourly run label."""
    return hourly_runs(snapshots).agg(F.max("run_ts").alias("latest_run"))


def rows_of_latest_run(snapshots: DataFrame) -> DataFrame:
    """Rows of the latest hourly run, deduplicated to its latest write per tag."""
    runs = hourly_runs(snapshots)
    latest = latest_run_label(snapshots)
    in_run = runs.join(F.broadcast(latest), runs["run_ts"] == latest["latest_run"], "left_semi")
    return latest_write_per_run(in_run)


def top_hashtags(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest counters of the latest run (ties by tag), numbered from 1."""
    rows = rows_of_latest_run(snapshots).where((F.col("hashtag") != "") & F.col("counter").isNotNull())
    top = rows.orderBy(F.col("counter").desc(), F.col("hashtag").asc()).limit(k)
    return with_small_position(top, [F.col("counter").desc(), F.col("hashtag").asc()]) \
        .select("position", "hashtag", "counter")


def trending_hashtags(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Tags whose count grew most from their own previous run into the latest run."""
    rows = latest_write_per_run(hourly_runs(snapshots).where(F.col("hashtag") != ""))
    # Deduplication keeps every (hashtag, run) pair, so the latest run is read off the labels alone.
    latest = hourly_runs(snapshots).where(F.col("hashtag") != "").agg(F.max("run_ts")).first()[0]
    newest_first = Window.partitionBy("hashtag").orderBy(F.col("run_ts").desc())
    run = F.struct("run_ts", "counter")
    grown = (
        rows.withColumn("_n", F.row_number().over(newest_first)).where(F.col("_n") <= 2)
        .groupBy("hashtag").agg(F.max(run).alias("_last"), F.min(run).alias("_before"), F.count(F.lit(1)).alias("_runs"))
        .where((F.col("_runs") == 2) & (F.col("_last.run_ts") == F.lit(latest)))
        .select("hashtag", F.col("_last.counter").alias("counter"), (F.col("_last.counter") - F.col("_before.counter")).alias("delta"))
        .where(F.col("delta").isNotNull())
    )
    top = grown.orderBy(F.col("delta").desc(), F.col("hashtag").asc()).limit(k)
    return with_small_position(top, [F.col("delta").desc(), F.col("hashtag").asc()]) \
        .select("position", "hashtag", "counter", "delta")


def with_small_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """1-based position for an already limited (small) frame."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def distinct_rows(snapshots: DataFrame) -> DataFrame:
    """Stored rows without repeats; the write time is ignored."""
    return snapshots.select("hashtag", "counter", "run_ts").distinct()


def published_rows(snapshots: DataFrame) -> DataFrame:
    """The rows a chart shows: non-empty tag, readable counter, each triple once."""
    return distinct_rows(
        snapshots.where((F.col("hashtag") != "") & F.col("counter").isNotNull()))


def relative_scale(snapshots: DataFrame) -> DataFrame:
    """Each published count against the largest one, as a bar width in [0, 1]."""
    rows = published_rows(snapshots)
    largest = snapshots.where((F.col("hashtag") != "") & F.col("counter").isNotNull()) \
        .agg(F.max("counter")).first()[0]
    max_counter = F.lit(largest).cast("bigint")
    return rows.select(
        "hashtag", "counter", "run_ts", max_counter.alias("max_counter"),
        F.when(max_counter != 0, F.col("counter") / max_counter).alias("ratio"),
    )


def snapshot_row_key(snapshots: DataFrame) -> DataFrame:
    """The store's row key: tag, decimal counter and run label run together (not unique)."""
    return snapshots.select(
        "hashtag", "counter", "run_ts",
        F.concat(F.col("hashtag"), F.col("counter").cast("string"), F.col("run_ts")).alias("row_key"),
    )
