"""Reports over the stored snapshot table and its JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.operators import snapshots as S
from tagpulse.operators.hashtags import hashtag_counts, hour_tag_counts
from tagpulse.session import checkpoint_root, job_dir, table_name_for
from tagpulse.sources import tables
from tagpulse.sources.count_history import count_history, read_history, write_history
from tagpulse.sources.exports import export_ordered_json
from tagpulse.sources.snapshots import create_store, prune_store, read_snapshots, write_snapshot, write_snapshot_series

STORED = ["hashtag", "counter", "run_ts", "written_at"]


def _stored(spark: SparkSession, base: str) -> DataFrame:
    return tables.hashtag_snapshots(spark, base, STORED)


def scan_hashtag_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The chosen columns of every stored row, unfiltered."""
    return tables.hashtag_snapshots(spark, base, ["hashtag", "counter", "run_ts"])


def hashtag_count_history(spark: SparkSession, base: str, store: str | None = None, threshold: int = 3) -> DataFrame:
    """Store every tag's running count as changes; ``count_history.snapshot_at`` reads any run's snapshot back."""
    store = store or job_dir(spark, "count_history")
    checkpoint_root(spark)
    hour_tags = hour_tag_counts(tables.tweets(spark, base, ["datehour", "entities"])).checkpoint()
    write_history(count_history(hour_tags, threshold), store)
    return read_history(spark, store)


def prune_snapshot_store(spark: SparkSession, base: str, root: str | None = None, versions: int = 3) -> DataFrame:
    """Put all stored rows into a store, delete all but each tag's newest ones, and report what every run lost."""
    root = root or job_dir(spark, "snapshot_store")
    checkpoint_root(spark)
    table = table_name_for("snapshots", root)
    create_store(_stored(spark, base), table, root)
    return prune_store(spark, table, root, versions)


def distinct_snapshot_rows(spark: SparkSession, base: str) -> DataFrame:
    return S.distinct_rows(_stored(spark, base))


def current_hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.current_counts(_stored(spark, base))


def latest_snapshot_versions(spark: SparkSession, base: str, versions: int = 3) -> DataFrame:
    return S.latest_versions(_stored(spark, base), versions)


def hashtag_trend(spark: SparkSession, base: str) -> DataFrame:
    return S.hashtag_trend(_stored(spark, base))


def top_hashtags(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return S.top_hashtags(_stored(spark, base), k)


def trending_hashtags(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return S.trending_hashtags(_stored(spark, base), k)


def hashtag_relative_scale(spark: SparkSession, base: str) -> DataFrame:
    return S.relative_scale(_stored(spark, base))


def snapshot_row_key(spark: SparkSession, base: str) -> DataFrame:
    return S.snapshot_row_key(_stored(spark, base))


def export_hashtags_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish every stored row (published form) as JSON lines ascending by counter."""
    return _publish_chart(_stored(spark, base), out or job_dir(spark, "hashtags_export"))


def _publish_chart(snapshots: DataFrame, out: str) -> DataFrame:
    rows = S.published_rows(snapshots).select(
        F.col("hashtag").alias("name"), "counter", F.col("run_ts").alias("timestamp"))
    order = [F.col("counter").asc(), F.col("name").asc(), F.col("timestamp").asc()]
    return export_ordered_json(rows, order, out)


def hashtag_chart_refresh(spark: SparkSession, base: str, store: str | None = None, threshold: int = 3,
                          out: str | None = None) -> DataFrame:
    """Count the newest run, store it beside all earlier runs, and publish the chart from that store.

    The run is labelled with the last landed hour and replaces an earlier run of that label only.
    A store that already exists is taken as it is; a new one starts with the stored snapshots.
    """
    if store is None:
        store = job_dir(spark, "chart_snapshots")
        write_snapshot_series(_stored(spark, base), store)
    tweets = tables.tweets(spark, base, ["datehour", "entities"])
    last_hour = tweets.agg(F.max("datehour")).first()[0]
    if last_hour is not None:
        write_snapshot(hashtag_counts(tweets, threshold), store, str(last_hour))
    return _publish_chart(read_snapshots(spark, store), out or job_dir(spark, "chart_export"))


# SQL statements (DuckDB dialect) of what the reports above return.

_HOURLY_RUNS_SQL = "SELECT * FROM hashtag_snapshots WHERE regexp_full_match(run_ts, '[0-9]{10}')"

# One row per (hashtag, run_ts) of hourly runs: the latest write, ties to the larger counter.
_LATEST_WRITES_SQL = f"""
    SELECT hashtag, run_ts, counter FROM (
        SELECT *, row_number() OVER (PARTITION BY hashtag, run_ts
                                     ORDER BY written_at DESC, counter DESC NULLS LAST) AS rn
        FROM ({_HOURLY_RUNS_SQL})) WHERE rn = 1
"""

SCAN_SNAPSHOTS_SQL = "SELECT hashtag, counter, run_ts FROM hashtag_snapshots"

DISTINCT_SNAPSHOT_ROWS_SQL = "SELECT DISTINCT hashtag, counter, run_ts FROM hashtag_snapshots"

NEWEST_SNAPSHOT_ROWS_SQL = f"""
SELECT hashtag, version, run_ts, counter, timezone('UTC', written_at) AS written_at FROM (
    SELECT hashtag, run_ts, counter, written_at,
           row_number() OVER (PARTITION BY hashtag
                              ORDER BY run_ts DESC, written_at DESC, counter DESC NULLS LAST)::INTEGER AS version
    FROM ({_HOURLY_RUNS_SQL}))
WHERE version <= 3
"""

CURRENT_COUNTS_SQL = f"""
SELECT hashtag, run_ts, counter FROM (
    SELECT hashtag, run_ts, counter,
           row_number() OVER (PARTITION BY hashtag
                              ORDER BY run_ts DESC, written_at DESC, counter DESC NULLS LAST) AS rn
    FROM ({_HOURLY_RUNS_SQL}))
WHERE rn = 1
"""

HASHTAG_TREND_SQL = f"""
SELECT hashtag, run_ts, counter,
       counter - lag(counter) OVER (PARTITION BY hashtag ORDER BY run_ts) AS delta
FROM ({_LATEST_WRITES_SQL}) WHERE hashtag <> ''
"""

TOP_HASHTAGS_SQL = f"""
WITH r AS ({_LATEST_WRITES_SQL})
SELECT row_number() OVER (ORDER BY counter DESC, hashtag)::INTEGER AS position, hashtag, counter
FROM r WHERE run_ts = (SELECT max(run_ts) FROM r) AND hashtag <> '' AND counter IS NOT NULL
ORDER BY counter DESC, hashtag LIMIT 10
"""

TRENDING_HASHTAGS_SQL = f"""
WITH t AS ({HASHTAG_TREND_SQL})
SELECT row_number() OVER (ORDER BY delta DESC, hashtag)::INTEGER AS position, hashtag, counter, delta
FROM t WHERE run_ts = (SELECT max(run_ts) FROM t) AND delta IS NOT NULL
ORDER BY delta DESC, hashtag LIMIT 10
"""

# Rows a chart shows: non-empty tag, readable counter, each triple once.
_PUBLISHED_SQL = """
    SELECT DISTINCT hashtag, counter, run_ts FROM hashtag_snapshots
    WHERE hashtag <> '' AND counter IS NOT NULL
"""

RELATIVE_SCALE_SQL = f"""
WITH p AS ({_PUBLISHED_SQL}), m AS (SELECT max(counter) AS max_counter FROM p)
SELECT hashtag, counter, run_ts, max_counter,
       CASE WHEN max_counter <> 0 THEN counter / max_counter::DOUBLE END AS ratio
FROM p, m
"""

SNAPSHOT_ROW_KEY_SQL = """
SELECT hashtag, counter, run_ts, hashtag || CAST(counter AS VARCHAR) || run_ts AS row_key FROM hashtag_snapshots
"""

HASHTAGS_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY counter, hashtag, run_ts)::BIGINT AS position,
       hashtag AS name, counter, run_ts AS timestamp
FROM ({_PUBLISHED_SQL})
"""

COUNT_HISTORY_SQL = """
WITH hourly AS (
    SELECT datehour, h.text AS hashtag, count(*) AS n
    FROM (SELECT datehour, unnest(entities.hashtags) AS h FROM tweets) WHERE h.text <> '' GROUP BY ALL
), totals AS (
    SELECT hashtag, datehour, sum(n) OVER w AS counter, lead(datehour) OVER w AS next_use
    FROM hourly WINDOW w AS (PARTITION BY hashtag ORDER BY datehour)
)
SELECT hashtag, counter::BIGINT AS counter, datehour::VARCHAR AS from_run,
       (SELECT max(datehour) FROM tweets t WHERE t.datehour < next_use)::VARCHAR AS to_run
FROM totals WHERE counter >= 3
"""

PRUNED_RUNS_SQL = """
WITH ranked AS (
    SELECT run_ts, regexp_full_match(run_ts, '[0-9]{10}') AS hourly, row_number() OVER (
        PARTITION BY hashtag, regexp_full_match(run_ts, '[0-9]{10}')
        ORDER BY run_ts DESC, written_at DESC, counter DESC NULLS LAST) AS place
    FROM hashtag_snapshots
)
SELECT run_ts, count(*) FILTER (NOT hourly OR place <= 3) AS n_kept, count(*) FILTER (hourly AND place > 3) AS n_deleted
FROM ranked GROUP BY run_ts
"""
