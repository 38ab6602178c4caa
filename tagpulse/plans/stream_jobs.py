"""Streaming jobs over the feed, run to completion over what has arrived (``availableNow``).

The feed folder is read as a file stream; restarting a job with the same
checkpoint continues where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.session import ensure_utc, job_dir
from tagpulse.sources import tables
from tagpulse.sources.snapshots import read_snapshots, write_snapshot
from tagpulse.streaming import feed_stream as FS, live_tables as LT


def _feed_stream(spark: SparkSession, base: str) -> DataFrame:
    """The stored feed as a stream, be the table one file or a folder of part files (hence a pattern)."""
    return FS.read_feed_stream(spark, os.path.join(base, "feed_lines.parque[t]"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_feed(spark: SparkSession, base: str, list_name: str, work: str | None = None) -> DataFrame:
    """Land the feed's tweets selected by the named keyword list; returns the landed lines."""
    ensure_utc(spark)
    work = work or job_dir(spark, f"ingest_{list_name}")
    keywords = tables.track_list(spark, base, list_name)
    ledger, landing = os.path.join(work, "ledger"), os.path.join(work, "landing")
    _run(FS.start_ingest(_feed_stream(spark, base), keywords, landing, ledger, os.path.join(work, "checkpoint")))
    return FS.read_landed_lines(spark, ledger)


def ingest_feed_hourly(spark: SparkSession, base: str) -> DataFrame:
    return ingest_feed(spark, base, "main")


def ingest_feed_sampled(spark: SparkSession, base: str) -> DataFrame:
    return ingest_feed(spark, base, "sample")


def unique_feed_tweets(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """A stored table with one row per tweet of the feed, however often a line is delivered."""
    work = work or job_dir(spark, "unique_tweets")
    table = os.path.join(work, "table")
    _run(LT.start_unique_tweets(_feed_stream(spark, base), table, os.path.join(work, "checkpoint")))
    return LT.read_unique_tweets(spark, table)


def live_team_mentions(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each team's mentions in the feed, counted while it arrives."""
    work = work or job_dir(spark, "team_mentions")
    counts = os.path.join(work, "counts")
    _run(LT.start_team_mentions(_feed_stream(spark, base), tables.team_list(spark, base), counts,
                                os.path.join(work, "board"), os.path.join(work, "checkpoint")))
    return LT.team_mentions(spark, counts)


def late_data_recount_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    ensure_utc(spark)
    work = work or job_dir(spark, "late_recount")
    deltas = os.path.join(work, "deltas")
    _run(FS.start_late_recount(_feed_stream(spark, base), deltas, os.path.join(work, "checkpoint")))
    return FS.hourly_totals(spark, deltas)


def feed_snapshot_run(spark: SparkSession, base: str, run_hour: int = 2027020800, threshold: int = 3,
                      list_name: str = "main", work: str | None = None) -> DataFrame:
    """The hourly job kept incrementally: land new feed lines that match the keyword list and
    record their (hour, tag) count deltas in the same streaming pass, then total the
    deltas up to ``run_hour`` and store that run's snapshot.

    A scheduled run only reads lines that arrived since the previous one; a late
    tweet lands in its own hour and counts from the next run on.
    """
    ensure_utc(spark)
    work = work or job_dir(spark, "feed_snapshots")
    deltas = os.path.join(work, "deltas")
    keywords = tables.track_list(spark, base, list_name)
    _run(FS.start_ingest(_feed_stream(spark, base), keywords, os.path.join(work, "landing"),
                         os.path.join(work, "ledger"), os.path.join(work, "checkpoint"), deltas_root=deltas))
    run_ts = str(run_hour)
    store = os.path.join(work, "snapshots")
    write_snapshot(FS.snapshot_from_deltas(spark, deltas, run_hour, threshold), store, run_ts)
    return read_snapshots(spark, store).where(F.col("run_ts") == run_ts)


def closed_hours_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    ensure_utc(spark)
    work = work or job_dir(spark, "closed_hours")
    closed = os.path.join(work, "closed")
    _run(FS.start_closed_hours(_feed_stream(spark, base), os.path.join(work, "seen"), closed,
                               os.path.join(work, "checkpoint")))
    return FS.closed_hours_so_far(spark, closed)


def windowed_hashtag_stream(spark: SparkSession, base: str, lateness: str = "2 hours",
                            work: str | None = None) -> DataFrame:
    ensure_utc(spark)
    work = work or job_dir(spark, "windowed_counts")
    out = os.path.join(work, "counts")
    _run(FS.start_windowed_counts(_feed_stream(spark, base), out, os.path.join(work, "checkpoint"),
                                  lateness))
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, hashtag string, counter bigint").parquet(out) \
        .where(F.col("counter").isNotNull())


# SQL statements (DuckDB dialect) of the final result of each stream over the whole feed.

# Feed tweets: JSON objects with a top-level id and a valid creation time.
_FEED_TWEETS_SQL = """
    SELECT seq_no, value, ts,
           CAST(strftime(timezone('UTC', ts) + INTERVAL 1 HOUR, '%Y%m%d%H') AS INTEGER) AS datehour
    FROM (
        SELECT seq_no, value,
               CASE WHEN regexp_full_match(json_extract_string(doc, '$.created_at'),
                                           '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) .*')
                    THEN try_strptime(json_extract_string(doc, '$.created_at'), '%a %b %d %H:%M:%S %z %Y')
               END AS ts
        FROM (SELECT seq_no, value, CASE WHEN json_valid(value) THEN value ELSE 'null' END AS doc
              FROM feed_lines)
        WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.id') <> 'NULL')
    WHERE ts IS NOT NULL
"""

LATE_RECOUNT_SQL = f"""
WITH ok AS (
    SELECT datehour, value FROM ({_FEED_TWEETS_SQL})
    WHERE json_type(value, '$.entities') = 'OBJECT' AND json_type(value, '$.entities.urls') = 'ARRAY'
      AND json_type(value, '$.entities.user_mentions') = 'ARRAY'
      AND json_type(value, '$.entities.hashtags') = 'ARRAY'),
occ AS (SELECT datehour, unnest(json_extract_string(value, '$.entities.hashtags[*].text')) AS hashtag FROM ok)
SELECT datehour, hashtag, count(*)::BIGINT AS counter FROM occ
WHERE hashtag IS NOT NULL AND hashtag <> '' GROUP BY datehour, hashtag
"""


CLOSED_HOURS_STREAM_SQL = f"""
WITH h AS (SELECT DISTINCT datehour FROM ({_FEED_TWEETS_SQL}))
SELECT datehour FROM h WHERE datehour < (SELECT max(datehour) FROM h)
"""

MAIN_LIST_INGEST_SQL = rf"""
WITH entries AS (
    SELECT DISTINCT lower(trim(e)) AS entry
    FROM (SELECT unnest(string_split(keywords, ',')) AS e FROM track_lists WHERE list_name = 'main')
    WHERE trim(e) <> ''),
words AS (SELECT entry, unnest(string_split_regex(entry, '\s+')) AS w FROM entries),
toks AS (
    SELECT seq_no, datehour, value,
           list_transform(regexp_extract_all(json_extract_string(value, '$.text'), '[\p{{L}}\p{{Nd}}_]+'),
                          lambda x: lower(x)) AS tokens
    FROM ({_FEED_TWEETS_SQL}))
SELECT seq_no, datehour, value FROM toks t
WHERE tokens IS NOT NULL AND EXISTS (
    SELECT 1 FROM entries e
    WHERE NOT EXISTS (SELECT 1 FROM words w WHERE w.entry = e.entry AND NOT list_contains(t.tokens, w.w)))
"""

MAIN_LIST_SNAPSHOT_SQL = f"""
WITH landed AS ({MAIN_LIST_INGEST_SQL}),
ok AS (
    SELECT datehour, value FROM landed
    WHERE json_type(value, '$.entities') = 'OBJECT' AND json_type(value, '$.entities.urls') = 'ARRAY'
      AND json_type(value, '$.entities.user_mentions') = 'ARRAY'
      AND json_type(value, '$.entities.hashtags') = 'ARRAY'),
occ AS (SELECT datehour, unnest(json_extract_string(value, '$.entities.hashtags[*].text')) AS hashtag FROM ok)
SELECT hashtag, count(*)::BIGINT AS counter, '2027020800' AS run_ts FROM occ
WHERE hashtag IS NOT NULL AND hashtag <> '' AND datehour <= 2027020800
GROUP BY hashtag HAVING count(*) >= 3
"""
