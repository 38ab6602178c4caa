"""Hashtag jobs over the landed tweets table.

Each job takes the session and the folder holding the input tables (``base``)
and returns a DataFrame; jobs that store results write them under a fresh
folder of the session's shared checkpoint root and return the stored rows
(read back, or recomputed from the same plan where reading back thousands of
run folders costs more).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.operators import hashtags as H
from tagpulse.operators import hours as HR
from tagpulse.session import checkpoint_root, ensure_utc, job_dir
from tagpulse.sources import tables
from tagpulse.sources.snapshots import read_snapshots, write_snapshot, write_snapshot_series

TAG_COLUMNS = ["id", "datehour", "entities"]


def _tags(spark: SparkSession, base: str) -> DataFrame:
    return tables.tweets(spark, base, TAG_COLUMNS)


def hashtag_counter_run(spark: SparkSession, base: str, run_ts: str = "2027021500",
                        threshold: int = 1, store: str | None = None) -> DataFrame:
    """Count every tag occurrence over the whole table and store the counts under ``run_ts``."""
    store = store or job_dir(spark, "hashtag_snapshots")
    counts = H.hashtag_counts(_tags(spark, base), threshold)
    write_snapshot(counts, store, run_ts)
    return read_snapshots(spark, store).where(F.col("run_ts") == run_ts)


def hourly_snapshot_run(spark: SparkSession, base: str, run_hour: int = 2027020800,
                        threshold: int = 3, store: str | None = None, table: str | None = None) -> DataFrame:
    """The hourly job: count over all hours up to ``run_hour`` and store that run's snapshot.

    ``table`` names a catalog table partitioned by ``datehour`` (the landed
    hours attached so far); without it the stored tweets table is read. The
    hour bound is a filter on the partition key, so later hours are skipped at
    the scan (partition pruning, or row-group pruning for a plain file).
    """
    store = store or job_dir(spark, "hashtag_snapshots")
    run_ts = str(run_hour)
    source = spark.table(table).select(*TAG_COLUMNS) if table else _tags(spark, base)
    landed = source.where(F.col("datehour") <= run_hour)
    write_snapshot(H.hashtag_counts(landed, threshold), store, run_ts)
    return read_snapshots(spark, store).where(F.col("run_ts") == run_ts)


def cumulative_snapshots(spark: SparkSession, base: str, threshold: int = 3,
                         store: str | None = None) -> DataFrame:
    """Rebuild the whole snapshot series: for every landed hour, running totals up to it."""
    store = store or job_dir(spark, "hashtag_snapshots")
    # The tweets are read once, into a small table of counts per hour and tag. The rows returned
    # are derived from it again: one folder per run takes longer to list and read back. Only the
    # stored rows need to be gathered by run.
    checkpoint_root(spark)
    hour_tags = H.hour_tag_counts(_tags(spark, base)).checkpoint()
    write_snapshot_series(H.cumulative_snapshots(hour_tags, threshold), store, gather=False)
    return H.cumulative_snapshots(hour_tags, threshold, by_run=False)


def explode_hashtags(spark: SparkSession, base: str) -> DataFrame:
    return H.explode_hashtags(_tags(spark, base))


def hourly_hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    return H.hourly_hashtag_counts(_tags(spark, base))


def untagged_post_count(spark: SparkSession, base: str) -> DataFrame:
    return H.untagged_post_count(tables.tweets(spark, base, ["entities"]))


def hashtag_surges(spark: SparkSession, base: str, window_hours: int = 24) -> DataFrame:
    """Hourly tag uses against each tag's trailing average, to spot surges during games."""
    return H.hashtag_surges(_tags(spark, base), window_hours)


def approx_top_hashtags(spark: SparkSession, base: str) -> DataFrame:
    return H.approx_top_hashtags(_tags(spark, base))


def closed_hours(spark: SparkSession, base: str) -> DataFrame:
    return HR.closed_hours(tables.tweets(spark, base, ["datehour"]))


def ready_hours(spark: SparkSession, base: str) -> DataFrame:
    return HR.ready_hours(tables.tweets(spark, base, ["datehour"]))


def hourly_tweet_counts(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return HR.hourly_tweet_counts(tables.tweets(spark, base, ["created_at"]))


def approx_distinct_authors_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return HR.approx_distinct_authors(tables.tweets(spark, base, ["datehour", "user"]))


def keyword_matches(spark: SparkSession, base: str, list_name: str = "night") -> DataFrame:
    keywords = tables.track_list(spark, base, list_name)
    return HR.keyword_filter(tables.tweets(spark, base, ["id", "datehour", "text"]), keywords) \
        .select("id", "datehour")


def sample_posts(spark: SparkSession, base: str, list_name: str = "sample", rate: float = 0.01) -> DataFrame:
    keywords = tables.track_list(spark, base, list_name)
    return HR.select_posts(tables.tweets(spark, base, ["id", "datehour", "text"]), keywords, rate) \
        .select("id", "datehour")


# SQL statements (DuckDB dialect, input tables as views) of what the jobs above return.

# Tag occurrences: every non-null, non-empty element text of entities.hashtags.
_OCCURRENCES_SQL = """
    SELECT id, datehour, h.text AS hashtag
    FROM (SELECT id, datehour, unnest(entities.hashtags) AS h FROM tweets)
    WHERE h.text IS NOT NULL AND h.text <> ''
"""

HASHTAG_COUNTS_RUN_SQL = f"""
SELECT hashtag, count(*)::BIGINT AS counter, '2027021500' AS run_ts
FROM ({_OCCURRENCES_SQL}) GROUP BY hashtag
"""

HASHTAG_COUNTS_UP_TO_RUN_SQL = f"""
SELECT hashtag, count(*)::BIGINT AS counter, '2027020800' AS run_ts
FROM ({_OCCURRENCES_SQL}) WHERE datehour <= 2027020800
GROUP BY hashtag HAVING count(*) >= 3
"""

CUMULATIVE_SNAPSHOTS_SQL = f"""
WITH hourly AS (
    SELECT datehour, hashtag, count(*) AS c FROM ({_OCCURRENCES_SQL}) GROUP BY datehour, hashtag),
runs AS (SELECT DISTINCT datehour AS run FROM tweets)
SELECT CAST(r.run AS VARCHAR) AS run_ts, h.hashtag, sum(h.c)::BIGINT AS counter
FROM runs r JOIN hourly h ON h.datehour <= r.run
GROUP BY r.run, h.hashtag HAVING sum(h.c) >= 3
"""

HASHTAG_SURGES_SQL = f"""
WITH hourly AS (
    SELECT datehour, hashtag, count(*) AS uses,
           (epoch(strptime(CAST(datehour AS VARCHAR), '%Y%m%d%H')) // 3600)::BIGINT AS h
    FROM ({_OCCURRENCES_SQL}) GROUP BY datehour, hashtag)
SELECT datehour, hashtag, uses::BIGINT AS uses,
       coalesce(sum(uses) OVER (PARTITION BY hashtag ORDER BY h RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0)
           / 24.0 AS trailing_avg,
       CASE WHEN coalesce(sum(uses) OVER (PARTITION BY hashtag ORDER BY h
                                          RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) > 0
            THEN uses / (sum(uses) OVER (PARTITION BY hashtag ORDER BY h
                                         RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) / 24.0) END AS ratio
FROM hourly
"""

EXPLODED_HASHTAGS_SQL = """
SELECT id, datehour, (generate_subscripts(entities.hashtags, 1) - 1)::INTEGER AS pos,
       unnest(entities.hashtags).text AS hashtag
FROM tweets
"""

HOURLY_HASHTAG_COUNTS_SQL = f"""
SELECT datehour, hashtag, count(*)::BIGINT AS counter FROM ({_OCCURRENCES_SQL}) GROUP BY datehour, hashtag
"""

UNTAGGED_POST_COUNT_SQL = """
SELECT (count(*) FILTER (WHERE entities IS NOT NULL AND entities.hashtags IS NOT NULL
                         AND len(entities.hashtags) = 0))::BIGINT AS counter
FROM tweets
"""

CLOSED_HOURS_SQL = """
SELECT DISTINCT datehour FROM tweets WHERE datehour < (SELECT max(datehour) FROM tweets)
"""

READY_HOURS_SQL = """
WITH h AS (SELECT DISTINCT datehour FROM tweets)
SELECT datehour FROM h
WHERE CAST(strftime(strptime(CAST(datehour AS VARCHAR), '%Y%m%d%H') + INTERVAL 1 HOUR, '%Y%m%d%H') AS INTEGER)
      IN (SELECT datehour FROM h)
"""

HOURLY_TWEET_COUNTS_SQL = """
WITH t AS (
    SELECT timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS ts FROM tweets
    WHERE regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9:]{8} [+-][0-9]{4} [0-9]{4}'))
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS n_tweets
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

# Night-list keyword match: every word of some entry equals a lower-cased token of the text.
KEYWORD_MATCHES_SQL = r"""
WITH entries AS (
    SELECT DISTINCT lower(trim(e)) AS entry
    FROM (SELECT unnest(string_split(keywords, ',')) AS e FROM track_lists WHERE list_name = 'night')
    WHERE trim(e) <> ''),
words AS (SELECT entry, unnest(string_split_regex(entry, '\s+')) AS w FROM entries),
toks AS (
    SELECT id, datehour,
           list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda x: lower(x)) AS tokens
    FROM tweets WHERE text IS NOT NULL)
SELECT id, datehour FROM toks t
WHERE EXISTS (
    SELECT 1 FROM entries e
    WHERE NOT EXISTS (SELECT 1 FROM words w WHERE w.entry = e.entry AND NOT list_contains(t.tokens, w.w)))
"""
