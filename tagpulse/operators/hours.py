"""Hour-level views of landed tweets: completeness of hours, hourly volumes, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagpulse.functions.text import is_blank_list, matches_keywords
from tagpulse.functions.time import datehour_plus, parse_created_at

# Sampling works on a stable hash of the id, in units of 1/10,000.
SAMPLE_BUCKETS = 10_000


def landed_hours(tweets: DataFrame) -> DataFrame:
    """Distinct hour keys present; bounded by the length of the time span."""
    return tweets.select("datehour").where(F.col("datehour").isNotNull()).distinct()


def closed_hours(tweets: DataFrame) -> DataFrame:
    """Hours with a later hour present: every hour but the last is closed, gaps notwithstanding."""
    hours = landed_hours(tweets)
    last = tweets.agg(F.max("datehour")).first()[0]
    return hours.where(F.col("datehour") < F.lit(last))


def ready_hours(tweets: DataFrame) -> DataFrame:
    """Hours whose very next hour is also present (the strict next-folder rule)."""
    hours = landed_hours(tweets)
    following = hours.select(F.col("datehour").alias("_next"))
    return hours.join(following, datehour_plus(hours["datehour"], 1) == following["_next"], "left_semi")


def hourly_tweet_counts(tweets: DataFrame) -> DataFrame:
    """Tweets per one-hour tumbling window of event time (windows aligned to UTC hours)."""
    timed = tweets.select(parse_created_at(F.col("created_at")).alias("event_time")) \
        .where(F.col("event_time").isNotNull())
    return (
        timed.groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_tweets"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_tweets")
    )


def approx_distinct_authors(tweets: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct author names per hour (mergeable partial sketches)."""
    return (
        tweets.select("datehour", F.col("user.screen_name").alias("author"))
        .where(F.col("author").isNotNull())
        .groupBy("datehour").agg(F.approx_count_distinct("author", rsd).cast("bigint").alias("authors_est"))
    )


def keyword_filter(df: DataFrame, keywords: str | None, text_col: str = "text") -> DataFrame:
    """Rows whose text matches the keyword list (case-insensitive whole tokens)."""
    return df.where(matches_keywords(F.col(text_col), keywords))


def in_sample(id_col, rate: float = 0.01):
    """Stable membership by id alone: all copies of an id go together and reruns agree."""
    cut = int(round(rate * SAMPLE_BUCKETS))
    return F.pmod(F.xxhash64(id_col), F.lit(SAMPLE_BUCKETS)) < cut


def sample_posts(df: DataFrame, rate: float = 0.01) -> DataFrame:
    return df.where(in_sample(F.col("id"), rate))


def select_posts(df: DataFrame, keywords: str | None, rate: float = 0.01) -> DataFrame:
    """The feed's rule: filter by the keyword list, or sample when the list is blank."""
    return sample_posts(df, rate) if is_blank_list(keywords) else keyword_filter(df, keywords)
