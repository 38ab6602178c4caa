"""Who takes part: distinct authors over any span of hours, and how widely a tag is carried."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagpulse.functions.time import epoch_hour, parse_created_at
from tagpulse.operators.hashtags import hashtag_occurrences

SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8%


def hourly_author_sketches(tweets: DataFrame) -> DataFrame:
    """(datehour, authors): a mergeable summary of each hour's authors, at most 16 KB whatever their number."""
    return (tweets.where(F.col("datehour").isNotNull()).groupBy("datehour")
            .agg(F.hll_sketch_agg(F.col("user.screen_name"), SKETCH_BITS).alias("authors")))


def audience_reach(sketches: DataFrame, **spans: int | None) -> DataFrame:
    """Estimated distinct authors at every hour over spans of so many clock hours up to it (None: all hours so far).

    Reads hourly summaries alone. The windows run over one row per hour.
    """
    def estimate(hours: int | None):
        first = Window.unboundedPreceding if hours is None else 1 - hours
        window = Window.orderBy("hour").rangeBetween(first, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("authors").over(window))

    return sketches.withColumn("hour", epoch_hour(F.col("datehour"))).select(
        "datehour", *(estimate(hours).alias(name) for name, hours in spans.items()))


def hashtag_bursts(tweets: DataFrame, pause_seconds: int = 7200) -> DataFrame:
    """Each tag's runs of uses without a pause of ``pause_seconds`` or more: (hashtag, burst_start, burst_end, n_uses).

    Uses are counted per second first, so a tag that fills a third of the feed is a bounded
    number of rows when its sessions are put together.
    """
    uses = (hashtag_occurrences(tweets.withColumn("event_time", parse_created_at(F.col("created_at"))).where("event_time is not null"), "event_time")
            .groupBy("hashtag", "event_time").agg(F.count(F.lit(1)).alias("n")))
    gap = f"{pause_seconds * 1_000_000 - 1} microseconds"  # sessions that just touch would be joined
    return (uses.groupBy("hashtag", F.session_window("event_time", gap))
            .agg(F.min("event_time").alias("burst_start"), F.max("event_time").alias("burst_end"), F.sum("n").alias("n_uses"))
            .drop("session_window"))


def hashtag_author_spread(tweets: DataFrame) -> DataFrame:
    """Per tag: uses, different known authors, and the busiest author's share of all uses.

    Uses are counted per tag and author first, so a flood from one account is one row per task.
    """
    uses = (hashtag_occurrences(tweets.withColumn("author", F.col("user.screen_name")), "author")
            .groupBy("hashtag", "author").agg(F.count(F.lit(1)).alias("n")))
    known = F.when(F.col("author").isNotNull(), F.col("n"))
    return uses.groupBy("hashtag").agg(
        F.sum("n").alias("n_uses"), F.count("author").alias("n_authors"), (F.coalesce(F.max(known), F.lit(0)) / F.sum("n")).alias("top_share"))
