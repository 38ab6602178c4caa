"""Estimates against exact answers, and the sample against its stated tolerance."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tagpulse.operators.hashtags import approx_top_hashtags, hashtag_counts
from tagpulse.operators.hours import approx_distinct_authors, sample_posts
from tagpulse.sources import tables


def _check_frequent(tweets):
    exact = {r["hashtag"]: r["counter"] for r in hashtag_counts(tweets, 1).collect()}
    total = sum(exact.values())
    est = {r["hashtag"]: r["est_counter"] for r in approx_top_hashtags(tweets).collect()}
    assert len(est) <= 20 and all(abs(exact[t] - c) <= total / 1000 for t, c in est.items())
    assert {t for t, c in exact.items() if c > total / 20} <= set(est)
    assert all(exact[t] >= total / 100 for t in est)
    return len(exact)


def test_frequent_tags_within_bounds(spark, medium):
    assert _check_frequent(tables.tweets(spark, medium, ["id", "datehour", "entities"])) > 0


def test_frequent_tags_among_many_rare_ones(spark):
    # Twice as many distinct tags as the summary tracks, and three frequent ones.
    tags = spark.range(120_000).select(F.when(F.col("id") % 6 < 3, F.concat(F.lit("hot"), F.col("id") % 3))
                                       .otherwise(F.concat(F.lit("rare"), F.col("id") % 40_000)).alias("text"))
    tweets = tags.select(F.struct(F.array(F.struct("text")).alias("hashtags")).alias("entities"))
    assert _check_frequent(tweets) > 10_000


def test_distinct_authors_within_ten_percent(spark, medium):
    tweets = tables.tweets(spark, medium, ["datehour", "user"])
    est = {r["datehour"]: r["authors_est"] for r in approx_distinct_authors(tweets).collect()}
    exact = {r["datehour"]: r["n"] for r in tweets.where(F.col("user.screen_name").isNotNull())
             .groupBy("datehour").agg(F.count_distinct("user.screen_name").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for hour, n in exact.items():
        assert abs(est[hour] - n) <= (2 if n < 20 else 0.1 * n)


def test_sample_is_about_one_percent_and_keeps_copies_together(spark, medium):
    tweets = tables.tweets(spark, medium, ["id", "datehour"])
    kept = sample_posts(tweets, 0.01)
    n = tweets.select("id").distinct().count()
    k = kept.select("id").distinct().count()
    assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 5
    kept_ids = kept.select("id").distinct()
    assert tweets.join(kept_ids, "id").count() == kept.count()
