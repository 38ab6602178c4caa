"""Hashtag occurrence counting: whole-table, per hour, untagged posts, cumulative runs.

Counting is one partial aggregate per input partition, one shuffle on the tag and
a final aggregate. A hot tag (the final's own tag may be a third of all uses) is
collapsed to one row per partition before the shuffle, so skew never reaches a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tagpulse.functions.time import epoch_hour



def explode_hashtags(tweets: DataFrame) -> DataFrame:
    """One row per element of ``entities.hashtags``: id, datehour, pos, hashtag (text unchanged)."""
    return tweets.select(
        "id", "datehour",
        F.posexplode(F.col("entities.hashtags.text")).alias("pos", "hashtag"),
    )


def hashtag_occurrences(tweets: DataFrame, *keep: str) -> DataFrame:
    """Countable occurrences: non-null, non-empty tag texts; every element and every row counts."""
    return (
        tweets.select(*keep, F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
        .where(F.col("hashtag").isNotNull() & (F.col("hashtag") != ""))
    )


def hashtag_counts(tweets: DataFrame, threshold: int = 1) -> DataFrame:
    """Occurrences per exact tag text, keeping counts of at least ``threshold``."""
    return (
        hashtag_occurrences(tweets)
        .groupBy("hashtag").agg(F.count(F.lit(1)).alias("counter"))
        .where(F.col("counter") >= threshold)
    )


def hourly_hashtag_counts(tweets: DataFrame) -> DataFrame:
    """Occurrences per (datehour, tag)."""
    return (
        hashtag_occurrences(tweets, "datehour")
        .groupBy("datehour", "hashtag").agg(F.count(F.lit(1)).alias("counter"))
    )


def untagged_post_count(tweets: DataFrame) -> DataFrame:
    """Rows whose entities is present and whose hashtag array is empty."""
    hashtags = F.col("entities.hashtags")
    return tweets.agg(
        F.count_if(F.col("entities").isNotNull() & hashtags.isNotNull() & (F.size(hashtags) == 0))
        .cast("bigint").alias("counter"))


def approx_top_hashtags(tweets: DataFrame, report: int = 20, tracked: int = 10_000) -> DataFrame:
    """At most ``report`` tags that make up over a fiftieth of all uses, with estimated counts.

    One mergeable summary of ``tracked`` counters per task, whatever the number of tags.
    """
    top = hashtag_occurrences(tweets).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(hashtag, {int(report)}, {int(tracked)})").alias("top"))
    return (top.select("n", F.inline("top")).where(F.col("count") * 50 > F.col("n"))
            .select(F.col("item").alias("hashtag"), F.col("count").cast("bigint").alias("est_counter")))


def hour_tag_counts(tweets: DataFrame) -> DataFrame:
    """(datehour, hashtag, counter) with one more row, of a null tag, for every hour that has tweets."""
    rows = tweets.where(F.col("datehour").isNotNull()).select(
        "datehour", F.explode(F.concat(
            F.array(F.lit(None).cast("string")), F.coalesce("entities.hashtags.text", F.array().cast("array<string>")))).alias("hashtag"))
    return rows.where(F.col("hashtag").isNull() | (F.col("hashtag") != "")).groupBy("datehour", "hashtag").agg(
        F.count(F.lit(1)).alias("counter"))


def cumulative_snapshots(hour_tags: DataFrame, threshold: int = 3, block: int = 12, by_run: bool = True) -> DataFrame:
    """Running tag totals for every run, a run being each hour that has tweets.

    Takes the rows of ``hour_tag_counts``, best stored beforehand: they are read more
    than once. Work is proportional to the output: a running sum per tag gives the total
    from each hour the tag was used; each total is then carried over the run hours up to
    the tag's next use. Hours are stepped as integers (hours since the epoch) and the run
    labels come from the run table, which has one row per hour with data (bounded by the
    time span).

    With ``by_run``, all rows of a run come from one partition, ready to be stored: totals are
    shuffled once per ``block`` hours that they hold for, and repeated for each hour only after
    that. Without, each total is shuffled only once, however long it holds.
    """
    runs = (
        hour_tags.where(F.col("hashtag").isNull())
        .select(epoch_hour(F.col("datehour")).alias("run_hour"),
                F.col("datehour").cast("string").alias("run_ts"))
    )
    last_hour, n_runs = runs.agg(F.max("run_hour"), F.count(F.lit(1))).first()
    parts = n_runs // block + 2  # as many as the blocks of a series without gaps

    by_tag = Window.partitionBy("hashtag").orderBy("datehour")
    spans = (
        hour_tags.where(F.col("hashtag").isNotNull())
        .withColumn("total", F.sum("counter").over(by_tag.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_use", F.lead("datehour").over(by_tag))
        .where(F.col("total") >= threshold)
    )
    stop = F.coalesce(epoch_hour(F.col("next_use")) - 1, F.lit(last_hour).cast("long"))
    of_hour = lambda hour: F.floor(hour / block)
    totals = spans.select("hashtag", "total", epoch_hour(F.col("datehour")).alias("start"), stop.alias("stop"))
    if not by_run:
        totals = totals.repartition(parts, "hashtag", "start")
    # Cut to the block's hours before the shuffle: most totals then hold for the whole block, and compress well.
    held = totals.withColumn("block", F.explode(F.sequence(of_hour(F.col("start")), of_hour(F.col("stop"))))).select(
        "hashtag", "total", F.greatest("start", F.col("block") * block).alias("first"),
        F.least("stop", F.col("block") * block + (block - 1)).alias("last"))
    if by_run:
        held = held.repartitionById(parts, F.pmod(of_hour(F.col("first")), F.lit(parts)).cast("int"))
    hours = held.select("hashtag", "total", F.explode(F.sequence("first", "last")).alias("run_hour"))
    return hours.join(F.broadcast(runs), "run_hour").select("run_ts", "hashtag", F.col("total").alias("counter"))


def hashtag_surges(tweets: DataFrame, window_hours: int = 24) -> DataFrame:
    """Each (hour, tag) with uses, against the tag's average hourly uses over the preceding
    ``window_hours`` hours (quiet hours count as 0).

    ``ratio`` is uses over that average, null when the tag was not used in the window;
    a large ratio marks a sudden surge (a score, an upset, a halftime show). The window
    runs over per-hour counts of one tag, so it is bounded by the span, not by the data.
    """
    hourly = hourly_hashtag_counts(tweets).withColumn("_h", epoch_hour(F.col("datehour")))
    trailing = Window.partitionBy("hashtag").orderBy("_h").rangeBetween(-window_hours, -1)
    avg = F.coalesce(F.sum("counter").over(trailing), F.lit(0)) / F.lit(float(window_hours))
    return (
        hourly.withColumn("trailing_avg", avg)
        .select("datehour", "hashtag", F.col("counter").alias("uses"), "trailing_avg",
                F.when(F.col("trailing_avg") > 0, F.col("counter") / F.col("trailing_avg")).alias("ratio"))
    )
