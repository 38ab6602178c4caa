"""Team attribution: which hashtags name which team, and how teams rank by mentions.

A team's synonyms are nicknames used as hashtags. A tag names a team when its
lower-case form equals one of the team's trimmed, lower-cased synonyms; a tag
shared by two teams counts for both.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from tagpulse.functions.text import split_nonempty, strip_blanks
from tagpulse.operators.hashtags import hashtag_occurrences
from tagpulse.operators.ordering import with_position
from tagpulse.operators.snapshots import hourly_runs, latest_run_label, latest_write_per_run

TEAM_LIST_COLUMNS = ["team_name", "rank", "division", "synonyms"]


def load_teams(team_list: DataFrame) -> DataFrame:
    """The teams table: ids by name order, synonym arrays (pieces unchanged), empty forecast."""
    teams = team_list.select(
        "team_name", "rank",
        F.col("division"),
        F.lit(None).cast("string").alias("forecast"),
        split_nonempty(F.col("synonyms"), ";").alias("synonyms"),
    )
    return (
        with_position(teams, [F.col("team_name").asc()], "id")
        .select("team_name", "rank", F.col("id").cast("int").alias("id"), "division", "forecast", "synonyms")
    )


def team_synonyms(team_list: DataFrame) -> DataFrame:
    """(team_name, synonym) pairs: split on ';', trimmed, lower-cased, empties dropped, each once.

    Repeats are removed within each team's row (no shuffle); team names are unique.
    """
    cleaned = F.filter(
        F.array_distinct(F.transform(F.split(F.col("synonyms"), ";"), lambda p: F.lower(strip_blanks(p)))),
        lambda p: p != "")
    return team_list.select("team_name", F.explode(cleaned).alias("synonym"))


def _match(df: DataFrame, synonyms: DataFrame) -> DataFrame:
    return df.join(synonyms, F.lower(df["hashtag"]) == synonyms["synonym"]).drop("synonym")


def team_tag_matches(tweets: DataFrame, team_list: DataFrame) -> DataFrame:
    """Each tag's whole-table count attributed to every team listing it.

    Occurrences are matched before they are counted, so only team tags are shuffled.
    """
    return (_match(hashtag_occurrences(tweets), team_synonyms(team_list))
            .groupBy("team_name", "hashtag").agg(F.count(F.lit(1)).alias("counter")))


def team_mentions_by_hour(tweets: DataFrame, team_list: DataFrame) -> DataFrame:
    """Per landed hour, tag uses naming each team (filtered map-side before the shuffle)."""
    occ = hashtag_occurrences(tweets, "datehour")
    return (
        _match(occ, team_synonyms(team_list))
        .groupBy("datehour", "team_name").agg(F.count(F.lit(1)).alias("mentions"))
    )


def team_rivalries(tweets: DataFrame, team_list: DataFrame) -> DataFrame:
    """Per landed hour, the two teams that most tweets name together; teams that tie for the most all appear.

    A tweet names two teams together when it holds a nickname of each that the other doesn't list.
    Only tags that name a team are shuffled, and a tweet's pairs are formed from its own few tags.
    """
    tags = F.array_distinct(F.transform("entities.hashtags.text", F.lower))
    # Tweets are numbered before their tags are listed: one number per tweet, not per tag.
    numbered = tweets.select("datehour", tags.alias("tags"), F.monotonically_increasing_id().alias("tweet"))
    named = (_match(numbered.select("datehour", "tweet", F.explode("tags").alias("hashtag")), team_synonyms(team_list))
             .groupBy("datehour", "tweet").agg(F.collect_list(F.struct("team_name", F.lower("hashtag").alias("tag"))).alias("named"))
             .withColumn("teams", F.array_sort(F.array_distinct("named.team_name"))).where(F.size("teams") > 1))
    pairs = (named.select("datehour", "named", "teams", F.posexplode("teams").alias("place", "team_a"))
             .select("datehour", "named", "team_a", F.explode(F.expr("slice(teams, place + 2, size(teams))")).alias("team_b")))
    of = lambda team: F.transform(F.filter("named", lambda n: n["team_name"] == F.col(team)), lambda n: n["tag"])
    alone = lambda one, other: F.size(F.array_except(of(one), of(other))) > 0
    counted = (pairs.where(alone("team_a", "team_b") & alone("team_b", "team_a"))
               .groupBy("datehour", "team_a", "team_b").agg(F.count(F.lit(1)).alias("n_posts")))
    place = F.rank().over(Window.partitionBy("datehour").orderBy(F.desc("n_posts")))
    return counted.withColumn("place", place).where("place = 1").drop("place")


def _run_mentions(rows: DataFrame, team_list: DataFrame) -> DataFrame:
    """Sum of matching counters per (run_ts, team) from deduplicated snapshot rows."""
    rows = rows.where(F.col("hashtag") != "").withColumn("counter", F.coalesce("counter", F.lit(0)))
    return (
        _match(rows, team_synonyms(team_list))
        .groupBy("run_ts", "team_name").agg(F.sum("counter").alias("mentions"))
    )


def team_ranking(snapshots: DataFrame, team_list: DataFrame, run_ts: str | None = None) -> DataFrame:
    """Teams ranked by mentions in one hourly run (the latest unless ``run_ts`` is given).

    Ties share a rank; unmentioned teams get 0. Passing the run label lets the
    run filter reach the snapshot scan.
    """
    if run_ts is None:
        run_ts = latest_run_label(snapshots).first()["latest_run"]
    latest = latest_write_per_run(hourly_runs(snapshots).where(F.col("run_ts") == run_ts))
    sums = _run_mentions(latest, team_list).drop("run_ts")
    totals = (
        team_list.select("team_name").join(sums, "team_name", "left")
        .select("team_name", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"))
    )
    # One row per team of the league: a single ranking window is bounded.
    ranked = totals.withColumn("rank", F.rank().over(Window.orderBy(F.col("mentions").desc())).cast("int"))
    return ranked.withColumn("run_ts", F.lit(run_ts).cast("string"))


def team_rank_history(snapshots: DataFrame, team_list: DataFrame) -> DataFrame:
    """Every team's mentions and rank in every hourly run.

    The output is, by definition, one row per (run, team): each run is expanded
    over the league's team names.
    """
    rows = latest_write_per_run(hourly_runs(snapshots))
    runs = hourly_runs(snapshots).select("run_ts").distinct()
    sums = _run_mentions(rows, team_list)
    names = sorted(r["team_name"] for r in team_list.select("team_name").collect())  # one row per team of the league
    grid = runs.select("run_ts", F.explode(F.lit(names).cast("array<string>")).alias("team_name"))
    per_run = Window.partitionBy("run_ts").orderBy(F.col("mentions").desc())
    return (
        grid.join(sums, ["run_ts", "team_name"], "left")
        .select("run_ts", "team_name", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"))
        .withColumn("rank", F.rank().over(per_run).cast("int"))
    )


def synonym_counts(team_list: DataFrame) -> DataFrame:
    """How many teams list each synonym piece (pieces unchanged, empties dropped)."""
    return (
        team_list.select(F.explode(split_nonempty(F.col("synonyms"), ";")).alias("synonym"))
        .groupBy("synonym").agg(F.count(F.lit(1)).alias("counter"))
    )


def team_record_counts(team_list: DataFrame) -> DataFrame:
    """Rows per identical full team record."""
    return team_list.groupBy(*TEAM_LIST_COLUMNS).agg(F.count(F.lit(1)).alias("counter"))


def team_records_by_count(team_list: DataFrame) -> DataFrame:
    """Record groups ordered by count, then name, division and synonyms."""
    counts = team_record_counts(team_list)
    order = [F.col("counter").asc(), F.col("team_name").asc(), F.col("division").asc(),
             F.col("synonyms").asc(), F.col("rank").asc()]
    return with_position(counts, order).select("position", "team_name", "counter")


def team_count(team_list: DataFrame) -> DataFrame:
    return team_list.agg(F.count(F.lit(1)).alias("n"))


def mention_forecast(snapshots: DataFrame, team_list: DataFrame, half_life: float = 12.0) -> DataFrame:
    """Forecast each team's mentions for the next hourly run from all its runs.

    Mentions per run are cumulative, so the forecast extends a least-squares line
    through the team's runs by one run. Every run counts, with half the weight for
    each ``half_life`` runs of age. With a single run the forecast is that run's
    value. The forecast is also rendered as text for the teams table.
    """
    history = team_rank_history(snapshots, team_list)
    by_team = Window.partitionBy("team_name").orderBy(F.col("run_ts").desc())
    recent = (
        history.withColumn("_x", -F.row_number().over(by_team).cast("double"))
        .withColumn("_y", F.col("mentions").cast("double"))
        .withColumn("_w", F.pow(F.lit(0.5), (-F.col("_x") - 1) / half_life))
    )
    total = lambda *factors: F.sum(reduce(operator.mul, map(F.col, factors)))
    w, wx, wy = total("_w"), total("_w", "_x"), total("_w", "_y")
    spread = w * total("_w", "_x", "_x") - wx * wx
    slope = F.when(F.count(F.lit(1)) > 1, (w * total("_w", "_x", "_y") - wx * wy) / spread)
    fit = recent.groupBy("team_name").agg(
        slope.alias("slope"),
        ((wy - slope * wx) / w).alias("intercept"),
        F.max_by("mentions", "run_ts").alias("last_mentions"),
        F.max("run_ts").alias("last_run"),
        F.count(F.lit(1)).alias("runs_used"),
    )
    # The next run is x = 0 on the axis where the latest run is x = -1.
    predicted = F.when(F.col("slope").isNull(), F.col("last_mentions").cast("double")) \
        .otherwise(F.col("intercept"))
    forecast = F.greatest(F.round(predicted), F.col("last_mentions").cast("double")).cast("bigint")
    teams = load_teams(team_list)
    return (
        teams.drop("forecast").join(fit, "team_name", "left")
        .select(
            "team_name", "rank", "id", "division",
            forecast.cast("string").alias("forecast"),
            "synonyms", "last_run", "last_mentions", "runs_used",
            forecast.alias("forecast_mentions"),
        )
    )
