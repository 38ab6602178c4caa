"""Team attribution, ranking and forecasting."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F

from tagpulse.operators import teams as TM
from tagpulse.operators.hashtags import hashtag_counts
from tagpulse.operators.snapshots import hourly_runs
from tagpulse.sources import tables
from tagpulse.sources.teams import read_team_file

from .golden import golden_posts, golden_teams


def _as_snapshot(counts, run_ts):
    return counts.select("hashtag", "counter", F.lit(run_ts).alias("run_ts"),
                         F.lit(datetime.datetime(2027, 1, 1)).alias("written_at"))


def test_golden_ranking_ties_and_unmentioned(spark):
    snaps = _as_snapshot(hashtag_counts(golden_posts(spark), 1), "2017020700")
    ranked = {r["team_name"]: (r["rank"], r["mentions"]) for r in TM.team_ranking(snaps, golden_teams(spark)).collect()}
    assert ranked == {"Copper Kites": (1, 2), "Velvet Oxen": (2, 1), "Paper Tigers": (2, 1), "Quiet Storks": (4, 0), "Night Bakers": (4, 0)}


def test_shared_synonym_counts_for_both_teams_once_each(spark):
    teams = spark.createDataFrame([("A", 0, "X", "blue; Blue ;sky"), ("B", 0, "Y", "blue")],
                                  "team_name string, rank int, division string, synonyms string")
    counts = spark.createDataFrame([("BLUE", 5), ("sky", 1), ("blues", 9)], "hashtag string, counter bigint")
    matches = TM._match(counts, TM.team_synonyms(teams)).collect()
    assert sorted((r["team_name"], r["hashtag"]) for r in matches) == [("A", "BLUE"), ("A", "sky"), ("B", "BLUE")]


def test_teams_table_ids_and_synonyms(spark):
    teams = {r["team_name"]: r for r in TM.load_teams(golden_teams(spark)).collect()}
    assert [teams[n]["id"] for n in sorted(teams)] == list(range(1, 6))
    assert teams["Velvet Oxen"]["synonyms"] == ["oxen", "88", "comets"] and teams["Velvet Oxen"]["forecast"] is None


def test_records_by_count_orders_ties_by_name(spark):
    teams = spark.createDataFrame([("b", 1, None, None), ("a", 2, None, None), ("c", 7, "X", "x"), ("a", 2, None, None)],
                                  "team_name string, rank int, division string, synonyms string")
    got = [(r["position"], r["team_name"], r["counter"]) for r in TM.team_records_by_count(teams).collect()]
    assert sorted(got) == [(1, "b", 1), (2, "c", 1), (3, "a", 2)]


def test_forecast_matches_least_squares_line(spark):
    teams = spark.createDataFrame([("A", 0, "X", "a"), ("B", 0, "Y", "b")],
                                  "team_name string, rank int, division string, synonyms string")
    a_counts = [10, 14, 19, 25, 30]
    rows = [("a", c, f"20270101{h:02d}", datetime.datetime(2027, 1, 1, h)) for h, c in enumerate(a_counts)]
    rows += [("b", 3, "2027010104", datetime.datetime(2027, 1, 1, 4))]
    snaps = spark.createDataFrame(rows, "hashtag string, counter bigint, run_ts string, written_at timestamp")
    got = {r["team_name"]: r["forecast_mentions"] for r in TM.mention_forecast(snaps, teams, 8).collect()}
    x = -np.arange(len(a_counts), 0, -1, dtype=float)
    weights = 0.5 ** (np.arange(len(a_counts))[::-1] / 8)
    slope, intercept = np.polyfit(x, np.array(a_counts, dtype=float), 1, w=np.sqrt(weights))
    assert got["A"] == max(round(intercept), a_counts[-1])
    # B has mentions only in the last run: a flat history at 0 then 3.
    assert got["B"] >= 3


def test_team_file_reads_quoted_last_field(spark, workdir):
    # A small team file in the league's format; names are invented.
    path = workdir + "/teams.csv"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write('Quill Bay,0,EAST,inkwells\nMarble Fork,0,NORTH,"quarrymen;whitestone;chisel"\nNo Names,0,WEST,\n')
    teams = {r["team_name"]: r for r in read_team_file(spark, path).collect()}
    assert teams["Marble Fork"]["synonyms"] == "quarrymen;whitestone;chisel"
    assert teams["No Names"]["synonyms"] == ""
    loaded = {r["team_name"]: r["synonyms"] for r in TM.load_teams(read_team_file(spark, path)).collect()}
    assert loaded == {"Quill Bay": ["inkwells"], "Marble Fork": ["quarrymen", "whitestone", "chisel"], "No Names": []}


def test_forecast_beats_last_value_on_held_out_run(spark, medium):
    snaps = tables.hashtag_snapshots(spark, medium, ["hashtag", "counter", "run_ts", "written_at"])
    teams = tables.team_list(spark, medium)
    last = hourly_runs(snaps).agg(F.max("run_ts")).first()[0]
    actual = {r["team_name"]: r["mentions"]
              for r in TM.team_rank_history(snaps, teams).where(F.col("run_ts") == last).collect()}
    forecast = {r["team_name"]: (r["forecast_mentions"], r["last_mentions"])
                for r in TM.mention_forecast(snaps.where(F.col("run_ts") != last), teams).collect()}
    forecast_error = sum(abs(forecast[t][0] - a) for t, a in actual.items())
    naive_error = sum(abs(forecast[t][1] - a) for t, a in actual.items())
    assert forecast_error < naive_error


def test_rivals_need_a_nickname_each_that_the_other_lacks(spark):
    """Invented teams: two share a nickname, which alone never joins them."""
    teams = spark.createDataFrame([("Ash", 0, "E", "ash;Blue"), ("Birch", 0, "E", "birch; blue"), ("Cedar", 0, "W", "cedar")],
                                  "team_name string, rank int, division string, synonyms string")
    posts = [(1, ["blue"]), (1, ["BLUE", "ash"]), (1, ["Ash", "birch", "birch"]), (1, ["cedar", "blue"]), (1, [None, "", "cedar"]),
             (2, ["ash", "birch", "cedar"]), (3, ["cedar"]), (3, None)]
    rows = [(hour, None if tags is None else {"hashtags": [{"text": t} for t in tags]}) for hour, tags in posts]
    tweets = spark.createDataFrame(rows, "datehour int, entities struct<hashtags: array<struct<text: string>>>")
    got = sorted(map(tuple, TM.team_rivalries(tweets, teams).collect()))
    assert got == [(hour, *pair, 1) for hour in (1, 2) for pair in (("Ash", "Birch"), ("Ash", "Cedar"), ("Birch", "Cedar"))]
