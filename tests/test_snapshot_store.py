"""The snapshot store and the reports over stored runs.

Snapshot rows built in these tests (tags, counters, run labels, write times) are made up
for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tagpulse.operators import snapshots as S
from tagpulse.sources import tables
from tagpulse.sources.snapshots import read_snapshots, write_snapshot, write_snapshot_series


def _counts(spark, rows):
    return spark.createDataFrame(rows, "hashtag string, counter bigint")


def test_colliding_row_keys_are_both_kept_and_reruns_replace(spark, workdir):
    write_snapshot(_counts(spark, [("Cup5", 11), ("Cup51", 1), ("", 4)]), workdir, "2017020600")
    write_snapshot(_counts(spark, [("KICKOFF", 2)]), workdir, "2017020601")
    write_snapshot(_counts(spark, [("Cup5", 11), ("Cup51", 1), ("", 4)]), workdir, "2017020600")
    stored = sorted(tuple(r) for r in read_snapshots(spark, workdir).collect())
    assert stored == [("Cup5", 11, "2017020600"), ("Cup51", 1, "2017020600"), ("KICKOFF", 2, "2017020601")]
    keys = S.snapshot_row_key(read_snapshots(spark, workdir).where(F.col("run_ts") == "2017020600"))
    assert {r["row_key"] for r in keys.collect()} == {"Cup5112017020600"}
    write_snapshot(_counts(spark, []), workdir, "2017020600")
    assert [tuple(r) for r in read_snapshots(spark, workdir).collect()] == [("KICKOFF", 2, "2017020601")]


def test_series_write_replaces_only_runs_present(spark, workdir):
    series = spark.createDataFrame([("2017020600", "a", 3), ("2017020601", "a", 4)],
                                   "run_ts string, hashtag string, counter bigint")
    write_snapshot_series(series, workdir)
    write_snapshot_series(spark.createDataFrame([("2017020601", "a", 5)], series.schema), workdir)
    assert sorted(tuple(r) for r in read_snapshots(spark, workdir).collect()) == [
        ("a", 3, "2017020600"), ("a", 5, "2017020601")]


def _stored(spark, rows):
    return spark.createDataFrame(
        [(h, c, r, datetime.datetime(2027, 1, 1) + datetime.timedelta(minutes=m)) for h, c, r, m in rows],
        "hashtag string, counter bigint, run_ts string, written_at timestamp")


def test_three_newest_versions_and_current(spark):
    rows = [("a", 1, "2027010100", 0), ("a", 2, "2027010101", 1), ("a", 3, "2027010102", 2),
            ("a", 4, "2027010103", 3), ("a", 9, "manual-2027", 9), ("a", 5, "2027010103", 4),
            ("b", None, "2027010100", 0)]
    versions = [(r["version"], r["counter"]) for r in
                S.latest_versions(_stored(spark, rows)).where(F.col("hashtag") == "a").orderBy("version").collect()]
    assert versions == [(1, 5), (2, 4), (3, 3)]
    current = {r["hashtag"]: (r["run_ts"], r["counter"]) for r in S.current_counts(_stored(spark, rows)).collect()}
    assert current == {"a": ("2027010103", 5), "b": ("2027010100", None)}


def test_trend_top_and_trending(spark):
    rows = [("a", 10, "2027010100", 0), ("a", 15, "2027010101", 1), ("a", 12, "2027010101", 0),
            ("b", 1, "2027010100", 0), ("b", None, "2027010101", 1), ("c", 7, "2027010101", 1),
            ("", 99, "2027010101", 1)]
    trend = {(r["hashtag"], r["run_ts"]): r["delta"] for r in S.hashtag_trend(_stored(spark, rows)).collect()}
    assert trend == {("a", "2027010100"): None, ("a", "2027010101"): 5, ("b", "2027010100"): None,
                     ("b", "2027010101"): None, ("c", "2027010101"): None}
    top = [(r["position"], r["hashtag"], r["counter"]) for r in S.top_hashtags(_stored(spark, rows)).collect()]
    assert top == [(1, "a", 15), (2, "c", 7)]
    trending = [(r["position"], r["hashtag"], r["delta"]) for r in S.trending_hashtags(_stored(spark, rows)).collect()]
    assert trending == [(1, "a", 5)]


def test_relative_scale_bounds(spark, small):
    scaled = S.relative_scale(tables.hashtag_snapshots(spark, small)).collect()
    assert all(0 <= r["ratio"] <= 1 for r in scaled)
    assert max(r["ratio"] for r in scaled) == 1
