"""Physical plans: pruned scans, pushed filters, one shuffle, broadcast joins, no Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagpulse.operators import hashtags as H
from tagpulse.operators.teams import team_tag_matches
from tagpulse.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_hashtag_count_reads_only_tag_texts_and_shuffles_once(spark, small):
    counts = H.hashtag_counts(tables.tweets(spark, small, ["id", "datehour", "entities"]), 1)
    text = _formatted(counts)
    assert "ReadSchema: struct<entities:struct<hashtags:array<struct<text:string>>>>" in text
    assert text.count("+- Exchange") == 1
    assert "Python" not in text and "ArrowEval" not in text
    assert "partial_count" in text


def test_run_hour_bound_is_pushed_to_the_scan(spark, small):
    landed = tables.tweets(spark, small, ["datehour", "entities"]).where(F.col("datehour") <= 2027020800)
    text = _formatted(H.hashtag_counts(landed, 3))
    assert "PushedFilters: [IsNotNull(datehour), LessThanOrEqual(datehour,2027020800)]" in text


def test_team_synonyms_are_broadcast(spark, small):
    joined = team_tag_matches(tables.tweets(spark, small, ["entities"]), tables.team_list(spark, small))
    assert "BroadcastHashJoin" in _formatted(joined)
