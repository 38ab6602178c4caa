"""Plan rules over every job that writes nothing: no cross joins, no row-at-a-time Python."""

from __future__ import annotations

import inspect

import pytest

from tagpulse.__main__ import find_job, job_names
from tagpulse.operators.hashtags import hour_tag_counts
from tagpulse.sources.tables import tweets

# Jobs that store results or run streams take output locations; they are tested elsewhere.
_WRITES = {"store", "out", "work", "root", "location", "table", "quarantine"}


def _pure_jobs() -> list[str]:
    return [name for name in job_names()
            if not (_WRITES & set(inspect.signature(find_job(name)).parameters))]


@pytest.mark.parametrize("name", _pure_jobs())
def test_plan_has_no_cross_join_or_row_python(spark, small, name):
    df = find_job(name)(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan
    assert "BatchEvalPython" not in plan, plan
    assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan, plan


@pytest.mark.parametrize("name", _pure_jobs())
def test_tweet_scans_are_pruned(spark, small, name):
    df = find_job(name)(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "tweets.parquet" in line and "ReadSchema" in line:
            schema = line[line.index("ReadSchema"):]
            assert not any(col in schema for col in ("source:", "favorited:", "in_reply_to_screen_name:")), line


def test_snapshot_series_reads_tweets_once(spark, small):
    counts = hour_tag_counts(tweets(spark, small, ["datehour", "entities"]))
    assert counts._jdf.queryExecution().executedPlan().toString().count("tweets.parquet") == 1
    series = find_job("cumulative_snapshots")(spark, small)
    assert "tweets.parquet" not in series._jdf.queryExecution().executedPlan().toString()
