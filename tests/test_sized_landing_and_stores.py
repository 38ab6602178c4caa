"""Landing within a byte limit, the history of counts, pruning, compaction and author estimates."""

from __future__ import annotations

import datetime
import glob
import json
import os
from collections import Counter

import pytest

from tagpulse.operators.hashtags import hashtag_counts
from tagpulse.plans import insight_jobs, snapshot_jobs
from tagpulse.session import table_name_for
from tagpulse.sources import tables
from tagpulse.sources.count_history import read_history, snapshot_at
from tagpulse.sources.snapshots import create_store, prune_store
from tagpulse.operators.snapshots import latest_versions


def test_any_run_can_be_read_back_from_the_history(spark, small, workdir):
    snapshot_jobs.hashtag_count_history(spark, small, workdir + "/history")
    history, tweets = read_history(spark, workdir + "/history"), tables.tweets(spark, small, ["datehour", "entities"])
    runs = [r[0] for r in tweets.select("datehour").distinct().orderBy("datehour").collect()]
    for run in (runs[0], runs[len(runs) // 2], runs[-2], runs[-1]):
        expected = hashtag_counts(tweets.where(f"datehour <= {run}"), 3)
        assert sorted(map(tuple, snapshot_at(history, str(run)).collect())) == sorted(map(tuple, expected.collect()))


def test_pruning_keeps_the_newest_versions_and_a_second_run_deletes_nothing(spark, small, workdir):
    rows = tables.hashtag_snapshots(spark, small, snapshot_jobs.STORED)
    table = table_name_for("pruned", workdir)
    create_store(rows, table, workdir)
    newest = lambda: sorted(map(repr, latest_versions(spark.table(table)).collect()))
    before = newest()
    report = prune_store(spark, table, workdir).collect()
    assert sum(r.n_deleted for r in report) > 0 and newest() == before
    assert sum(r.n_kept for r in report) == spark.table(table).count()
    assert {r.n_deleted for r in prune_store(spark, table, workdir).collect()} == {0}


def test_author_estimates_are_close_for_every_span(spark, small):
    hours = {}
    for r in tables.tweets(spark, small, ["datehour", "user"]).collect():
        at = datetime.datetime.strptime(str(r.datehour), "%Y%m%d%H")
        hours.setdefault(at, set()).update({r.user.screen_name} - {None} if r.user else ())
    got = insight_jobs.audience_reach(spark, small).collect()
    assert len(got) == len(hours)
    for r in got:
        end = datetime.datetime.strptime(str(r.datehour), "%Y%m%d%H")
        for value, span in ((r.authors_day, 24), (r.authors_week, 168), (r.authors_season, 10 ** 6)):
            exact = len(set().union(*(a for at, a in hours.items() if at <= end and (end - at).total_seconds() < span * 3600)))
            assert abs(value - exact) <= (2 if exact < 40 else 0.05 * exact)
