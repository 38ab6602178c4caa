"""From stored runs to published tables, and the feed's delivery report."""

from __future__ import annotations

import collections
import json

from pyspark.sql import functions as F

from tagpulse.plans.insight_jobs import feed_delivery_report
from tagpulse.plans.snapshot_jobs import hashtag_chart_refresh
from tagpulse.plans.team_jobs import publish_team_table, team_ranking_run
from tagpulse.sources import tables

from .helpers import multiset


def test_team_table_is_published_by_rank_and_reruns_replace_it(spark, small, workdir):
    places = {"location": f"{workdir}/teams", "table": "published_teams_test"}
    for run in ("a", "b"):
        rows = publish_team_table(spark, small, out=f"{workdir}/{run}", **places).orderBy("position").collect()
    ranks = {r["team_name"]: r["rank"] for r in team_ranking_run(spark, small).collect()}
    assert {r["teamName"]: r["rank"] for r in rows} == ranks
    assert [(r["rank"], r["teamName"]) for r in rows] == sorted((rank, name) for name, rank in ranks.items())
    assert all(r["forecast"] is not None for r in rows)
    assert spark.table("published_teams_test").count() == len(ranks)
    lines = [json.loads(r["value"]) for r in spark.read.text(f"{workdir}/b").collect()]
    assert [line["teamName"] for line in lines] == [r["teamName"] for r in rows]


def test_chart_refresh_replaces_its_own_run_only(spark, small, workdir):
    store = f"{workdir}/store"
    first = hashtag_chart_refresh(spark, small, out=f"{workdir}/a")
    tables.hashtag_snapshots(spark, small, ["hashtag", "counter", "run_ts"]).where("hashtag <> ''").write.partitionBy("run_ts").parquet(store)
    again = [multiset(hashtag_chart_refresh(spark, small, store=store, out=f"{workdir}/b{k}").collect()) for k in range(2)]
    assert multiset(first.collect()) == again[0] == again[1]
    last = str(tables.tweets(spark, small, ["datehour"]).agg(F.max("datehour")).first()[0])
    old = tables.hashtag_snapshots(spark, small, ["hashtag", "counter", "run_ts"]).where(
        (F.col("run_ts") != last) & (F.col("hashtag") != "") & F.col("counter").isNotNull())
    kept = first.where(F.col("timestamp") != last).select("name", "counter", "timestamp")
    assert set(multiset(old.collect())) == set(multiset(kept.collect()))


def test_delivery_report_against_plain_counting(spark, small):
    expected, seen = collections.defaultdict(lambda: [0, 0, 0, 0]), set()
    for r in tables.feed_lines(spark, small, ["seq_no", "received_at", "headers", "value"]).orderBy("seq_no").collect():
        counts = expected[r["received_at"].replace(minute=0, second=0, microsecond=0)]
        counts[0] += 1
        try:
            doc = json.loads(r["value"])
        except ValueError:
            continue
        if isinstance(doc, dict) and doc.get("id") is not None:
            created = json.loads(r["headers"]).get("timestamp")
            hour = r["received_at"].timestamp() // 3600
            counts[1] += 1
            counts[2] += r["value"] in seen
            counts[3] += created is not None and int(created) // 3_600_000 < hour
            seen.add(r["value"])
    got = {r[0]: list(r[1:]) for r in feed_delivery_report(spark, small).collect()}
    assert got == dict(expected)
