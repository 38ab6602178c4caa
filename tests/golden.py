"""Four small posts with worked-out answers. The posts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagpulse.functions.time import datehour_from_ts, parse_created_at
from tagpulse.schemas import POST_SCHEMA

GOLDEN_POSTS = [
    '{"id":1,"created_at":"Sun Feb 05 22:10:00 +0000 2017","text":"go #KICKOFF #anchors",'
    '"entities":{"urls":[],"user_mentions":[],"hashtags":[{"text":"KICKOFF"},{"text":"anchors"}]}}',
    '{"id":2,"created_at":"Sun Feb 05 22:59:59 +0000 2017","text":"#KICKOFF #KICKOFF #kickoff",'
    '"entities":{"urls":[],"user_mentions":[],"hashtags":[{"text":"KICKOFF"},{"text":"KICKOFF"},{"text":"kickoff"}]}}',
    '{"id":3,"created_at":"Sun Feb 05 23:00:00 +0000 2017","text":"bowl was\\nsuper",'
    '"entities":{"urls":[],"user_mentions":[],"hashtags":[]}}',
    '{"id":4,"created_at":"Mon Feb 06 01:05:00 +0000 2017","text":"#Anchors #comets#",'
    '"entities":{"urls":[],"user_mentions":[],"hashtags":[{"text":"Anchors"},{"text":"comets"}]}}',
]

# Teams and nicknames are made up for the tests: one leads, two share a nickname, two have no mentions.
GOLDEN_TEAMS = [
    ("Copper Kites", 0, "SUNRISE", "kites;anchors"),
    ("Velvet Oxen", 0, "SUNSET", "oxen;88;comets"),
    ("Paper Tigers", 0, "SUNRISE", "comets"),
    ("Quiet Storks", 0, "SUNSET", ""),
    ("Night Bakers", 0, "SUNSET", "dough"),
]


def posts_from_json(spark: SparkSession, lines: list[str]) -> DataFrame:
    raw = spark.createDataFrame([(line,) for line in lines], "value string")
    posts = raw.select(F.from_json("value", POST_SCHEMA).alias("p")).select("p.*")
    return posts.withColumn("datehour", datehour_from_ts(parse_created_at(F.col("created_at"))))


def golden_posts(spark: SparkSession) -> DataFrame:
    return posts_from_json(spark, GOLDEN_POSTS)


def golden_teams(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GOLDEN_TEAMS, "team_name string, rank int, division string, synonyms string")
