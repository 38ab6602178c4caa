"""Declared schemas. Every read passes one of these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

USER_TYPE = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("friends_count", T.IntegerType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("statuses_count", T.IntegerType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("utc_offset", T.IntegerType()),
    T.StructField("time_zone", T.StringType()),
])

RETWEETED_STATUS_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("retweet_count", T.IntegerType()),
])

ENTITIES_TYPE = T.StructType([
    T.StructField("urls", T.ArrayType(T.StructType([T.StructField("expanded_url", T.StringType())]))),
    T.StructField("user_mentions", T.ArrayType(T.StructType([
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
    ]))),
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
])

# The nine declared fields of a tweet, in declaration order.
POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("favorited", T.BooleanType()),
    T.StructField("retweeted_status", RETWEETED_STATUS_TYPE),
    T.StructField("entities", ENTITIES_TYPE),
    T.StructField("text", T.StringType()),
    T.StructField("user", USER_TYPE),
    T.StructField("in_reply_to_screen_name", T.StringType()),
])

POST_FIELDS = [f.name for f in POST_SCHEMA.fields]

# Landed tweets: the declared fields plus the hourly partition key.
TWEETS_SCHEMA = T.StructType(POST_SCHEMA.fields + [T.StructField("datehour", T.IntegerType())])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("headers", T.StringType()),
    T.StructField("value", T.StringType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("counter", T.LongType()),
    T.StructField("run_ts", T.StringType()),
])

STORED_SNAPSHOT_SCHEMA = T.StructType(SNAPSHOT_SCHEMA.fields + [
    T.StructField("written_at", T.TimestampType()),
])

TEAM_LIST_SCHEMA = T.StructType([
    T.StructField("team_name", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("division", T.StringType()),
    T.StructField("synonyms", T.StringType()),
])

TEAMS_SCHEMA = T.StructType([
    T.StructField("team_name", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("division", T.StringType()),
    T.StructField("forecast", T.StringType()),
    T.StructField("synonyms", T.ArrayType(T.StringType())),
])

TRACK_LISTS_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("keywords", T.StringType()),
])
