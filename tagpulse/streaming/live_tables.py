"""Tables kept up to date while the feed arrives: one row per tweet, and mentions per team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from tagpulse.operators.teams import team_synonyms
from tagpulse.schemas import ENTITIES_TYPE
from tagpulse.session import checkpoint_root
from tagpulse.sources.feed import allow_repeated_keys, object_lines
from tagpulse.streaming.feed_stream import _overwrite_batch, _read_or_empty, entities_usable

UNIQUE_SCHEMA = T.StructType().add("id", T.LongType()).add("seq_no", T.LongType()).add("value", T.StringType()).add("day", T.LongType())
MENTIONS_SCHEMA = T.StructType().add("team_name", T.StringType()).add("mentions", T.LongType()).add("batch_id", T.LongType())


def _newest_copies(lines: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("seq_no", "value"), "seq_no").alias("newest")
    return lines.groupBy("id", "day").agg(newest).select("id", "newest.seq_no", "newest.value", "day")


def start_unique_tweets(feed: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep one row per tweet id in ``root``: the copy with the largest delivery number.

    Ids rise with time, so the table is partitioned by the day in them, and a batch rewrites only
    the days whose tweets it delivers again or anew. Merging the same lines twice changes nothing,
    so a replayed batch is harmless.
    """
    spark = feed.sparkSession
    allow_repeated_keys(feed)
    checkpoint_root(spark)
    doc = F.try_parse_json("value")
    whole = F.schema_of_variant(F.try_variant_get(doc, "$.id", "variant")) == "BIGINT"
    tweets = (object_lines(feed).where(whole).withColumn("id", F.try_variant_get(doc, "$.id", "bigint"))
              .select("id", "seq_no", "value", F.expr("shiftright(id, 22) div 86400000").alias("day")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = _newest_copies(batch).checkpoint()
        days = [r.day for r in new.select("day").distinct().collect()]  # one value per day in the batch
        held = _read_or_empty(spark, root, UNIQUE_SCHEMA).where(F.col("day").isin(days))
        # Stored first: a table can't be overwritten while it is read.
        merged = _newest_copies(held.unionByName(new)).checkpoint()
        (merged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(root))

    return tweets.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_unique_tweets(spark: SparkSession, root: str) -> DataFrame:
    return _read_or_empty(spark, root, UNIQUE_SCHEMA).select("id", "seq_no", "value")


def start_team_mentions(feed: DataFrame, team_list: DataFrame, root: str, board: str, checkpoint: str) -> StreamingQuery:
    """Count each team's mentions batch by batch in ``root``, and publish the changed totals to ``board``.

    Batches keep their own counts, so a replayed batch replaces them and nothing counts twice.
    """
    allow_repeated_keys(feed)
    fields = T.StructType().add("id", T.StringType()).add("entities", ENTITIES_TYPE)
    tweets = object_lines(feed).withColumn("_t", F.from_json("value", fields)).where("_t.id is not null")
    tags = tweets.where(entities_usable(tweets)).select(F.explode("_t.entities.hashtags.text").alias("hashtag")).where("hashtag <> ''")
    synonyms = team_synonyms(team_list)

    def count(batch: DataFrame, batch_id: int) -> None:
        named = batch.join(synonyms, F.lower("hashtag") == F.col("synonym")).groupBy("team_name").agg(F.count(F.lit(1)).alias("mentions"))
        _overwrite_batch(named, root, batch_id)
        changed = _read_or_empty(feed.sparkSession, root, MENTIONS_SCHEMA).where(F.col("batch_id") == batch_id).select("team_name")
        _overwrite_batch(team_mentions(feed.sparkSession, root).join(changed, "team_name", "left_semi"), board, batch_id)

    return tags.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def team_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Every team's mentions over all batches so far."""
    return _read_or_empty(spark, root, MENTIONS_SCHEMA).groupBy("team_name").agg(F.sum("mentions").alias("mentions"))
