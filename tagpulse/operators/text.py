"""Counts over tweet texts: words, characters, '#'-fragments and identical texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tagpulse.functions.text import clean_token, split_keep_inner, strip_blanks


def _piece_counts(tweets: DataFrame, sep: str, name: str, threshold: int) -> DataFrame:
    pieces = tweets.where(F.col("text").isNotNull()).select(
        F.explode(split_keep_inner(F.col("text"), sep)).alias(name))
    return (
        pieces.groupBy(name).agg(F.count(F.lit(1)).alias("counter"))
        .where(F.col("counter") >= threshold)
    )


def word_counts(tweets: DataFrame, threshold: int = 3) -> DataFrame:
    """Words split at single spaces (empty inner words kept), seen at least ``threshold`` times."""
    return _piece_counts(tweets, " ", "word", threshold)


def text_fragment_counts(tweets: DataFrame, threshold: int = 3) -> DataFrame:
    """Pieces of text split at '#', untrimmed, seen at least ``threshold`` times."""
    return _piece_counts(tweets, "#", "fragment", threshold)


def char_counts(words: DataFrame) -> DataFrame:
    """Code points over the distinct frequent words, each word taken once."""
    chars = words.select("word").distinct().select(
        F.explode(F.regexp_extract_all(F.col("word"), F.lit("(?s)."), 0)).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("counter"))


def identical_text_counts(tweets: DataFrame) -> DataFrame:
    """Rows per exact text; null text is skipped."""
    return (
        tweets.where(F.col("text").isNotNull())
        .groupBy("text").agg(F.count(F.lit(1)).alias("counter"))
    )


def keyword_list_entries(track_lists: DataFrame) -> DataFrame:
    """Every comma-separated piece of each keyword list, trimmed, with its 0-based position."""
    return track_lists.select(
        "list_name",
        F.posexplode(F.split(F.col("keywords"), ",")).alias("pos", "entry"),
    ).select("list_name", "pos", strip_blanks(F.col("entry")).alias("entry"))


def clean_tag_tokens(tweets: DataFrame) -> DataFrame:
    """Hashtag texts with list brackets removed and surrounding blanks stripped."""
    return (
        tweets.select("id", F.posexplode(F.col("entities.hashtags.text")).alias("pos", "token"))
        .where(F.col("token").isNotNull())
        .select("id", "pos", clean_token(F.col("token")).alias("token"))
    )
