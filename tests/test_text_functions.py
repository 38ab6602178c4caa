"""Splitting, trimming and keyword matching on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.text import (
    clean_token, keyword_entries, keyword_phrases, matches_keywords, split_keep_inner, split_list_text,
    split_nonempty, strip_blanks,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,pieces", [
    ("#a##b##", ["", "a", "", "b"]),
    ("", [""]),
    ("###", []),
    ("a#\n", ["a", "\n"]),
    ("no separator", ["no separator"]),
    ("#KICKOFF #KICKOFF #kickoff", ["", "KICKOFF ", "KICKOFF ", "kickoff"]),
    (None, None),
])
def test_split_keeps_leading_and_inner_empties(spark, text, pieces):
    assert _one(spark, lambda c: split_keep_inner(c, "#"), text) == pieces


def test_split_on_space_keeps_double_space_word(spark):
    assert _one(spark, lambda c: split_keep_inner(c, " "), "a  b\tc ") == ["a", "", "b\tc"]


def test_split_nonempty_drops_empties_but_not_padding(spark):
    assert _one(spark, lambda c: split_nonempty(c, ";"), ";a;; Otters ;") == ["a", " Otters "]


def test_strip_blanks_only_at_or_below_space(spark):
    assert _one(spark, strip_blanks, "\t x y \n") == "x y"
    assert _one(spark, strip_blanks, " x ") == " x "


def test_clean_token_removes_brackets_then_trims(spark):
    assert _one(spark, clean_token, "[[a], ") == "a,"
    assert _one(spark, clean_token, " [b]]\t") == "b"
    assert _one(spark, clean_token, "[]") == ""


def test_keyword_entries_trim_and_dedupe():
    assert keyword_entries(" gridiron, grandbowl,GB61 , ,grandbowl") == ["gridiron", "grandbowl", "GB61"]
    assert keyword_entries("  ") == []
    assert keyword_phrases("Halftime Show, show halftime") == [["halftime", "show"]]


def _matches(spark, texts, keywords):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r["i"] for r in df.where(matches_keywords(F.col("text"), keywords)).orderBy("i").collect()]


def test_keyword_match_is_whole_token_and_case_insensitive(spark):
    texts = ["GO #GrandBowl!", "grandbowls", "the halftime, the show", "show only", None, "Überbowl live"]
    assert _matches(spark, texts, "grandbowl, halftime show, überbowl") == [0, 2, 5]


def test_keyword_match_laws(spark):
    texts = ["halftime show tonight", "SHOW HALFTIME", "halftime", "kickoff"]
    base = _matches(spark, texts, "halftime show, kickoff")
    assert base == _matches(spark, texts, "show halftime, KICKOFF")
    assert base == _matches(spark, texts, "halftime show, kickoff, kickoff")
    assert base == [0, 1, 3]


def test_split_list_text(spark):
    assert _one(spark, split_list_text, "[[a], [b]]") == ["a", "b"]
    assert _one(spark, split_list_text, "[]") == [""]
