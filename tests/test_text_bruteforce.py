"""Text functions against plain-Python versions of the same rules, over generated strings."""

from __future__ import annotations

import random

import regex
from pyspark.sql import functions as F

from tagpulse.functions.text import matches_keywords, split_keep_inner, strip_blanks

# Characters that exercise the rules: separators, blanks, controls, letters of several
# scripts, a combining mark, digits of two scripts and punctuation.
ALPHABET = ["#", " ", "  ", "\t", "\n", "\x01", "a", "B", "é", "Ü", "ｆ", "字", "́", "7", "٣", "_", "-", ";"]


def _strings(seed: int, n: int = 500) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def _java_split(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    pieces = text.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


def test_split_matches_java_rules(spark):
    values = _strings(1)
    df = _frame(spark, values).select("i", split_keep_inner(F.col("v"), "#").alias("h"),
                                      split_keep_inner(F.col("v"), " ").alias("s"))
    for row in df.collect():
        text = values[row["i"]]
        assert row["h"] == _java_split(text, "#"), repr(text)
        assert row["s"] == _java_split(text, " "), repr(text)


def test_strip_blanks_matches_python(spark):
    values = _strings(2)
    blanks = "".join(chr(c) for c in range(0x21))
    got = {r["i"]: r["t"] for r in _frame(spark, values).select("i", strip_blanks(F.col("v")).alias("t")).collect()}
    assert got == {i: v.strip(blanks) for i, v in enumerate(values)}


def test_keyword_match_matches_python(spark):
    values = _strings(3, 800)
    keywords = "a, b7, é ü, 字, _"
    entries = [[w.lower() for w in e.split()] for e in (p.strip() for p in keywords.split(",")) if e]

    def python_match(text: str) -> bool:
        tokens = {t.lower() for t in regex.findall(r"[\p{L}\p{Nd}_]+", text)}
        return any(all(w in tokens for w in words) for words in entries)

    got = {r["i"]: r["m"] for r in
           _frame(spark, values).select("i", matches_keywords(F.col("v"), keywords).alias("m")).collect()}
    assert got == {i: python_match(v) for i, v in enumerate(values)}
    assert any(got.values()) and not all(got.values())
