"""Divergences between sources against a plain computation over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tagpulse.llm import source_audit
from tagpulse.llm.source_audit import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, most_terms):
    docs, uses, groups = {}, {}, set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        docs.setdefault(lang, Counter()).update(set(words))
        uses.setdefault((lang, source), Counter()).update(words)
    out = []
    for lang, source in groups:
        kept = {t for t, n in docs[lang].items() if n >= 3}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        sources = [s for g, s in groups if g == lang]
        own, of_lang = shares(uses[lang, source]), shares(sum((uses[lang, s] for s in sources), Counter()))
        pairs = [(sum((own[t] - q) ** 2 // q for t, q in shares(uses[lang, s]).items()), s) for s in sources if s != source]
        terms = [((own[t] - of_lang[t]) ** 2 // of_lang[t], t) for t in kept if uses[lang, source][t] and own[t] > of_lang[t]]
        for part, items, most in (("pair", pairs, None), ("term", terms, most_terms)):
            ordered = sorted(items, key=lambda r: (-r[0], r[1].encode()))[:most]
            out += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(ordered, 1)]
    return sorted(out)


def made_up_rows():
    """Invented word soup: one source with a third of all rows, odd rows, a language without common terms."""
    rng = random.Random(9)
    words = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(120)] + ["Étude", "étude", "日本", "don't", "x1y"]
    rows = [("en", f"s{rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6])}", " ".join(rng.choices(words, k=rng.randrange(30)))) for _ in range(200)]
    return rows + [("en", "silent", None), ("en", None, "WAA waa Waa"), (None, "s1", "one two"), (None, "s2", ""), ("de", "s1", "allein " * 5000),
                   ("en", "s1", "waa " * 20_000)]


@pytest.mark.parametrize("source_block,term_block,counters", [(64, 8192, 500_000), (2, 16, 50)])
def test_matches_a_plain_computation(spark, monkeypatch, source_block, term_block, counters):
    monkeypatch.setattr(source_audit, "SOURCE_BLOCK", source_block)
    monkeypatch.setattr(source_audit, "TERM_BLOCK", term_block)
    monkeypatch.setattr(source_audit, "MOST_COUNTERS", counters)
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, term int, item string").repartition(4)
    assert sorted(tuple(r) for r in source_divergence(df, most_terms=20).collect()) == plain(rows, 20)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
