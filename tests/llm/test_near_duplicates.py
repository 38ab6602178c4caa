"""Near-duplicate groups against a brute-force comparison of all pairs of shingle sets."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa

from tagpulse.llm.near_duplicates import (
    _bits, _most_differing, _parities, estimate_similarity, merge_sketches, near_duplicate_groups, shingle_sets, sketch,
)

SCHEMA = "doc_id long, text string, component_id string, band int"


def word_sets(rows, width):
    sets = {}
    for id_, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[id_] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    return sets


def brute_force(sets):
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def made_up_texts():
    """Invented word soup: chains of ever more distant copies, exact copies and odd texts."""
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice((6, 40, 300)))]
        for _ in range(7):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = f"x{rng.randrange(4000)}"
    return texts + texts[:5] + [None, "", " \t\n", "one", "ONE", "one two", "two one", "a b c", "É é", "e " * 3000]


def test_groups_match_brute_force(spark):
    rows = list(enumerate(made_up_texts()))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    sets = word_sets(rows, 4)
    expected = brute_force(sets)
    got = {r.doc_id: r for r in near_duplicate_groups(df, width=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == expected
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_null_ids_stand_alone_and_empty_tables_stay_empty(spark):
    text = "the same five words again and again"
    rows = spark.createDataFrame([(None, text, None, None), (3, text, None, None), (7, text, None, None)], SCHEMA)
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(rows).collect()}
    assert got == {(None, None, True), (3, 3, True), (7, 3, False)}
    assert near_duplicate_groups(rows.where("false")).collect() == []


def test_sketches_estimate_and_merge():
    words = [f"t{k}" for k in range(3000)]
    a, b, both = shingle_sets(pa.array([" ".join(words[:2000]), " ".join(words[500:]), " ".join(words)]), 1)
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    guess = estimate_similarity(sketch(a)[None], sketch(b)[None], np.array([len(a)]), np.array([len(b)]))
    assert abs(guess[0] - true) < 0.15
    assert (merge_sketches(sketch(a), sketch(b)) == sketch(both)).all()


def test_bits_keep_short_pairs_at_the_threshold_and_tell_others_apart():
    rng = np.random.default_rng(8)
    for size in (5, 10, 15, 20):
        for _ in range(100):
            larger = rng.integers(0, 2 ** 64, size, np.uint64)
            smaller, other = larger[:size * 4 // 5], rng.integers(0, 2 ** 64, size, np.uint64)
            assert (_bits(larger) != _bits(smaller)).sum() <= _most_differing(80) < (_bits(larger) != _bits(other)).sum()


def test_parities_never_differ_in_more_places_than_the_sets_differ_in_shingles():
    rng = np.random.default_rng(9)
    for size in (1, 10, 200, 5000):
        for share in (0, 0.1, 0.5, 1):
            a = rng.integers(0, 2 ** 64, size, np.uint64)
            b = np.concatenate((a[int(size * share):], rng.integers(0, 2 ** 64, size // 3, np.uint64)))
            apart = len(np.setxor1d(a, b))
            found = int((_parities(a) != _parities(b)).sum())
            assert found <= apart and (apart > 100 or found >= 0.8 * apart)
