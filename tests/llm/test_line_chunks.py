"""Repeated chunks are cut but for their first copy, and nothing else changes."""

from __future__ import annotations

import random
import time
from pathlib import Path

from tagpulse.llm.line_chunks import remove_repeated_chunks

PASSAGE = " ".join(f"Sentence {k} of the shared passage has quite a few words." for k in range(8))
OWN = [" ".join(f"Only text {i} says {i * 100 + k} here, nobody else does so." for k in range(5)) for i in range(6)]


def cut(spark, rows, schema="doc_id long, text string, copies string, hash int"):
    df = spark.createDataFrame([(i, t, "kept", 3) for i, t in rows], schema).repartition(3)
    out = remove_repeated_chunks(df)
    assert out.schema == df.schema
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=lambda r: (r[0] is None, r[0] or 0))


def test_a_shared_line_stays_once_wherever_it_stands(spark):
    rows = [(1, f"{OWN[0]}\n{PASSAGE}\n{OWN[1]}"), (2, f"{PASSAGE}\n{OWN[2]}"), (3, f"{OWN[3]}\n{PASSAGE}"), (4, OWN[4])]
    assert cut(spark, rows) == [rows[0], (2, OWN[2]), (3, OWN[3] + "\n"), rows[3]]


def test_most_of_a_passage_inside_a_paragraph_goes(spark):
    got = dict(cut(spark, [(1, f"{OWN[0]} {PASSAGE} {OWN[1]}"), (2, f"{OWN[2]} {PASSAGE} {OWN[3]}")]))
    assert got[2].count("shared passage") <= 3 and OWN[2][:100] in got[2] and OWN[3][-100:] in got[2]


def test_a_passage_goes_from_any_surroundings(spark):
    """Invented word soup: passages of 55 words, without sentences, in the middle of other texts' sentences."""
    rng = random.Random(11)
    soup = lambda n: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n))
    passages = [soup(55) for _ in range(30)]
    hosts = [(soup(rng.randint(20, 40)), soup(rng.randint(20, 40))) for _ in range(60)]
    rows = [(i, f"{a} {passages[i % 30]} {b}") for i, (a, b) in enumerate(hosts)]
    got = dict(cut(spark, rows))
    left = []
    for i, (a, b) in enumerate(hosts):
        if i < 30:
            assert got[i] == rows[i][1]
        else:
            assert got[i].startswith(a) and got[i].endswith(b)
            left.append(len(got[i].split()) - len(f"{a} {b}".split()))
    assert max(left) < 40 and sum(left) < 0.2 * 55 * 30


def test_short_phrases_side_by_side_are_no_repeat(spark):
    phrases = ["Out of the blue. ", "As far as we know. ", "In the long run. ", "All of a sudden. "]
    rows = [(i, p + OWN[i]) for i, p in enumerate(phrases)] + [(9, "".join(phrases) + OWN[5])]
    assert cut(spark, rows) == rows


def test_short_repeats_odd_rows_and_copies(spark):
    rows = [(None, PASSAGE), (1, None), (2, ""), (3, "Yes.\nYes.\nYes."), (4, "Yes.\nNo."), (5, PASSAGE), (6, PASSAGE), (7, "a" * 200_000)]
    got = dict(cut(spark, rows))
    assert got == dict(rows) | {6: ""}


def test_empty_table(spark):
    assert remove_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_what_goes_stood_before_and_what_stays_is_new(spark):
    """Invented texts of several lines that share passages, against a search for common words in plain Python."""
    rng = random.Random(6)
    soup = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) + rng.choice(["", "", "", ".", "\nx"]) for _ in range(n))
    passages = [soup(rng.randint(50, 120)) for _ in range(8)]
    rows = [(i, rng.choice(" \n").join([soup(rng.randint(0, 60)), *rng.sample(passages, 2), soup(rng.randint(0, 60))])) for i in range(40)]
    got = dict(cut(spark, rows))
    runs = lambda text, n: {tuple(words[k:k + n]) for words in [text.split()] for k in range(len(words) - n + 1)}
    seen_50, seen_10, seen_words = set(), set(), set()
    for i, text in rows:
        fresh = [w for w in text.split() if w not in seen_words]
        assert [w for w in got[i].split() if w in set(fresh)] == fresh  # nothing new is lost
        assert not runs(got[i], 50) & seen_50
        assert len(got[i]) == len(text) or runs(text, 10) & seen_10
        seen_50 |= runs(text, 50)
        seen_10 |= runs(text, 10)
        seen_words |= set(text.split())


def test_other_scripts_and_control_characters_come_through(spark):
    """Invented text: what surrounds a shared passage may hold letters of several bytes and the marks used inside."""
    own = [f"{k} Übergröße für \x01 alle{k} \x02a Mädchen{k}, 東京{k} で \x02b 会いましょう{k} 😀 {k}" for k in range(5)]
    shared = " ".join(f"Größe {k} дорога ведёт через старый лес к реке, où l'été finit 東京 {k * k}." for k in range(8))
    rows = [(1, f"{own[0]}\n{shared}\n{own[1]}"), (2, f"{own[2]}\n{shared}\n{own[3]}"), (3, own[4])]
    assert cut(spark, rows) == [rows[0], (2, f"{own[2]}\n{own[3]}"), rows[2]]


def test_texts_with_one_doc_id_are_told_apart(spark):
    rows = [(1, OWN[0]), (1, PASSAGE), (1, PASSAGE), (2, PASSAGE)]
    assert sorted(cut(spark, rows)) == sorted([(1, OWN[0]), (1, PASSAGE), (1, ""), (2, "")])


def test_a_short_last_line_goes_whole(spark):
    rows = [(1, f"{PASSAGE}\nÜber uns\nFirst. {OWN[1]}"), (2, f"{OWN[2]}\n{PASSAGE}\nÜber uns\nSecond. {OWN[3]}")]
    assert cut(spark, rows) == [rows[0], (2, f"{OWN[2]}\nSecond. {OWN[3]}")]


def test_long_passages_of_long_characters_end_between_words(spark):
    """Invented text without places for chunks to end, so that passages are widened as far as they can be."""
    a, b = (" ".join(f"{a}{b}{c}東京都内" for a in "日月火水木金土" for b in "春夏秋冬朝昼夕夜") for c in "前後")
    rows = [(1, f"{OWN[0]} One. {a}\n{PASSAGE}\n{b} First. {OWN[1]}"), (2, f"{OWN[2]} Two. {a}\n{PASSAGE}\n{b} Second. {OWN[3]}")]
    got = dict(cut(spark, rows))
    assert got[1] == rows[0][1] and PASSAGE not in got[2]
    assert got[2].startswith(f"{OWN[2]} Two.") and got[2].endswith(f"Second. {OWN[3]}")
    assert set(got[2].split()) <= set(rows[1][1].split())  # no word is cut


def test_no_shuffle_files_stay_behind(spark):
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    shuffled = lambda: {f.name for d in env.blockManager().diskBlockManager().localDirs() for f in Path(d.getPath()).rglob("shuffle_*.data")}
    before = shuffled()
    remove_repeated_chunks(spark.createDataFrame([(i, f"{OWN[i]}\n{PASSAGE}") for i in range(6)], "doc_id long, text string"))
    for _ in range(50):  # files go in the background
        if shuffled() <= before:
            break
        time.sleep(0.2)
    assert shuffled() <= before
