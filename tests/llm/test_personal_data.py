"""Personal data: patterns against plain regular expressions, the tagger's gradients and what it adds.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tagpulse.llm.personal_data import (
    KINDS, PersonalDataModel, draw_personal_data, mask, mask_personal_data, passes_luhn, pattern_spans, with_personal_data,
)
from tagpulse.llm.sequence_tagger import SequenceTagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(spans)


@pytest.fixture(scope="module")
def model():
    return PersonalDataModel().fit(["Plain words without any numbers in them, line after line.\n" * 5])


def test_patterns_match_plain_expressions():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(["@", ".", "+", "-", " ", "1", "25", "4111 1111", "a", "b.c", "é", "(", ")", "\n", "999", draw_personal_data(rng)[0]])
                       for _ in range(rng.randrange(20)))
        assert pattern_spans(text) == plain_spans(text)


def test_very_long_runs_are_read_quickly():
    assert pattern_spans("1" * 300_000 + " " + "a" * 300_000 + " x@y.example")[-1][1] == 0


def test_gradients_match_differences():
    net, rng = SequenceTagger(6, 3, 4, 1, np.float64), np.random.default_rng(0)
    x, y = rng.integers(0, 6, (7, 5)), rng.integers(0, 3, (7, 5))
    _, gradients = net.gradients(x, y)
    for name, weight in net.weights.items():
        place = tuple(d // 2 for d in weight.shape)
        kept, losses = weight[place], []
        for step in (1e-5, -1e-5):
            weight[place] = kept + step
            losses.append(net.gradients(x, y)[0])
        weight[place] = kept
        assert abs((losses[0] - losses[1]) / 2e-5 - gradients[name][place]) < 1e-6


def test_decoding_finds_the_best_path():
    net, rng = SequenceTagger(4, 3, 3, 2), np.random.default_rng(1)
    net.weights["moves"][:] = rng.standard_normal((3, 3))
    x = rng.integers(0, 4, (5, 30))
    score = net._scores([net._run(way, net._embedded(x)) for way in "fb"])
    paths = np.array(np.meshgrid(*[range(3)] * 5, indexing="ij")).reshape(5, -1)
    which, tags = net.decode(x)
    best = np.zeros((5, 30), int)
    best[:, which] = tags
    for k in range(30):
        value = lambda p: sum(score[t, p[t], k] for t in range(5)) + sum(net.weights["moves"][a, b] for a, b in zip(p[:-1], p[1:]))
        assert value(best[:, k]) >= max(value(p) for p in paths.T) - 1e-4


def test_tagger_adds_national_numbers_across_windows(model):
    for shift in range(90, 150, 7):
        text = "a word " * (shift // 7) + "x" * (shift % 7) + " call (212) 555-0199 today, or mail me@mail.example soon " + "and so on " * 20
        (base, spans), = model.spans([text])
        assert [KINDS[k] for _, k, _ in base] == ["email"] and set(base) <= set(spans)
        assert "<PHONE>" in mask(text, spans) and "555" not in mask(text, spans)


def test_clean_and_odd_rows_stay(spark, model):
    rows = [(1, None, 1), (None, "", 2), (3, "No data, only 12 words or v1.2 of 2024-05-06.", 3), (3, "b" * 70_000, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    assert sorted(mask_personal_data(df, model).collect(), key=lambda r: r.spans) == rows
    found = with_personal_data(df, model).collect()
    assert len(found) == 4 and all(r.spans == [] and r.pattern_spans == [] for r in found)
    assert with_personal_data(df.where("false"), model).collect() == []
