"""The toxicity network: gradients, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tagpulse.llm.recurrent import AttentiveGru
from tagpulse.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity

BAD = ["grumblewort", "snarkbat", "vexling"]  # made-up insults


def made_up_documents(n: int, seed: int):
    """Invented word soup; one text in four holds a made-up insult somewhere."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 200))]
        toxic = int(k % 4 == 0)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(BAD)
        rows.append((k, " ".join(words), toxic))
    return rows


def test_gradients_match_differences():
    net, rng = AttentiveGru(3, 4, 1, np.float64), np.random.default_rng(0)
    x, present = rng.standard_normal((5, 3, 6)), np.arange(5)[:, None] < rng.integers(1, 6, 6)
    label = (rng.random(6) > 0.5).astype(float)
    _, gradients = net.gradients(x, present, label)
    for name, weight in net.weights.items():
        place = tuple(d // 2 for d in weight.shape)
        kept, losses = weight[place], []
        for step in (1e-5, -1e-5):
            weight[place] = kept + step
            losses.append(net.gradients(x, present, label)[0])
        weight[place] = kept
        assert abs((losses[0] - losses[1]) / 2e-5 - gradients[name][place]) < 1e-6


def test_held_out_accuracy(spark):
    rows = made_up_documents(900, 1)
    documents = spark.createDataFrame([(i, t, 5.0) for i, t, _ in rows], "doc_id long, text string, toxic double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:600]] + [(None, 1), (7000, None)], "doc_id long, toxic int")
    scored = with_toxicity(documents, train_toxicity(documents, labels)).where("doc_id >= 600").collect()
    right = sum((r.toxicity_score >= 0.5) == bool(rows[r.doc_id][2]) for r in scored)
    assert len(scored) == 300 and right >= 285


def test_one_bad_word_in_a_long_text_is_found():
    rows = made_up_documents(600, 2)
    model = ToxicityModel().fit(pa.array([t for _, t, _ in rows]), np.array([y for _, _, y in rows]))
    clean = " ".join(t for _, t, y in rows if not y)
    scores = model.score(pa.array([clean + " snarkbat!", clean + " snarkbat " + clean]))
    assert (scores >= 0.5).all()


def test_odd_rows_get_a_score(spark):
    rows = spark.createDataFrame([(1, None, 2.0), (None, "", None), (1, "?!", 0.1)], "doc_id long, text string, toxicity_score double")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = with_toxicity(rows, train_toxicity(rows, labels)).collect()
    assert [r.toxicity_score for r in got] == [0.0, 0.0, 0.0]
    assert with_toxicity(rows.where("false"), ToxicityModel()).collect() == []
