"""Codebooks and codes against a plain loop, and what moves between owners."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tagpulse.llm import vector_codes
from tagpulse.llm.jobs import vector_codes as codes_job
from tagpulse.llm.vector_codes import encode_vectors, learn_codebooks, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, salt string, code int"


def plain(rows, parts, entries, rounds, scale=4096):
    """Codebooks, and (code, error) per id, by the definition."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]
    near = lambda v, book: min((distance(v, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in whole.values():
                groups.setdefault(near(cut(v, p), book)[1], []).append(cut(v, p))
            for k, members in groups.items():
                book[k] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [near(cut(v, p), books[p]) for p in range(parts)] for i, v in whole.items()}
    return books, {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


def made_up(n, copies=0):
    """Invented vectors around a few centres, a large group of copies, and odd ones."""
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(7)]
    near = lambda c: [float(np.float32(x + rng.gauss(0, 0.3))) for x in c]
    rows = [near(rng.choice(centres)) for _ in range(n)] + [near(centres[0])] * copies
    return list(enumerate([None, [0.0] * 8, [math.nan] * 8, [None] + [1.0] * 7, [math.inf] * 8, *rows]))


@pytest.mark.parametrize("owner_parts", [100_000, 40])
def test_codes_match_a_plain_loop(spark, monkeypatch, owner_parts):
    monkeypatch.setattr(vector_codes, "OWNER_PARTS", owner_parts)
    rows = made_up(200, copies=100)
    df = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA).repartition(5)
    vectors = whole_vectors(df, "vec_id", "embedding", 4096, "label")
    codebooks = learn_codebooks(vectors, parts=4, entries=6, rounds=4)
    books, expected = plain(rows, 4, 6, 4)
    assert codebooks.astype(int).tolist() == books
    assert {r.vec_id: (bytes(r.code), r.error) for r in encode_vectors(vectors, codebooks).collect()} == expected


def test_only_moving_parts_are_shuffled(spark):
    work = vector_codes.Workspace(spark, "owners-test")
    schema = "position int, entry int, salt int, v0 long"
    held = vector_codes._store(spark.range(100).selectExpr("0 position", "int(id % 4) entry", "0 salt", "id v0"), work)
    moving = held.where("v0 > 95")
    plan = held.groupBy(*vector_codes.OWNER).cogroup(moving.groupBy(*vector_codes.OWNER)).applyInArrow(
        lambda key, a, b: a, schema)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 0  # both sides come from the buckets
    moving = held.mapInArrow(lambda rows: rows, schema)
    plan = held.groupBy(*vector_codes.OWNER).cogroup(moving.groupBy(*vector_codes.OWNER)).applyInArrow(
        lambda key, a, b: a, schema)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_few_uneven_and_huge_vectors(spark):
    frame = lambda rows: whole_vectors(spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows], SCHEMA), "vec_id", "embedding", 4096)
    assert encode_vectors(frame([(1, None)]), learn_codebooks(frame([(1, None)]))).collect() == []
    two = frame([(5, [0.5] * 8), (3, [0.25] * 8)])
    assert learn_codebooks(two, parts=2).shape == (2, 2, 4)
    with pytest.raises(ValueError):
        learn_codebooks(frame([(1, [1.0] * 9)]))
    with pytest.raises(ValueError):
        learn_codebooks(frame([(1, [1e9] * 8)]))


def test_job_columns(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    books, expected = plain([(r.vec_id, r.embedding) for r in table], 8, 16, 6)
    label, totals = {r.vec_id: r.label for r in table}, {}
    for i, (_, error) in expected.items():
        totals[label[i]] = totals.get(label[i], 0) + error
    rows = codes_job(spark, odd).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in rows} == {
        i: (code.hex(), error, totals[label[i]]) for i, (code, error) in expected.items()}
    from hashlib import sha256
    assert {r.codebooks_sha256 for r in rows} == {sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()}
