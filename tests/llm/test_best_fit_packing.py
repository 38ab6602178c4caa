"""Packings hold every piece once, never overflow, and reach the fewest sequences on small cases."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest

from tagpulse.llm import best_fit_packing
from tagpulse.llm.best_fit_packing import WordIds, best_fit, evolve, inject, pack_best_fit, token_pieces


def fewest(lengths, capacity):
    """The true minimum, by trying every set of lengths for the sequence that holds the longest."""
    @lru_cache(None)
    def solve(rest):
        if not rest:
            return 0
        best, others = len(rest), rest[1:]
        for chosen in range(1 << len(others)):
            taken = [n for k, n in enumerate(others) if chosen >> k & 1]
            if rest[0] + sum(taken) <= capacity:
                best = min(best, 1 + solve(tuple(n for k, n in enumerate(others) if not chosen >> k & 1)))
        return best
    return solve(tuple(sorted(lengths, reverse=True)))


def lengths_of(bins):
    return Counter(n for b in bins for n in b)


def test_evolution_finds_the_fewest_sequences():
    rng = random.Random(3)
    beaten = 0
    for seed in range(60):
        lengths = [rng.randint(15, 55) for _ in range(9)]
        bins = evolve(lengths, None, [], 100, seed)
        assert lengths_of(bins) == Counter(lengths) and max(map(sum, bins)) <= 100
        assert len(bins) == fewest(lengths, 100)
        beaten += len(bins) < len(best_fit([], lengths, 100))
    assert beaten


def test_injection_keeps_the_pieces_and_the_chosen_sequences():
    bins = [[60, 30], [50, 50], [40, 30, 20], [10]]
    got = inject(bins, [[60, 40], [50, 50], [60, 30]], 100)
    assert lengths_of(got) == lengths_of(bins) and max(map(sum, got)) <= 100
    assert sorted([60, 40]) in map(sorted, got) and [50, 50] in got


@pytest.mark.parametrize("island_pieces", [100_000, 40])
def test_texts_are_packed_whole(spark, monkeypatch, island_pieces):
    from tokenizers import Tokenizer

    monkeypatch.setattr(best_fit_packing, "ISLAND_PIECES", island_pieces)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["Straße", "don't", "İi ΑΣ", "éa", "12,5", "日本語", "a b", "x\x1fy", "<|endoftext|>", "tab\tnew\n\nline"],
                                  k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "", "  ", "word " * 700, texts[0], texts[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, island int").repartition(4)
    got = pack_best_fit(token_pieces(df, path, end_id=1, capacity=200), capacity=200).collect()

    tokenizer, documents, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in got:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in rows:
        ids, start = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for k, r in enumerate(sorted(documents[i], key=lambda r: r.piece)):
            part = ids[start:start + 200]
            assert (r.piece, r.start, r.length, r.ids_crc32) == (k, start, len(part), zlib.crc32(part.tobytes()))
            start += len(part)
        assert start == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 200
    islands = -(-len(got) // island_pieces)
    assert len(sequences) < len(best_fit([], [r.length for r in got], 200)) + islands


def test_words_are_encoded_once_and_many_at_a_time():
    """Invented texts: odd blanks, control characters and special tokens inside words."""
    from tokenizers import Tokenizer

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.calls = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.calls += len(texts)
            return self.tokenizer.encode_batch_fast(texts, **options)

    tokenizer, rng = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), random.Random(4)
    parts = ["Straße", "don't", "ΑΣ", "e\u0301", "\u0301", "12,5", "日本", "\x00", " \x00 ", "\x85", "\u3000", "\v", "\n", "\t", " ", " ", "<|endoftext|>", "x" * 50]
    odd = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    plain = [" ".join(f"word{rng.randrange(5000)}" for _ in range(100)) for _ in range(100)]
    counting = Counting(tokenizer)
    words = WordIds(counting)
    for texts in (plain, plain, [None, "", *odd]):
        expected = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert words(pa.array(["left out", *texts])[1:]) == expected
        assert texts is not plain or counting.calls < 100


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, piece int, start long, length long, ids_crc32 long")
    assert pack_best_fit(empty).collect() == []
