"""Token ids against the tokenizers library, their files, and packing against brute force."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagpulse.llm.bpe import BytePairCodec, decode_ids, encode_texts, token_digests
from tagpulse.llm.packing import best_buckets, pack_by_length, token_lengths
from tagpulse.llm.pieces import default_tokenizer
from tagpulse.llm.token_files import read_token_files, token_checksums, write_token_files

PARTS = ["a", "the", "é", " ", "  ", "\n", "\r\n", "'s", "'ll", "'", "!", "...", "1", "234", "漢字", "😀", "<|endoftext|>", "<|endof",
         "\x1c", "\x85", "\xa0", "​", "\0", "x" * 50, "ab" * 40, "aaaa", " the", "-", "́", "²", "﻿"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def odd_texts(n: int) -> list[str]:
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(n)]
    texts += ["".join(rng.choices(PARTS[:14] + ["ñandú", "\x1c", "\x0b", "_", "×"], k=rng.randrange(12))) for _ in range(n)]
    return texts + ["a" * 5000, "".join(rng.choices("abcde", k=20_000))]


def test_ids_and_texts_match_the_library(library):
    codec, texts = BytePairCodec(default_tokenizer()), odd_texts(3000)
    for text, ids in zip(texts, codec.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_invalid_bytes_decode_as_in_the_library(library):
    codec, rng = BytePairCodec(default_tokenizer()), np.random.default_rng(2)
    for _ in range(500):
        ids = rng.integers(0, 50_257, 6)
        assert codec.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, t, i) for i, t in enumerate([None, "", *odd_texts(150)])]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(4)


def test_round_trip_in_spark(documents, library):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in decode_ids(encode_texts(documents)).collect():
        assert r.decoded == texts[r.doc_id]
    for r in token_digests(documents).collect():
        ids = np.array(library.encode(texts[r.doc_id], add_special_tokens=False).ids, "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_token_files(spark, documents, library):
    folder = os.path.join(tempfile.mkdtemp(), "tokens")
    write_token_files(documents, folder, end_id=2)
    got, start = {r.doc_id: r for r in token_checksums(read_token_files(spark, folder)).collect()}, 0
    for doc_id, text, _ in sorted(documents.collect()):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert got[doc_id][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert [r.doc_id for r in read_token_files(spark, folder).where("doc_id = 6").collect()] == [6]
    write_token_files(documents.where("false"), folder + "-none", end_id=2)
    assert read_token_files(spark, folder + "-none").collect() == []


def test_best_buckets_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(60):
        lengths = np.sort(rng.choice(np.arange(1, 40), rng.integers(1, 8), replace=False))
        counts, k = rng.integers(1, 9, len(lengths)), int(rng.integers(1, 5))
        padding = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))
        tried = (padding([*ends, lengths[-1]]) for r in range(min(k, len(lengths))) for ends in itertools.combinations(lengths[:-1], r))
        ends = best_buckets(lengths, counts, k)
        assert len(ends) <= k and padding(ends) == min(tried)


def test_batches_hold_every_token_once(spark):
    sizes = [0, None, 5, 5, 7, 100, 2048, 2049, 10_000, *range(1, 300)]
    lengths = spark.createDataFrame([(i, n, "x") for i, n in enumerate(sizes)], "doc_id long, doc_tokens long, batch string")
    rows = pack_by_length(lengths, batch_tokens=4096).collect()
    spans = {i: sorted((r.first_token, r.n_tokens) for r in rows if r.doc_id == i) for i in range(len(sizes))}
    for i, n in enumerate(sizes):
        assert [a for a, _ in spans[i]] == list(range(0, max(n or 0, 1), 2048)) and sum(b for _, b in spans[i]) == (n or 0)
    batches = {}
    for r in rows:
        if r.n_tokens:
            assert r.n_tokens <= r.bucket_tokens
            batches.setdefault(r.batch, []).append(r.bucket_tokens)
    assert sorted(batches) == list(range(len(batches)))
    assert all(len(set(b)) == 1 and (sum(b) <= 4096) for b in batches.values())
    assert pack_by_length(lengths.where("false")).collect() == []


def test_lengths_count_whole_texts(documents, library):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert all(r.doc_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids) for r in token_lengths(documents).collect())
