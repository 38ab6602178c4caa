"""Toxicity of documents by a recurrent network over overlapping windows of words.

A word enters the network as learned character and word features: how far the word itself,
and the character trigrams it is made of, lean towards the toxic documents of the labelled
sample. A bidirectional gated recurrent layer reads windows of words in context, attention
pools its states, and a document's score is that of its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagpulse.llm.recurrent import Adam, AttentiveGru
from tagpulse.llm.words import by_size, byte_codes, hash_words, text_bytes

WINDOW, STRIDE = 32, 16
TRIGRAM_BITS = 14
PRIOR = 4.0  # documents' worth of doubt about every word and trigram
LEAST_DOCUMENTS = 3
DECAY = 0.3
_CODES = byte_codes(bytes(b for b in range(128) if not chr(b).isalpha()))


def _leaning(toxic: np.ndarray, other: np.ndarray, n: int, m: int) -> np.ndarray:
    """Smoothed log ratio of a feature's share of ``n`` toxic and ``m`` other documents."""
    doubt = PRIOR * n / (n + m), PRIOR * m / (n + m)
    return (np.log((toxic + doubt[0]) / n) - np.log((other + doubt[1]) / m)).astype(np.float32)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A bucket for each byte with its two neighbours; separators all count as the same edge."""
    codes = np.concatenate([np.zeros(1, np.uint64), _CODES[data], np.zeros(1, np.uint64)])
    mixed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xBF58476D1CE4E5B9) \
        + codes[2:] * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(64 - TRIGRAM_BITS - 9)).astype(np.int32) & ((1 << TRIGRAM_BITS) - 1)


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    for batch in by_size([pa.RecordBatch.from_arrays([texts], names=["text"])]):
        yield batch.column("text")


class ToxicityModel:
    """Fitted by ``fit``; holds a vocabulary of bounded size and the network's weights."""

    def __init__(self, hidden: int = 8, seed: int = 7):
        self.network = AttentiveGru(5, hidden, seed)
        self.constant: float | None = 0.0
        self.vocabulary = np.zeros(0, np.uint64)

    def _features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Features per word, (words + 1, 5) with a last row for padding, and each text's first word."""
        data, offsets = text_bytes(texts)
        words, first, starts, inside = hash_words(data, offsets, _CODES)
        features = np.zeros((len(words) + 1, 5), np.float32)
        if len(words):
            place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
            known = self.vocabulary[place] == words
            features[:-1, 0] = np.where(known, self.word_leaning[place], 0)
            features[:-1, 1] = known
            leaning = self.trigram_leaning[_trigrams(data)]
            leaning *= inside
            lengths = np.add.reduceat(inside, starts, dtype=np.float32)
            features[:-1, 2] = np.add.reduceat(leaning, starts) / lengths
            features[:-1, 3] = np.maximum.reduceat(leaning, starts)
            features[:-1, 4] = np.minimum(lengths, 20) / 10
        return features, first

    @staticmethod
    def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word positions (WINDOW, windows), which of them are real, and each text's first window."""
        counts = np.diff(first)
        per_text = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
        ends = np.cumsum(per_text)
        start = np.repeat(first[:-1], per_text) + STRIDE * (np.arange(ends[-1]) - np.repeat(ends - per_text, per_text))
        places = start + np.arange(WINDOW)[:, None]
        present = places < np.repeat(first[1:], per_text)
        return np.where(present, places, first[-1]), present, ends - per_text

    def _count(self, texts: pa.Array, labels: np.ndarray) -> None:
        """Learn how words and trigrams lean from how many documents of either kind hold them."""
        toxic, other = int(labels.sum()), int((1 - labels).sum())
        distinct, counts, row = [], np.zeros((2, 1 << TRIGRAM_BITS)), 0
        for part in _parts(texts):
            data, offsets = text_bytes(part)
            words, first, _, _ = hash_words(data, offsets, _CODES)
            buckets = _trigrams(data)
            for a, b, start, end in zip(first[:-1], first[1:], offsets[:-1], offsets[1:]):
                distinct.append(np.unique(words[a:b]))
                counts[int(labels[row]), np.unique(buckets[start:end])] += 1
                row += 1
        vocabulary, where, seen = np.unique(np.concatenate(distinct), return_inverse=True, return_counts=True)
        marked = np.bincount(where, np.repeat(labels, [len(d) for d in distinct]), len(vocabulary))
        common = seen >= LEAST_DOCUMENTS
        self.vocabulary = np.append(vocabulary[common], np.uint64(2 ** 64 - 1))
        self.word_leaning = np.append(_leaning(marked[common], (seen - marked)[common], toxic, other), np.float32(0))
        self.trigram_leaning = _leaning(counts[1], counts[0], toxic, other)

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int = 250, batch: int = 256, seed: int = 3) -> "ToxicityModel":
        """Learn from whole labelled texts (1 toxic, 0 not).

        One part of them teaches the word and character features, the other the network, so
        that the network meets features as they are on unseen texts. Without both classes in
        both parts every text gets the share of toxic ones as its score.
        """
        rng = np.random.default_rng(seed)
        counted = np.zeros(len(labels), bool)
        for label in (0, 1):
            rows = rng.permutation(np.flatnonzero(labels == label))
            counted[rows[:len(rows) // 2]] = True
        if min(labels[counted].sum(), labels[~counted].sum(), (1 - labels[counted]).sum()) < 1:
            self.constant = float(labels.mean()) if len(labels) else 0.0
            return self
        self.constant = None
        self._count(texts.filter(pa.array(counted)), labels[counted])

        # A toxic document need not be toxic throughout: each teaches by its most suspicious window.
        lessons, real, labels = [], [], labels[~counted]
        for part in _parts(texts.filter(pa.array(~counted))):
            features, first = self._features(part)
            places, present, owner = self._windows(first)
            suspicion = np.where(present, features[places, 0], -9).max(axis=0)
            chosen = [a + np.argmax(suspicion[a:b]) for a, b in zip(owner, [*owner[1:], len(suspicion)])]
            lessons.append(features[places[:, chosen]].transpose(0, 2, 1))
            real.append(present[:, chosen])
        lessons, real = np.concatenate(lessons, axis=2), np.concatenate(real, axis=1)
        optimiser = Adam(self.network.weights, 0.01, DECAY)
        for _ in range(steps):
            part = rng.integers(0, len(labels), batch)
            optimiser.step(self.network.gradients(lessons[:, :, part], real[:, part], labels[part].astype(np.float32))[1])
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's highest window score; a text without words is one empty window."""
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        features, first = self._features(texts)
        places, present, owner = self._windows(first)
        scores = np.empty(places.shape[1])
        for k in range(0, len(scores), 4096):
            x = np.ascontiguousarray(features[places[:, k:k + 4096]].transpose(0, 2, 1))
            scores[k:k + 4096] = self.network.predict(x, present[:, k:k + 4096])
        return np.maximum.reduceat(scores, owner)


def train_toxicity(documents: DataFrame, labels: DataFrame, toxic_rows: int = 1500, other_rows: int = 5000,
                   longest: int = 10_000) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` holds doc_id and toxic (rows with a null in either are left out). At most
    ``toxic_rows`` and ``other_rows`` documents, of at most ``longest`` characters each, reach
    the driver; the choice depends on a hash of their ids alone.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(toxic_rows).union(
        known.where("toxic = 0").orderBy(order).limit(other_rows))
    rows = (documents.select("doc_id", "text").where(F.length("text") <= longest)
            .join(F.broadcast(chosen), "doc_id").select("text", "toxic", "doc_id").toArrow())
    rows = rows.sort_by("doc_id").combine_chunks()
    if not rows.num_rows:
        return ToxicityModel()
    return ToxicityModel().fit(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy())


def _score_rows(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        scores = pa.array(model.score(batch.column("text")), pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "toxicity_score"])


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score`` (0 to 1, higher: more likely toxic) to rows that have a ``text``.

    Every window of every text is scored; null and empty texts get the score of an empty window.
    A column of that name in the input is replaced.
    """
    documents = documents.drop("toxicity_score")
    schema = documents.withColumn("toxicity_score", F.lit(0.0)).schema
    return documents.mapInArrow(partial(_score_rows, model=model), schema)
