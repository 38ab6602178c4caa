"""Batches of sequences of similar length, with as little padding as possible.

Documents are cut into sequences that fit the model's context. Dynamic programming over the
histogram of all sequence lengths picks the bucket lengths that need the least padding
overall. Inside a bucket, sequences fill batches up to a budget of (padded) tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagpulse.llm.bpe import codec
from tagpulse.llm.pieces import default_tokenizer
from tagpulse.llm.storage import Workspace
from tagpulse.llm.words import by_size
from tagpulse.operators.ordering import with_position


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The (at most ``buckets``) bucket lengths with the least total padding.

    ``lengths`` are ascending and distinct; the last bucket is as long as the longest sequence.
    """
    n = len(lengths)
    if not n:
        return []
    rows, tokens = (np.concatenate([[0], np.cumsum(x, dtype=np.float64)]) for x in (counts, counts * lengths))
    least, choice = np.full(n + 1, np.inf), []
    least[0] = 0
    for _ in range(min(buckets, n)):
        now, picked = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        now[0] = 0
        for j in range(1, n + 1):  # a bucket of length lengths[j - 1] takes everything after i
            padding = least[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            picked[j] = padding.argmin()
            now[j] = padding[picked[j]]
        least = now
        choice.append(picked)
    ends, j = [], n
    for picked in reversed(choice):
        if j:
            ends.append(int(lengths[j - 1]))
            j = picked[j]
    return ends[::-1]


def _length_rows(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        ids = codec(path).cache.ids([t or "" for t in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64())],
                                         names=["doc_id", "doc_tokens"])


def token_lengths(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and doc_tokens, the number of tokens of every whole text (null: 0)."""
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_length_rows, path=tokenizer or default_tokenizer()), "doc_id long, doc_tokens long")


def pack_by_length(lengths: DataFrame, context: int = 2048, buckets: int = 12, batch_tokens: int = 65_536) -> DataFrame:
    """Assign documents to batches: one row per sequence of at most ``context`` tokens.

    Takes doc_id and doc_tokens. Returns doc_id, first_token (where the sequence starts in its
    document), n_tokens, bucket_tokens (its padded length) and batch, numbered over all buckets;
    the sequences of a batch share a bucket and have at most ``batch_tokens`` padded tokens, one
    sequence at least. Documents without tokens (null counts as 0) have one row with a null bucket
    and batch. Rows that share a doc_id are packed one by one.
    """
    work = Workspace(lengths.sparkSession, "packing")
    total = F.coalesce(F.greatest("doc_tokens", F.lit(0)), F.lit(0))
    sequences = work.keep(
        lengths.select("doc_id", total.alias("total"))
        .withColumn("first_token", F.explode(F.expr(f"sequence(0L, greatest(total - 1, 0L), {context}L)")))
        .select("doc_id", "first_token", F.least(F.col("total") - F.col("first_token"), F.lit(context)).alias("n_tokens")), "sequences")
    # One row per length up to the context.
    histogram = np.array(sequences.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect(), np.int64).reshape(-1, 2)
    ends, low, position, batch, plan = best_buckets(*histogram.T, buckets), 0, 0, 0, []
    for end in ends:
        rows, size = int(histogram[(histogram[:, 0] > low) & (histogram[:, 0] <= end), 1].sum()), max(1, batch_tokens // end)
        plan.append((end, position, size, batch))
        low, position, batch = end, position + rows, batch - (-rows // size)

    def of_bucket(column: int):
        """A value of the plan, by sequence length: at most ``buckets`` branches."""
        value = F.lit(None).cast("long")
        for row in reversed(plan):
            value = F.when(F.col("n_tokens") <= row[0], F.lit(row[column]).cast("long")).otherwise(value)
        return value

    placed = with_position(sequences.where("n_tokens > 0").withColumn("bucket_tokens", of_bucket(0)),
                           [F.col("bucket_tokens"), F.col("doc_id"), F.col("first_token")], "position")
    inside = F.floor((F.col("position") - 1 - of_bucket(1)) / of_bucket(2))
    columns = ["doc_id", "first_token", "n_tokens"]
    return placed.select(*columns, "bucket_tokens", (of_bucket(3) + inside).alias("batch")).union(
        sequences.where("n_tokens = 0").select(*columns, F.lit(None).cast("long"), F.lit(None).cast("long")))
