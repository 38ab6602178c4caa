"""Shared steps of vector search: valid vectors, bounded blocks of queries, best rows per query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

QUERY_BLOCK = 4096


def valid_vectors(rows: DataFrame, id_column: str, vector_column: str, zero: bool, *keep: str) -> DataFrame:
    """(vec_id, vector of doubles, columns to ``keep``) of all vectors without null or non-finite components.

    Rows with a null id, empty vectors and, unless ``zero``, vectors of zeros alone take no part,
    nor do vectors of another length than most (of equally frequent lengths, the largest counts).
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = (rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"), *keep)
               .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & (F.size("vector") > 0)))
    if not zero:
        vectors = vectors.where(F.exists("vector", lambda x: x != 0))
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.agg(F.max(F.struct("n", "length"))["length"]).first()[0] or 0
    return vectors.where(F.size("vector") == usual)


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """The rows of a column of equally long lists, as doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def query_blocks(vectors: DataFrame, is_query: Column) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries, in blocks of about QUERY_BLOCK by a hash of the id."""
    queries = vectors.where(is_query)
    blocks = -(-queries.count() // QUERY_BLOCK)
    for k in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toArrow()
        if rows.num_rows:
            yield rows.column("vec_id").to_numpy(), to_matrix(rows.column("vector").combine_chunks())


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per query of (query_id, vec_id, score), numbered from 1."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
