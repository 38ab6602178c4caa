"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by the order of its nearest pivots. Every shard of the index keeps an
inverted file per pivot: which vectors have it among their nearest, and in which place. The file
is one byte per vector of the shard, so that a search reads it from end to end. A search adds up
footrule distances between orders from the files of the query's own pivots, and scores the share
of vectors that lie closest with their true inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tagpulse.llm.storage import Workspace
from tagpulse.llm.vectors import best_of, query_blocks, ranked, to_matrix, valid_vectors

PIVOTS, NEAREST = 256, 64  # places are counted in bytes: NEAREST is 255 at most
RERANKED = 0.25  # of every shard; keeps recall the same at every size
SHARD = 5000  # vectors; every shard answers a query with its best k
_PARTS = ("ids", "vectors", "files")
FOUND = "query_id long, vec_id long, score double"


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots (unit vectors), nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def inverted_files(orders: np.ndarray, pivots: int) -> np.ndarray:
    """A row per pivot: how many places from the end of each vector's order it stands, 0 where it is missing."""
    files = np.zeros((pivots, len(orders)), np.uint8)
    files[orders, np.arange(len(orders))[:, None]] = np.arange(orders.shape[1], 0, -1)
    return files


def closeness(files: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How much closer each vector's order is to ``order`` than one without a common pivot.

    Where a pivot is missing it counts as one place behind the last. A common pivot then brings
    the footrule down by twice the smaller of its two places from the end; half of that is summed.
    """
    return np.minimum(files[order], np.arange(len(order), 0, -1, dtype=np.uint8)[:, None]).sum(0, dtype=np.int32)


def _shard_row(rows: pa.Table, pivots: np.ndarray) -> pa.Table:
    """One shard as a row of arrays: its vectors, and the pivots' inverted files."""
    vectors = to_matrix(rows.column("vector").combine_chunks())
    columns = (rows.column("vec_id").to_numpy(), vectors, inverted_files(nearest_pivots(vectors, pivots), len(pivots)))
    return pa.table({name: pa.array([c.tobytes()], pa.binary()) for name, c in zip(_PARTS, columns)})


def _search(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, orders: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, vectors, files = (np.frombuffer(row[c], t) for c, t in zip(_PARTS, (np.int64, float, np.uint8)))
            vectors, files, out = vectors.reshape(len(ids), -1), files.reshape(-1, len(ids)), []
            count = min(len(ids), max(2 * k, int(np.ceil(RERANKED * len(ids)))))
            for id_, query, order in zip(query_ids, queries, orders):
                closer = closeness(files, order)
                closer[ids == id_] = -1
                near = best_of(closer, ids, count)
                near = near[closer[near] >= 0]
                scores = vectors[near] @ query
                best = best_of(scores, ids[near], k)
                out.append((np.full(len(best), id_), ids[near][best], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])


def build_index(vectors: DataFrame, work: Workspace) -> tuple[DataFrame, np.ndarray]:
    """Index every row of (vec_id, vector); pivots are PIVOTS vectors chosen by a hash of the id."""
    pivots = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).toArrow().column("vector").combine_chunks()
    pivots = to_matrix(pivots) if len(pivots) else np.zeros((0, 1))
    pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    count = max(1, -(-vectors.count() // SHARD))
    shards = vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("shard")).applyInArrow(
        lambda rows: _shard_row(rows, pivots), ", ".join(f"{c} binary" for c in _PARTS))
    return work.keep(shards, "shards"), pivots


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """For every query row, about its ``k`` nearest other rows by inner product.

    ``is_query`` is a condition on vec_id. Returns query_id, rank (from 1, ties to smaller ids),
    vec_id and score. Null or zero vectors and those with null or non-finite components take no
    part. A row that shares the query's id counts as the query's own.
    """
    work = Workspace(rows.sparkSession, "permutation-index")
    vectors = valid_vectors(rows, id_column, vector_column, zero=False)
    shards, pivots = build_index(vectors, work)
    found = [shards.mapInArrow(partial(_search, query_ids=ids, queries=queries, orders=nearest_pivots(queries, pivots), k=k), FOUND)
             for ids, queries in query_blocks(vectors, is_query)]
    found = reduce(DataFrame.union, found) if found else rows.sparkSession.createDataFrame([], FOUND)
    return ranked(found, k)
