"""Exact top-k inner products over vectors that are stored in slices of their components.

No task sees a whole vector, only partial scores. Three phases keep the exchange small:
each slice gives its best partial scores, whose rows' full scores bound the k-th best score
from below; every slice then gives all entries that reach its even share of that bound, since
a row below the share everywhere can't reach the bound; and rows whose missing parts could
still lift them over the bound are resolved from all slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tagpulse.llm.storage import Workspace
from tagpulse.llm.vectors import query_blocks, ranked, to_matrix, valid_vectors

SLICES = 2
SCALE = 256
ROWS = 2048
PARTIAL = "query long, row long, slice int, score double"


def _slice_of(queries: np.ndarray, number: int) -> np.ndarray:
    return np.array_split(queries, SLICES, axis=1)[number]


def _partial_scores(batches: Iterator[pa.RecordBatch], queries: np.ndarray):
    """Per slice number and bounded group of rows: their keys, ids and partial scores (queries, rows)."""
    for batch in batches:
        numbers = batch.column("slice").to_numpy()
        for number in np.unique(numbers):
            rows = batch.filter(pa.array(numbers == number))
            for k in range(0, rows.num_rows, ROWS):
                part = rows.slice(k, ROWS)
                yield (int(number), part.column("row").to_numpy(), part.column("vec_id").to_numpy(),
                       _slice_of(queries, number) @ to_matrix(part.column("part")).T)


def _entries(query: np.ndarray, rows: np.ndarray, number: int, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query.astype(np.int64)), pa.array(rows), pa.array(np.full(len(rows), number, np.int32)),
                                       pa.array(scores)], names=["query", "row", "slice", "score"])


def _best_entries(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Each slice's ``k`` best partial scores per query, over all rows of the task."""
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for number, rows, vec_ids, scores in _partial_scores(batches, queries):
        scores[ids[:, None] == vec_ids] = -np.inf
        rows = np.broadcast_to(rows, scores.shape)
        if number in best:
            rows, scores = (np.concatenate(x, axis=1) for x in zip(best[number], (rows, scores)))
        top = np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]
        best[number] = np.take_along_axis(rows, top, axis=1), np.take_along_axis(scores, top, axis=1)
    for number, (rows, scores) in best.items():
        query, place = np.nonzero(np.isfinite(scores))
        yield _entries(query, rows[query, place], number, scores[query, place])


def _sufficient_entries(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, share: np.ndarray) -> Iterator[pa.RecordBatch]:
    """All partial scores that reach the query's share of its bound."""
    for number, rows, vec_ids, scores in _partial_scores(batches, queries):
        query, place = np.nonzero((scores >= share[:, None]) & (ids[:, None] != vec_ids))
        yield _entries(query, rows[place], number, scores[query, place])


def _full_scores(batches: Iterator[pa.RecordBatch], queries: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        query = batch.column("query").to_numpy()
        scores = np.einsum("ij,ij->i", queries[query], to_matrix(batch.column("vector"))) if len(query) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("query", "row", "vec_id")), pa.array(scores)],
                                         names=["query", "row", "vec_id", "score"])


def _top_of_block(vectors: DataFrame, slices: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, work: Workspace) -> DataFrame:
    resolve = lambda pairs: pairs.join(vectors, "row").select("query", "row", "vec_id", "vector").mapInArrow(
        partial(_full_scores, queries=queries), "query long, row long, vec_id long, score double")

    first = slices.mapInArrow(partial(_best_entries, ids=ids, queries=queries, k=k), PARTIAL)
    known = resolve(first.select("query", "row").distinct()).withColumnRenamed("query", "query_id")
    lowest = ranked(known, k).groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("bound")).toArrow()  # one row per query
    bound = np.full(len(ids), -np.inf)
    enough = lowest.column("n").to_numpy() >= k
    bound[lowest.column("query_id").to_numpy()[enough]] = lowest.column("bound").to_numpy()[enough]

    entries = slices.mapInArrow(partial(_sufficient_entries, ids=ids, queries=queries, share=bound / SLICES), PARTIAL)
    bounds = work.spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids, "bound": bound}))
    seen = (entries.groupBy("query", "row").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("parts"))
            .join(F.broadcast(bounds), "query")  # one row per query of the block
            .where(F.expr(f"score + ({SLICES} - parts) * (bound / {SLICES}) >= bound")))
    seen = work.keep(seen, "seen")
    whole = (seen.where(F.col("parts") == SLICES).join(vectors.select("row", "vec_id"), "row")
             .select("query", "row", "vec_id", "score"))
    rest = resolve(seen.where(F.col("parts") < SLICES).select("query", "row"))
    return whole.union(rest).join(F.broadcast(bounds), "query").where("score >= bound").select("query_id", "row", "vec_id", "score")


def top_scores(rows: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For every query row, exactly its ``k`` highest integer inner products with other rows.

    Components x count as floor(256 * x); scores must stay below 2^53. ``is_query`` is a condition
    on vec_id. Returns query_id, rank (from 1, ties to smaller ids), vec_id and score. Null vectors
    and those with null or non-finite components take no part. Rows that share the query's id count
    as the query's own, and the best of their scores counts. Other rows that share an id are matches
    of their own.
    """
    work = Workspace(rows.sparkSession, "top-scores")
    vectors = valid_vectors(rows, id_column, vector_column, zero=True)
    vectors = work.keep(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", F.transform(
        "vector", lambda x: F.floor(x * SCALE).cast("double")).alias("vector")), "vectors")
    width = vectors.select(F.size("vector")).limit(1).collect()
    edges = np.cumsum([0, *(len(x) for x in np.array_split(np.arange(width[0][0] if width else 0), SLICES))]).tolist()
    part = F.array(*(F.slice("vector", a + 1, b - a) for a, b in zip(edges[:-1], edges[1:])))
    slices = work.keep(vectors.select("row", "vec_id", F.posexplode(part).alias("slice", "part")).repartition("slice", "row"), "slices")
    found = [_top_of_block(vectors, slices, ids, queries, k, work) for ids, queries in query_blocks(vectors, is_query)]
    found = reduce(DataFrame.union, found) if found else rows.sparkSession.createDataFrame([], "query_id long, row long, vec_id long, score double")
    found = found.groupBy("query_id", "row", "vec_id").agg(F.max("score").alias("score"))
    return ranked(found, k).withColumn("score", F.col("score").cast("long"))
