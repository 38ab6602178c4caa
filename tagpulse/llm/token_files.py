"""Token ids of documents in ORC files that can be read by stripe and pruned by id.

A row holds one document's ids; runs of small integers are packed by ORC's integer encoding.
Rows lie in ascending doc_id order over all files, row indexes and Bloom filters cover doc_id,
and every row says where its ids start within its file group (``shard``), so the place of a
document in the whole sequence needs only one total per shard.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tagpulse.llm.pieces import PieceCache, default_tokenizer, special_tokens
from tagpulse.llm.words import by_size

SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
ROW_INDEX_STRIDE = 1000


@lru_cache(maxsize=1)
def _pieces(path: str) -> PieceCache:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = lambda pieces: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
    return PieceCache(encode, special_tokens(path))


def _token_rows(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    shard, start, end = TaskContext.get().partitionId(), 0, end_id.to_bytes(4, "little")
    for batch in by_size(batches):
        rows = [ids + end for ids in _pieces(path).ids([t or "" for t in batch.column("text").to_pylist()])]
        sizes = np.array([len(ids) // 4 for ids in rows], np.int64)
        ends = np.cumsum(sizes)
        ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                       pa.array(np.frombuffer(b"".join(rows), np.int32)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.full(len(rows), shard, np.int32)), pa.array(start + ends - sizes), pa.array(sizes), ids],
            names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])
        start += int(ends[-1])


def write_token_files(documents: DataFrame, folder: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encode every whole ``text`` (null: empty), end it with ``end_id`` and write it to a new ``folder``.

    Rows of equal doc_id follow each other in the order of their texts; a null doc_id comes first.
    """
    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(partial(_token_rows, path=tokenizer or default_tokenizer(), end_id=end_id), SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", ROW_INDEX_STRIDE)
     .option("compression", "zstd").orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All rows with ``start``, the number of ids that all earlier documents have.

    A filter on doc_id reaches the files' indexes and Bloom filters.
    """
    rows = spark.read.schema(SCHEMA).orc(folder)
    totals = rows.groupBy("shard").agg(F.max(F.col("shard_start") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        values, ends = np.asarray(ids.values).astype("<u4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(rows: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the unsigned CRC-32 of each row's ids as little-endian 32-bit integers."""
    return rows.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
