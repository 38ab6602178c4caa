"""Short codes for vectors: every part of a vector is replaced by the nearest entry of a codebook.

Codebooks are learned by Lloyd's method. Each entry's parts live with its owners: groups by
(position of the part, entry, salt), stored in as many buckets. In every round the owners add up
the parts they hold, which gives the new entries, and only the parts that now lie nearer to
another entry move there; all others are read, kept and stored without a shuffle.

Components are whole numbers throughout, so results do not depend on the order of any sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagpulse.llm.storage import Workspace
from tagpulse.llm.vectors import to_matrix, valid_vectors
from tagpulse.session import table_name_for

OWNER = ["position", "entry", "salt"]
OWNER_PARTS = 100_000  # how many parts one owner holds at most, on average, even if an entry takes all
EXACT = 2.0 ** 53  # whole numbers up to here are exact as doubles


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (ties to the lower index) and the squared distance to it."""
    distances = (parts * parts).sum(axis=1)[:, None] - 2 * parts @ codebook.T + (codebook * codebook).sum(axis=1)
    entries = distances.argmin(axis=1)
    return entries, distances[np.arange(len(parts)), entries]


def _rows(position: np.ndarray, entry: np.ndarray, salt: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    keys = [pa.array(np.asarray(c, np.int32)) for c in (position, entry, salt)]
    return pa.RecordBatch.from_arrays([*keys, *(pa.array(c.astype(np.int64)) for c in parts.T)],
                                      names=[*OWNER, *(f"v{k}" for k in range(parts.shape[1]))])


def _columns(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Position, entry and salt of each row, and its part as doubles."""
    keys = (rows.column(c).to_numpy() for c in OWNER)
    return *keys, np.column_stack([rows.column(c).to_numpy().astype(np.float64) for c in rows.schema.names[len(OWNER):]])


def _first_places(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The parts of whole vectors, each with its nearest entry."""
    width = codebooks.shape[2]
    for batch in batches:
        vectors, salt = to_matrix(batch.column("vector")), batch.column("salt").to_numpy()
        for position, codebook in enumerate(codebooks):
            parts = vectors[:, position * width:(position + 1) * width]
            yield _rows(np.full(len(parts), position), nearest(parts, codebook)[0], salt, parts)


def _leaving(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The parts that lie nearer to another entry than their owner's, with that entry."""
    for batch in batches:
        position, entry, salt, parts = _columns(batch)
        for p in np.unique(position):
            here = np.flatnonzero(position == p)
            now = nearest(parts[here], codebooks[p])[0]
            moved = now != entry[here]
            here = here[moved]
            yield _rows(position[here], now[moved], salt[here], parts[here])


def _settled(key: tuple, held: pa.Table, arriving: pa.Table, codebooks: np.ndarray) -> pa.Table:
    """What an owner holds after the others' parts have arrived and its own have left."""
    if held.num_rows:
        position, entry, _, parts = _columns(held)
        held = held.filter(pa.array(nearest(parts, codebooks[position[0]])[0] == entry))
    return pa.concat_tables([held, arriving.select(held.schema.names)])


def _store(parts: DataFrame, work: Workspace) -> DataFrame:
    """Write parts in buckets by owner, so that reading them by owner needs no shuffle."""
    path, table = work.path("owners"), table_name_for("owners", work.folder)
    buckets = int(work.spark.conf.get("spark.sql.shuffle.partitions"))
    parts.write.format("parquet").bucketBy(buckets, *OWNER).option("path", path).saveAsTable(table)
    stored = work.spark.table(table)
    stored.schema  # resolved now: buckets are known from the catalog alone, which then forgets the table but not its files
    work.spark.sql(f"DROP TABLE {table}")
    return stored


def _updated(codebooks: np.ndarray, parts: DataFrame) -> np.ndarray:
    """Codebooks whose entries are the floored means of their parts; unused entries stay."""
    values = parts.columns[len(OWNER):]
    total = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.sum(v).alias(v) for v in values))
    codebooks = codebooks.copy()
    # One row per entry of every codebook.
    for position, entry, n, *sums in total(total(parts.withColumn("n", F.lit(1)), *OWNER), "position", "entry").collect():
        codebooks[position, entry] = [s // n for s in sums]
    return codebooks


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int, *keep: str) -> DataFrame:
    """(vec_id, vector of floor(scale * x), columns to ``keep``) of all vectors without null or non-finite components."""
    return valid_vectors(rows, id_column, vector_column, True, *keep).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks for ``parts`` equal parts of whole-number vectors: an array (part, entry, component).

    Takes vec_id and vector. A codebook starts as that part of the vectors with the smallest
    vec_ids (of equal ids, the smallest vector comes first) and has fewer entries if there are
    fewer vectors. Each round assigns every part to its nearest entry, ties to the lower index,
    and moves each entry to the floored mean of its parts. No vectors give empty codebooks.
    A length that ``parts`` does not divide and components too large for exact sums are errors.
    """
    work = Workspace(vectors.sparkSession, "vector-codes")
    first = np.array([r.vector for r in vectors.orderBy("vec_id", "vector").limit(entries).collect()])
    if not len(first):
        return np.zeros((parts, 0, 0))
    n, reach = vectors.agg(F.count(F.lit(1)), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    if 4 * reach ** 2 * first.shape[1] >= EXACT:
        raise ValueError(f"components up to {reach} are too large for exact distances")
    codebooks = first.reshape(len(first), parts, -1).transpose(1, 0, 2)

    schema = ", ".join([*(f"{c} int" for c in OWNER), *(f"v{k} long" for k in range(codebooks.shape[2]))])
    salts = -(-n // OWNER_PARTS)
    placed = (vectors.select("vector", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("salt"))
              .mapInArrow(partial(_first_places, codebooks=codebooks), schema))
    held = _store(placed.repartition(*OWNER), work)
    for _ in range(rounds - 1):
        codebooks = _updated(codebooks, held)
        moving = held.mapInArrow(partial(_leaving, codebooks=codebooks), schema)
        held = _store(held.groupBy(*OWNER).cogroup(moving.groupBy(*OWNER)).applyInArrow(
            partial(_settled, codebooks=codebooks), schema), work)
    return _updated(codebooks, held)


def _coded(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    width = codebooks.shape[2]
    for batch in batches:
        vectors = to_matrix(batch.column("vector"))
        found = [nearest(vectors[:, k * width:(k + 1) * width], codebook) for k, codebook in enumerate(codebooks)]
        codes, errors = np.array([f[0] for f in found], np.uint8).T, sum(f[1] for f in found)
        rest = [c for c in batch.schema.names if c != "vector"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in rest), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors.astype(np.int64))],
            names=[*rest, "code", "error"])


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace ``vector`` by ``code``, one byte per part, and ``error``, the squared distance to what it stands for.

    All other columns stay. Codebooks hold at most 256 entries.
    """
    rest = vectors.drop("vector", "code", "error")
    schema = rest.withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}).schema
    return vectors.select(*rest.columns, "vector").mapInArrow(partial(_coded, codebooks=codebooks), schema)
