"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct word shingles. A sketch holds, per register, the
smallest of the set's exponentially distributed hash values on a logarithmic scale:
two sketches merge by taking the larger register, and equal registers are about as
frequent as the sets' Jaccard similarity. Bands of register values propose pairs, a joint
likelihood over both sketches drops hopeless ones, and the full sets decide.

Copies of one set are folded into a class before anything is compared. Large bands are not
expanded into all pairs: a pivot is compared with every member, and linked members fall into
one component, twice over with different pivots. Members of a band that still belong to
different components are then compared in blocks, by which bits an odd number of their shingles
falls on, by one bit of many minima and by how many shingles they can have in common at most.
Only likely pairs go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagpulse.llm.components import smallest_reachable
from tagpulse.llm.storage import Workspace
from tagpulse.llm.words import by_size, byte_codes, hash_words, mix, text_bytes

REGISTERS, BAND = 128, 4
SPACING = 1.001  # ratio of neighbouring register steps; close to 1 keeps equality near Jaccard
RATE, TOP = 20.0, (1 << 16) - 2
MARGIN = 0.2  # a pair is dropped unseen only if its estimate lies this far below the threshold
BLOCK = 1000  # members of one band that are compared with each other in one go
BITS = 2048  # one bit of as many minima, for members that stay undecided
DEVIATIONS = 6  # by how many standard deviations a pair may differ in more bits than at the threshold
_PLACES = mix(np.arange(11, 75, dtype=np.uint64)) | np.uint64(1)
_MULTIPLIERS = (mix(np.arange(10_001, 10_001 + BITS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(90_001, 90_001 + BITS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_SPACES = bytes([32, *range(9, 14)])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; texts of fewer words give one shingle."""
    words, starts, _, _ = hash_words(*text_bytes(texts), byte_codes(_SPACES))
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * _PLACES[k]
    rolled = mix(rolled)
    for first, end in zip(starts[:-1], starts[1:]):
        if end - first >= width:
            yield np.unique(rolled[first:end - width + 1])
        elif end > first:
            short = words[first:end] * _PLACES[:end - first]
            yield mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - first))
        else:
            yield rolled[:0]


def _minima(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of the set under each of ``count`` hash functions."""
    high, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(count, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(high), 512):
        np.minimum(least, (high[k:k + 512, None] * _MULTIPLIERS[:count] + _SHIFTS[:count]).min(axis=0), out=least)
    return least


def _bits(shingles: np.ndarray) -> np.ndarray:
    """One bit of each of BITS minima, scrambled: the plain bits of a minimum follow those of its shingle,
    so that in a small set all functions would share a few random bits."""
    least = _minima(shingles, BITS)
    return (((least ^ (least >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(31)).astype(np.uint8)


def _parities(shingles: np.ndarray) -> np.ndarray:
    """For each of BITS places, whether an odd number of the set's shingles falls on it.

    Every shingle that only one of two sets holds changes one place, so two sets never differ in
    more places than shingles. This bound loses no link and is nearly exact for small differences.
    """
    return (np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1).astype(np.uint8)


def _most_differing(percent: int) -> int:
    """In how many bits two sets at the threshold may differ."""
    unequal = (1 - percent / 100) / 2  # half of the unequal minima differ in their bit
    return int(BITS * unequal + DEVIATIONS * np.sqrt(BITS * unequal * (1 - unequal)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of one set (larger register: smaller exponential minimum)."""
    exponential = -np.log1p(-(_minima(shingles, REGISTERS) + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SPACING)) + TOP / 4, 0, TOP + 1).astype(np.uint16)


def merge_sketches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, from how often a register is larger, smaller or equal.

    ``a`` and ``b`` hold one sketch per row, ``n_a`` and ``n_b`` the set sizes.
    """
    larger, smaller = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - larger - smaller
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    step = (SPACING - 1) / SPACING

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * step) / np.log(SPACING)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * j), chance(v - u * j)
        return (larger * np.log(np.maximum(more, 1e-12)) + smaller * np.log(np.maximum(less, 1e-12))
                + equal * np.log(np.maximum(1 - more - less, 1e-12)))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(40):  # the likelihood has a single peak in j
        left, right = low + (high - low) / 3, high - (high - low) / 3
        rising = likelihood(left) < likelihood(right)
        low, high = np.where(rising, left, low), np.where(rising, high, right)
    return (low + high) / 2


def _sketch_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        sizes, digests, registers = [], [], []
        for shingles in shingle_sets(batch.column("text"), width):
            sizes.append(len(shingles))
            if len(shingles):
                tags = (shingles.sum(dtype=np.uint64), mix(shingles ^ _PLACES[0]).sum(dtype=np.uint64))
                digests.append(np.array(tags).tobytes())
                registers.append(sketch(shingles).tobytes())
            else:
                digests.append(None)
                registers.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(registers, pa.binary())], names=["doc_id", "n_shingles", "digest", "registers"])


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = REGISTERS // BAND
    for batch in batches:
        if batch.num_rows:
            values = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint64)
            keys = mix(mix(values) + np.tile(np.arange(bands, dtype=np.uint64), batch.num_rows))
            repeat = lambda name: np.repeat(batch.column(name).to_numpy(), bands)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(repeat("doc_id")), pa.array(repeat("n_shingles"))],
                names=["band", "doc_id", "n_shingles"])


def _likely(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if len(rows):
            a, b = (np.frombuffer(b"".join(rows[c]), np.uint16).reshape(len(rows), -1) for c in ("registers_a", "registers_b"))
            near = estimate_similarity(a, b, rows.n_a.to_numpy(), rows.n_b.to_numpy()) >= threshold - MARGIN
            yield rows.loc[near, ["a", "b"]]


def _set_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            merged = np.sort(np.concatenate((x, y)))
            shared = int((merged[1:] == merged[:-1]).sum())
            keep.append(100 * shared >= percent * (len(merged) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, classes: DataFrame, documents: DataFrame, width: int, percent: int,
           work: Workspace) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    registers = classes.select("doc_id", "registers")
    side = lambda df, id_, value, name: df.select(F.col(df.columns[0]).alias(id_), F.col(value).alias(name))
    likely = work.keep(
        pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)").distinct()
        .join(side(registers, "a", "registers", "registers_a"), "a")
        .join(side(registers, "b", "registers", "registers_b"), "b")
        .mapInPandas(partial(_likely, threshold=percent / 100), "a long, b long"), "likely")
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct()
    sets = work.keep(documents.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi")
                     .mapInArrow(partial(_set_rows, width=width), "id long, shingles binary"), "sets")
    return work.keep(
        likely.join(side(sets, "a", "shingles", "set_a"), "a").join(side(sets, "b", "shingles", "set_b"), "b")
        .mapInArrow(partial(_confirmed, percent=percent), "a long, b long"), "confirmed")


def _own_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, limit=1 << 19):
        sets = list(shingle_sets(batch.column("text"), width))
        ids = np.repeat(batch.column("doc_id").to_numpy(), [len(s) for s in sets])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), pa.array(ids)], names=["shingle", "doc_id"])


def _undecided(members: DataFrame, groups: DataFrame, work: Workspace) -> DataFrame:
    """Members, with their component, of bands that more than one component shares."""
    labelled = work.keep(members.drop("component").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                         .withColumn("component", F.coalesce("component", "doc_id")), "labelled")
    mixed = (labelled.groupBy("band").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
             .where("_low < _high").select("band"))
    return work.keep(labelled.join(mixed, "band", "left_semi"), "undecided")


def _with_reach(members: DataFrame, documents: DataFrame, width: int, percent: int, work: Workspace) -> DataFrame:
    """Add ``reach``, how many shingles a member has in common with any others at all.

    No intersection can be larger, so members whose reach is below the threshold drop out.
    """
    texts = documents.select("doc_id", "text").join(members.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    owners = (texts.mapInArrow(partial(_own_shingles, width=width), "shingle long, doc_id long")
              .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other")))
    alone = owners.where("doc_id = other").groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone"))
    return work.keep(members.join(alone, "doc_id", "left").withColumn("reach", F.expr("n_shingles - coalesce(alone, 0)"))
                     .drop("alone").where(f"100 * reach >= {percent} * n_shingles"), "reach")


def _pivot_pairs(members: DataFrame, order: list[str]) -> DataFrame:
    """Every member of a band beside the band's first member in ``order``."""
    pivots = members.groupBy("band").agg(F.min(F.struct(*order, "n_shingles", "component")).alias("pivot"))
    return members.join(pivots, "band").where("component <> pivot.component").select(
        F.col("pivot.doc_id").alias("a"), F.col("doc_id").alias("b"), F.col("pivot.n_shingles").alias("n_a"), F.col("n_shingles").alias("n_b"))


_PARITY_WORDS, _BIT_WORDS = ([f"{name}_{k}" for k in range(BITS // 64)] for name in ("parities", "bits"))
_WORDS = _PARITY_WORDS + _BIT_WORDS


def _bit_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        rows = [np.packbits((_parities(s), _bits(s))).view(np.int64) for s in shingle_sets(batch.column("text"), width)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, np.array(rows).reshape(-1, len(_WORDS)).T.copy())],
                                         names=["doc_id", *_WORDS])


def _crossing_pairs(members: DataFrame, documents: DataFrame, width: int, percent: int, work: Workspace) -> DataFrame:
    """Each likely pair of members that share a band but not yet a component, once."""
    bits = (documents.select("doc_id", "text").join(members.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
            .mapInArrow(partial(_bit_rows, width=width), f"doc_id long, {', '.join(f'{w} long' for w in _WORDS)}"))
    parities, bits_apart = (" + ".join(f"bit_count({w} ^ {w}_b)" for w in words) for words in (_PARITY_WORDS, _BIT_WORDS))
    blocks = members.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    bands = members.groupBy("doc_id").agg(F.collect_set("band").alias("bands"))
    left = work.keep(members.join(blocks, "band").join(bands, "doc_id").join(bits, "doc_id"), "crossing")
    own, each = F.expr("pmod(xxhash64(doc_id), blocks)"), F.explode(F.expr("sequence(0, blocks - 1)"))
    right = left.select("band", own.alias("column"), each.alias("row"), *(
        F.col(c).alias(f"{c}_b") for c in ("doc_id", "n_shingles", "component", "reach", "bands", *_WORDS)))
    return (left.withColumn("row", own).withColumn("column", each).join(right, ["band", "row", "column"])
            .where(f"""doc_id < doc_id_b and component <> component_b
                       and least(reach, reach_b) * {100 + percent} >= {percent} * (n_shingles + n_shingles_b)
                       and {100 + percent} * ({parities}) <= {100 - percent} * (n_shingles + n_shingles_b)
                       and {bits_apart} <= {_most_differing(percent)}
                       and band = array_min(array_intersect(bands, bands_b))""")
            .select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b"),
                    F.col("n_shingles").alias("n_a"), F.col("n_shingles_b").alias("n_b")))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept (true for
    that document). Texts without words, null ones included, have no shingles and stand alone, as
    do rows without a doc_id, whose component_id is null. An empty table gives an empty result.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    sketches = work.keep(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_sketch_rows, width=width), "doc_id long, n_shingles long, digest binary, registers binary"), "sketches")
    folded = work.keep(sketches.where("doc_id is not null and digest is not null")
                       .groupBy("digest").agg(F.min("doc_id").alias("class_id")), "classes")
    classes = work.keep(sketches.where("digest is not null").join(
        folded.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"), "class-sketches")
    banded = classes.select("doc_id", "n_shingles", "registers").mapInArrow(
        _band_rows, "band long, doc_id long, n_shingles long")
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("_low"), F.max("doc_id").alias("_high")).where("_low < _high")
    members = work.keep(banded.join(shared.select("band"), "band"), "members")

    compare = partial(_links, classes=classes, documents=documents, width=width, percent=percent, work=work)
    links = compare(_pivot_pairs(members.withColumn("component", F.col("doc_id")), ["doc_id"]))
    # Members with few shingles of their own stand near the middle of their group: better pivots.
    members = _with_reach(_undecided(members, smallest_reachable(links, work), work), documents, width, percent, work)
    links = links.union(compare(_pivot_pairs(members.withColumn("own", F.expr("n_shingles - reach")), ["own", "doc_id"])))
    members = _undecided(members, smallest_reachable(links, work), work)
    links = links.union(compare(_crossing_pairs(members, documents, width, percent, work)))
    groups = smallest_reachable(links, work)

    named = folded.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "digest", F.coalesce("component", "class_id").alias("component_id"))
    known = sketches.withColumn("digest", F.when(F.col("doc_id").isNotNull(), F.col("digest")))
    component = F.coalesce("component_id", "doc_id")
    return (known.join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
