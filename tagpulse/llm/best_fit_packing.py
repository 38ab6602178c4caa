"""Packing documents into as few fixed-size sequences as possible, by a grouping genetic algorithm.

Documents are encoded and cut into pieces that fit a sequence. Pieces are dealt over islands of
bounded size, each of which evolves its own packings. A crossover injects the best-filled
sequences of one packing into another whole, takes apart the sequences that held the same
pieces, and puts what was displaced where it fits best. Between rounds every island sends its
best-filled sequences to the next one, which takes over those that it has the pieces for.

Only lengths matter while packing, so islands evolve lists of lengths; at the end the pieces take
their places. An island stops as soon as no packing can have fewer sequences.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tagpulse.llm.pieces import LONGEST_PIECE, MOST_PIECES
from tagpulse.llm.storage import Workspace
from tagpulse.llm.words import by_size

BETWEEN = "\x00"  # stands between new words that are encoded together
WORDS_AT_ONCE = 100
SLICE_BYTES = 8 << 20  # words repeat more within larger slices
ISLAND_PIECES = 100_000
POPULATION, ROUNDS = 6, 4
EFFORT = 1_200_000  # pieces that an island's crossovers handle in a round: small islands can afford more of them
MOST_ELITES = 1000  # sequences that an island sends to the next

Bins = list[list[int]]


class WordIds:
    """Ids (little-endian unsigned 32-bit) of texts, for byte-level tokenizers that never join text across blanks.

    Every distinct word between blanks is encoded once and kept. New words are encoded many at a
    time, with a word between them that none of them holds. Memory is bounded: a full cache
    starts afresh, and long words are not kept.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {}
        self.between, = self._encode([BETWEEN])[0]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new(self, words: list[str]) -> dict[str, bytes]:
        alone = [word for word in words if BETWEEN in word]
        found = {word: ids.tobytes() for word, ids in zip(alone, self._encode(alone))}
        words = [word for word in words if BETWEEN not in word] if alone else words
        groups = [words[k:k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._encode([f" {BETWEEN} ".join(group) for group in groups])):
            ends, ids = (4 * np.flatnonzero(ids == self.between)).tolist(), ids.tobytes()
            found.update(zip(group, [ids[a:b] for a, b in zip([0, *(end + 4 for end in ends)], [*ends, len(ids)], strict=True)], strict=True))
        return found

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text (null: none)."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > MOST_PIECES:
            self.known = {}
        new = self._new([word for word in distinct if word not in self.known])
        known = self.known | new if any(len(word) > LONGEST_PIECE for word in new) else self.known
        self.known.update((word, ids) for word, ids in new.items() if len(word) <= LONGEST_PIECE)
        ids = [known[word] for word in distinct]

        # All words' ids in a row: each id's place among those of the distinct words.
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        codes = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        places = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])
        row = memoryview(np.frombuffer(b"".join(ids), "<u4")[places]).cast("B")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        bounds = (4 * ends[bounds]).tolist()
        return [bytes(row[a:b]) for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def _words(path: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordIds(tokenizer)


def _piece_rows(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    end = end_id.to_bytes(4, "little")
    for batch in by_size(batches, limit=SLICE_BYTES):
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _words(path)(batch.column("text"))):
            ids += end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start:start + 4 * capacity]
                rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "piece", "start", "length", "ids_crc32"])


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """The token ids of every whole text (null: empty) and ``end_id``, cut into pieces of ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids_crc32 (unsigned, of little-endian 32-bit ids).
    The tokenizer must be byte-level and drop white space.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_piece_rows, path=tokenizer, end_id=end_id, capacity=capacity),
        "doc_id long, piece long, start long, length long, ids_crc32 long").withColumn("piece", F.col("piece").cast("int"))


def least_bins(lengths: Iterable[int], capacity: int) -> int:
    """No packing has fewer sequences: for lack of room, or as two longer halves never share one."""
    return max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))


def best_fit(bins: Bins, displaced: Iterable[int], capacity: int) -> Bins:
    """Add every length, longest first, to the sequence whose gap it fills best, or to a new one."""
    bins, by_gap, gaps = [list(b) for b in bins], defaultdict(list), 0  # bit g of ``gaps``: some sequence has a gap of g
    for b in bins:
        gap = capacity - sum(b)
        by_gap[gap].append(b)
        gaps |= 1 << gap
    for length in sorted(displaced, reverse=True):
        wide = gaps >> length
        if wide:
            gap = length + (wide & -wide).bit_length() - 1
            target = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            target, gap = [], capacity
            bins.append(target)
        target.append(length)
        by_gap[gap - length].append(target)
        gaps |= 1 << gap - length
    return bins


def inject(bins: Bins, chosen: Bins, capacity: int) -> Bins:
    """A packing of the same pieces that holds the ``chosen`` sequences whole, where it has their pieces.

    Sequences that held these pieces are taken apart, emptiest first, and the rest of their
    pieces put where they fit best.
    """
    left, injected, needed = Counter(n for b in bins for n in b), [], Counter()
    for b in chosen:
        wanted = Counter(b)
        if all(left[n] >= k for n, k in wanted.items()):
            for n, k in wanted.items():  # not ``left -= wanted``, which walks over all lengths
                left[n] -= k
                needed[n] += k
            injected.append(b)
    kept, displaced = [], []
    for b in sorted(bins, key=sum):
        if any(needed[n] > 0 for n in b):
            for n in b:
                if needed[n] > 0:
                    needed[n] -= 1
                else:
                    displaced.append(n)
        else:
            kept.append(b)
    return best_fit(kept + injected, displaced, capacity)


def fitness(bins: Bins) -> tuple[int, int]:
    """Fewer sequences are better; among equally many, uneven filling leaves more usable room."""
    return -len(bins), sum(sum(b) ** 2 for b in bins)


def shaken(bins: Bins, capacity: int, rng: random.Random) -> Bins:
    """Take about half of the sequences apart and refill them, a random half of their pieces first."""
    kept, loose = [], []
    for b in bins:
        if rng.random() < 0.5:
            kept.append(b)
        else:
            loose.extend(b)
    rng.shuffle(loose)
    half = len(loose) // 2
    return best_fit(best_fit(kept, loose[:half], capacity), loose[half:], capacity)


def evolve(lengths: list[int], best: Bins | None, elites: Bins, capacity: int, seed: int) -> Bins:
    """A round of crossovers over packings of ``lengths``; never worse than ``best`` or plain best fit."""
    least, rng = least_bins(lengths, capacity), random.Random(seed)
    best = best or best_fit([], lengths, capacity)
    if len(best) <= least:
        return best
    population = [best, inject(best, elites, capacity)]
    population += [shaken(best, capacity, rng) for _ in range(POPULATION - 2)]
    population = [(fitness(bins), bins) for bins in population]
    for _ in range(EFFORT // max(len(lengths), 1000)):
        population.sort(key=itemgetter(0), reverse=True)
        if len(population[0][1]) <= least:
            break
        (_, mother), (_, father) = rng.sample(population, 2)
        full = sorted(father, key=sum, reverse=True)[:max(1, len(father) // 2)]
        child = inject(mother, [b for b in full if rng.random() < 0.5], capacity)
        if fitness(child) in map(itemgetter(0), population):  # nothing new: without mutations all would soon be alike
            child = shaken(child, capacity, rng)
        population[-1] = fitness(child), child
    return max(population, key=itemgetter(0))[1]


def _evolved(batches: Iterator[pa.RecordBatch], capacity: int, seed: int) -> Iterator[pa.RecordBatch]:
    """One row per island: its lengths with their numbers, its best packing, and the elites it was sent."""
    for batch in batches:
        for row in batch.to_pylist():
            lengths = [h["length"] for h in row["lengths"] for _ in range(h["n"])]
            bins = evolve(lengths, row["bins"], row["elites"] or [], capacity, seed + row["island"])
            yield pa.RecordBatch.from_pylist([{
                "island": row["island"], "lengths": row["lengths"], "bins": bins, "open": len(bins) > least_bins(lengths, capacity),
                "best": sorted(bins, key=sum, reverse=True)[:MOST_ELITES]}], schema=pa.schema([
                    ("island", pa.int64()), ("lengths", batch.schema.field("lengths").type), ("bins", pa.list_(pa.list_(pa.int64()))),
                    ("open", pa.bool_()), ("best", pa.list_(pa.list_(pa.int64())))]))


def _seated(key: tuple, pieces: pa.Table, packed: pa.Table) -> pa.Table:
    """Give every piece of an island a place of its length in the island's packing."""
    bins = packed.column("bins").to_pylist()[0]
    sizes = np.array([n for b in bins for n in b], np.int64)
    bin_of = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    ends = np.cumsum(sizes)
    first = np.searchsorted(bin_of, np.arange(len(bins)))
    offset = ends - sizes - (ends - sizes)[first][bin_of]
    pieces = pieces.sort_by([(c, "ascending") for c in ("length", "doc_id", "piece")]).drop_columns("island")
    seats = np.argsort(sizes, kind="stable")
    return (pieces.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bin_of[seats]))
            .append_column("offset", pa.array(offset[seats])))


def pack_best_fit(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign pieces to sequences of at most ``capacity`` tokens, with as few sequences as possible.

    Takes what ``token_pieces`` returns and adds sequence_id and offset, the gapless place in the
    sequence. Each island of about 100,000 pieces ends with at most one sequence more than needed
    where short pieces abound. Rows that share a doc_id are packed one by one. An empty table
    gives an empty result.
    """
    work = Workspace(pieces.sparkSession, "best-fit-packing")
    pieces = work.keep(pieces, "pieces")
    islands = max(1, -(-pieces.count() // ISLAND_PIECES))
    pieces = pieces.withColumn("island", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(islands)))
    bins = "array<array<long>>"
    state = (pieces.groupBy("island", "length").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("island").agg(F.sort_array(F.collect_list(F.struct("length", "n"))).alias("lengths"))  # a row per length
             .withColumns({"bins": F.lit(None).cast(bins), "best": F.lit(None).cast(bins)}))
    for round_ in range(ROUNDS):
        sent = state.select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("best").alias("elites"))
        state = work.keep(state.select("island", "lengths", "bins").join(sent, "island").repartition(islands, "island").mapInArrow(
            partial(_evolved, capacity=capacity, seed=round_ * islands),
            f"island long, lengths array<struct<length: long, n: long>>, bins {bins}, open boolean, best {bins}"), "islands")
        if state.where("open").isEmpty():
            break
    schema = pieces.drop("island").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return pieces.groupBy("island").cogroup(state.select("island", "bins").groupBy("island")).applyInArrow(_seated, schema)
