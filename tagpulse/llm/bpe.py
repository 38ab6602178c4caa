"""Byte-pair encoding and decoding with contiguous rank arrays.

A word is a row of part ids with the merge rank of every adjacent pair beside it. The lowest
rank is merged, its boundary deleted, the ranks next to it looked up anew, and so on until no
pair can merge. Many short words are merged side by side, one row each; a long word is an
array of its own, in which all places of the lowest rank merge at once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagpulse.llm.pieces import PieceCache, default_tokenizer, special_tokens
from tagpulse.llm.words import by_size

NEVER = np.int32(2 ** 31 - 1)
SHORT = 32
ROWS = 16_384


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes with the merges of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary = model["vocab"]
        self.special = special_tokens(path)
        symbols = byte_symbols()
        self.byte_ids = np.array([vocabulary[s] for s in symbols], np.int32)
        as_byte = {s: bytes([b]) for b, s in enumerate(symbols)}
        self.token_bytes = {id_: b"".join(as_byte[c] for c in token) for token, id_ in vocabulary.items() if token not in self.special}
        self.token_bytes |= {id_: mark.encode() for mark, id_ in self.special.items()}
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.cache = PieceCache(self._encode_pieces, self.special)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids; ``NEVER`` for pairs without a merge and for padding (-1)."""
        keys = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((self._keys[place] == keys) & (right >= 0), self._ranks[place], NEVER)

    def _merge_rows(self, parts: np.ndarray) -> np.ndarray:
        """Merge short words, one per row, padded with -1 at the end."""
        done, rows = parts.copy(), np.arange(len(parts))
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            each = np.arange(len(rows))
            place = ranks.argmin(axis=1)
            lowest = ranks[each, place]
            open_ = lowest < NEVER
            if not open_.all():
                done[rows[~open_], :parts.shape[1]] = parts[~open_]
                done[rows[~open_], parts.shape[1]:] = -1
                rows, parts, ranks, place, lowest = rows[open_], parts[open_], ranks[open_], place[open_], lowest[open_]
                each = each[:len(rows)]
                if not len(rows) or parts.shape[1] == 1:
                    continue
            # Delete the boundary after ``place``: everything behind it moves up by one.
            width = parts.shape[1]
            source = np.arange(width - 1) + (np.arange(width - 1) > place[:, None])
            parts = np.take_along_axis(parts, source, axis=1)
            parts[each, place] = self._merged[lowest]
            if width == 2:
                done[rows, 0], done[rows, 1:] = parts[:, 0], -1
                break
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], width - 2), axis=1)
            before, after = np.maximum(place - 1, 0), np.minimum(place, width - 3)
            ranks[each, before] = self._rank(parts[each, before], parts[each, before + 1])
            ranks[each, after] = self._rank(parts[each, after], parts[each, after + 1])
        return done

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one word of any length."""
        while len(parts) > 1:
            ranks = self._rank(parts[:-1], parts[1:])
            lowest = ranks.min()
            if lowest == NEVER:
                break
            places = np.flatnonzero(ranks == lowest)
            # In a run such as "aaaa" every second place merges, from the left.
            runs = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            places = places[(np.arange(len(places)) - np.repeat(runs, np.diff(runs, append=len(places)))) % 2 == 0]
            parts[places] = self._merged[lowest]
            parts = np.delete(parts, places + 1)
        return parts

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raw = [piece.encode() for piece in pieces]
        out: list[bytes] = [b""] * len(raw)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        order, sorted_sizes = np.argsort(sizes, kind="stable"), np.sort(sizes)
        short = order[:np.searchsorted(sorted_sizes, SHORT, side="right")]
        for k in range(0, len(short), ROWS):
            rows = short[k:k + ROWS]
            width = max(2, int(sizes[rows[-1]]))
            padded = np.frombuffer(b"".join([raw[r].ljust(width, b"\0") for r in rows]), np.uint8).reshape(-1, width)
            parts = np.where(np.arange(width) < sizes[rows][:, None], self.byte_ids[padded], np.int32(-1))
            merged = self._merge_rows(parts)
            lengths = 4 * (merged >= 0).sum(axis=1)
            flat = merged.tobytes()
            for r, (row, length) in enumerate(zip(rows.tolist(), lengths.tolist())):
                out[row] = flat[4 * width * r:4 * width * r + length]
        for row in order[len(short):]:
            out[row] = self._merge_long(self.byte_ids[np.frombuffer(raw[row], np.uint8)]).tobytes()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids per text. Special tokens' strings in a text become their ids."""
        return [np.frombuffer(ids, np.uint32) for ids in self.cache.ids(texts)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(path: str) -> BytePairCodec:
    """The codec of a tokenizer file, kept between the tasks of a worker process."""
    return BytePairCodec(path)


def _round_trip(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    pairs, digest = codec(path), lambda data: hashlib.sha256(data).hexdigest()
    for batch in by_size(batches):
        ids = pairs.encode([t or "" for t in batch.column("text").to_pylist()])
        decoded = [digest(pairs.decode(row).encode()) for row in ids]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([len(row) for row in ids], pa.int64()), pa.array([digest(row.tobytes()) for row in ids]),
             pa.array(decoded)], names=[*batch.schema.names, "n_tokens", "ids_sha256", "decoded_sha256"])


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        ids = codec(path).encode([t or "" for t in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.astype(np.int32) for row in ids], pa.list_(pa.int32()))],
                                         names=[*batch.schema.names, "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [codec(path).decode(np.array(row or [], np.int64)) for row in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])


def encode_texts(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``ids`` (array of int) for the whole ``text`` of every row; null counts as empty."""
    documents = documents.drop("ids")
    schema = documents.withColumn("ids", F.lit(None).cast("array<int>")).schema
    return documents.mapInArrow(partial(_encoded, path=path or default_tokenizer()), schema)


def decode_ids(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of every row's ``ids``; null counts as empty."""
    rows = rows.drop("decoded")
    return rows.mapInArrow(partial(_decoded, path=path or default_tokenizer()), rows.withColumn("decoded", F.lit("")).schema)


def token_digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Encode every whole text, decode it again, and add what identifies both.

    Adds n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8). Null texts count as empty.
    """
    documents = documents.drop("n_tokens", "ids_sha256", "decoded_sha256")
    schema = documents.withColumns({"n_tokens": F.lit(0).cast("long"), "ids_sha256": F.lit(""), "decoded_sha256": F.lit("")}).schema
    return documents.mapInArrow(partial(_round_trip, path=path or default_tokenizer()), schema)
