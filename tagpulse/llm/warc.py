"""Writing web pages to WARC archives and reading archives back, in parallel inside each file.

Archives are cut wherever the record magic stands, also inside payloads. Every piece names the
offset at which the record after it must start; pointer jumping from the start of the file keeps
the pieces that this chain reaches and rejects the others. Records that were cut inside their
payload are put together again from their pieces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tagpulse.llm.storage import Workspace

MAGIC, RECORD_END = "WARC/1.1\r\n", "\r\n\r\n"
RECORDS_PER_FILE = 100_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = {"record_id": b"warc-record-id", "record_type": b"warc-type", "target_uri": b"warc-target-uri", "refers_to": b"warc-refers-to"}
_RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_PIECE = f"path string, block long, place long, size long, needed long, {_RECORD}"


def _urn(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def page_of(urn: Column) -> Column:
    """The page id in a record id that ``write_archives`` gave."""
    return F.regexp_extract(urn, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def write_archives(pages: DataFrame, folder: str, date: str, least_revisit_bytes: int = 1000) -> None:
    """Write a record per row of (page_id, url, html) to uncompressed WARC files in a new ``folder``.

    The payload is the html in UTF-8 (null: empty). Of equal payloads of ``least_revisit_bytes`` or
    more, the one with the largest page_id is a response and the others revisit it; all others are
    responses. Rows without a page_id are left out.
    """
    work = Workspace(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest"))
    # One row per payload that repeats; the planner knows its size.
    repeated = work.keep(rows.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest", "bytes")
                         .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    revisits = F.col("original") != F.col("page_id")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                     line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"), F.when(revisits, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisits, "revisit").otherwise("response")), line("WARC-Record-ID", _urn(F.col("page_id"))),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.lit(date)), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisits, F.concat(line("WARC-Refers-To", _urn(F.col("original"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"))
    (rows.join(repeated, ["digest", "bytes"], "left").withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _headers(head: bytes) -> dict[bytes, bytes]:
    lines = (line.partition(b":") for line in head.split(b"\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes, with_payload: bool) -> dict | None:
    """A record's fields from its bytes after the magic, and how many bytes it ``needed``.

    None if no header with a length stands there. Payload fields are only right for whole records.
    """
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    if not re.fullmatch(rb"[0-9]{1,18}", fields.get(b"content-length", b"")):
        return None
    length = int(fields[b"content-length"])
    record = {name: fields[key].decode("utf-8", "replace") if key in fields else None for name, key in _FIELDS.items()}
    payload, size = block[:length], None
    if fields.get(b"content-type", b"").startswith(b"application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _headers(http).get(b"content-length")
    if record["record_type"] == "revisit":  # the payload lies in another record
        record |= {"payload_bytes": int(size) if size else None, "payload": None,
                   "payload_digest": fields.get(b"warc-payload-digest", b"").decode("utf-8", "replace").removeprefix("sha1:") or None}
    else:
        record |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "payload": payload if with_payload else None}
    return record | {"needed": len(head) + length + 8}


def _pieces(archives: DataFrame) -> DataFrame:
    return archives.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))


def _parse_pieces(batches: Iterator[pa.RecordBatch], with_payload: bool, keep_data: bool) -> Iterator[pa.RecordBatch]:
    """Where each piece stands in its part of the file, and the record it seems to hold."""
    part, place = None, 0
    for batch in batches:
        rows = []
        for path, block, data in zip(*(column.to_pylist() for column in batch.columns)):
            if part != (path, block):
                part, place = (path, block), 0
            row = {"path": path, "block": block, "place": place, "size": len(data)}
            rows.append(row | ({"data": data} if keep_data else parse_record(data, with_payload) or {}))
            place += len(data) + len(MAGIC)
        names = ["path", "block", "place", "size", "data"] if keep_data else _names(_PIECE)
        types = {"payload": pa.binary(), "data": pa.binary()} | dict.fromkeys(("block", "place", "size", "needed", "payload_bytes"), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], types.get(n, pa.string())) for n in names], names=names)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def reachable(following: np.ndarray) -> np.ndarray:
    """Which places a chain from place 0 visits, by pointer jumping; the last place is its end."""
    visited = np.zeros(len(following), bool)
    visited[0] = True
    for _ in range(len(following).bit_length()):
        visited[following[visited]] = True
        following = following[following]
    return visited


def _follow_chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """Of one file: the pieces of all true records, with the record's offset and number of pieces."""
    pieces = pieces.sort_values(["block", "place"], ignore_index=True)
    lengths = pieces["size"].to_numpy() + len(MAGIC)
    start = np.cumsum(lengths) - lengths  # a piece's bytes after its magic; nothing precedes the first magic
    needed = pieces["needed"].fillna(-1).to_numpy(np.int64)
    ahead = np.where(needed >= 0, start + needed + len(MAGIC), -1)
    ahead[0] = len(MAGIC) if pieces["size"][0] == 0 else -1
    ends = np.append(start, start[-1] + lengths[-1])
    place = np.searchsorted(ends, ahead)
    end = len(pieces)
    following = np.append(np.where(ends[np.minimum(place, end)] == ahead, place, end), end)
    first = np.flatnonzero(reachable(following)[:end])[1:]
    owner = np.searchsorted(first, np.arange(end), side="right") - 1
    inside = owner >= 0
    pieces, owner = pieces[inside], owner[inside]
    whole = following[first] - first
    return pieces.assign(record=start[first][owner], pieces=whole[owner])


def _join_pieces(batches: Iterator[pd.DataFrame], with_payload: bool) -> Iterator[pd.DataFrame]:
    for rows in batches:
        records = [parse_record(MAGIC.encode().join(p["data"] for p in parts), with_payload) for parts in rows["parts"]]
        yield pd.DataFrame(records, columns=_names(_RECORD))


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the uncompressed archives in ``folder``.

    Returns record_id, record_type, target_uri, refers_to, payload_bytes and payload_digest (SHA-1 in
    hex) of the full payload, which a revisit only names, and payload (null for revisits and without
    ``with_payload``). What follows a damaged record in its file is left out.
    """
    work = Workspace(spark, "archive-chains")
    archives = _pieces(spark.read.option("lineSep", MAGIC).text(folder))
    parsed = archives.mapInArrow(partial(_parse_pieces, with_payload=with_payload, keep_data=False), _PIECE)
    chain = work.keep(parsed.groupBy("path").applyInPandas(_follow_chain, f"{_PIECE}, record long, pieces long"), "chain")
    # Few records are cut inside their payload; the planner knows the size of a table of its own.
    cut = work.keep(chain.where("pieces > 1").select("path", "block", "place", "record"), "cut")
    data = archives.mapInArrow(partial(_parse_pieces, with_payload=False, keep_data=True), "path string, block long, place long, size long, data binary")
    joined = (data.join(cut, ["path", "block", "place"]).groupBy("path", "record")
              .agg(F.sort_array(F.collect_list(F.struct("block", "place", "data"))).alias("parts")).select("parts")
              .mapInPandas(partial(_join_pieces, with_payload=with_payload), _RECORD))
    return chain.where("pieces = 1").select(*_names(_RECORD)).union(joined)
