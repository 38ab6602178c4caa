"""Archives give back every page, also where payloads hold records of their own."""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from tagpulse.llm.warc import MAGIC, page_of, reachable, read_archives, write_archives

INNER = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
BIG = "<p>é</p>" * 200


def test_round_trip_with_magic_inside_payloads(spark):
    pages = [(1, "http://a.example/", INNER * 3), (2, None, None), (3, "x\r\ny", ""), (4, "u", BIG), (5, "u", BIG), (6, "u", "a" * 999),
             (7, "u", "a" * 999), (8, "u", MAGIC), (9, "u", "\r\n\r\n" + MAGIC + "Content-Length: 99999\r\n\r\n"), (10, "u", "z" * 300_000),
             *((k, f"http://b.example/{k}", f"{INNER}{k}" * (k % 7)) for k in range(20, 400))]
    df = spark.createDataFrame([(*p, "x") for p in pages] + [(None, "u", "h", "x")], "page_id long, url string, html string, digest string").repartition(3)
    folder = os.path.join(tempfile.mkdtemp(), "warc")
    write_archives(df, folder, "2027-01-01T00:00:00Z")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # many readers per file
    try:
        rows = read_archives(spark, folder).withColumn("page", page_of(F.col("record_id"))).withColumn("other", page_of(F.col("refers_to"))).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.page for r in rows) == [p[0] for p in pages]
    latest = {}
    for id_, _, html in pages:
        latest[html] = id_
    html_of = {id_: (html or "") for id_, _, html in pages}
    for r in rows:
        data = html_of[r.page].encode()
        original = latest.get(html_of[r.page], r.page) if len(data) >= 1000 else r.page
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.other) == (("response", None) if original == r.page else ("revisit", original))
        assert r.payload == (data if original == r.page else None)


def test_empty_table(spark):
    folder = os.path.join(tempfile.mkdtemp(), "warc")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder, "2027-01-01T00:00:00Z")
    assert read_archives(spark, folder).collect() == []


def test_pointer_jumping_visits_the_chain_only():
    following = np.array([2, 3, 5, 4, 5, 8, 7, 8, 9, 9])
    assert np.flatnonzero(reachable(following)).tolist() == [0, 2, 5, 8, 9]
