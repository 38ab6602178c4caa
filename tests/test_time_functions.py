"""Creation-time parsing and the hour keys derived from it."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tagpulse.functions.time import (
    datehour_from_millis, datehour_from_ts, datehour_plus, epoch_hour, header_millis, hour_path,
    parse_created_at,
)


def test_parse_created_at_and_hour_keys(spark):
    rows = [("Sun Feb 05 22:10:00 +0000 2017",), ("Sun Feb 05 22:59:59 +0000 2017",),
            ("Sun Feb 05 23:00:00 +0000 2017",), ("Mon Feb 06 01:05:00 +0000 2017",),
            ("2027-02-07T23:10:00Z",), (None,), ("Feb 05 22:10:00 +0000 2017",)]
    df = spark.createDataFrame(rows, "created_at string")
    ts = parse_created_at(F.col("created_at"))
    out = df.select(datehour_from_ts(ts).alias("k"), F.unix_millis(ts).alias("ms")).collect()
    assert [r["k"] for r in out] == [2017020523, 2017020523, 2017020600, 2017020602, None, None, None]
    assert out[0]["ms"] == int(datetime.datetime(2017, 2, 5, 22, 10, tzinfo=datetime.timezone.utc).timestamp() * 1000)


def test_offset_in_creation_time_is_applied(spark):
    df = spark.createDataFrame([("Sun Feb 05 23:30:00 +0200 2017",)], "created_at string")
    assert df.select(datehour_from_ts(parse_created_at(F.col("created_at")), 0)).first()[0] == 2017020521


def test_summer_time_folder_versus_fixed_offset(spark):
    ms = int(datetime.datetime(2017, 7, 1, 10, 0, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ms,)], "ms bigint")
    row = df.select(datehour_from_millis(F.col("ms"), 1).alias("k"), hour_path(F.col("ms")).alias("p")).first()
    assert row["k"] == 2017070111
    assert row["p"] == "2017/07/01/12"


def test_header_millis_rejects_non_numbers(spark):
    # Header objects made up for the test.
    headers = ['{"timestamp": "1793491206153"}', '{"timestamp": null}', '{"host": "a"}',
               '{"timestamp": "soon"}', '{"timestamp": 1793491206153}', "not json",
               '{"timestamp": "9223372036854775807"}']
    df = spark.createDataFrame([(h,) for h in headers], "headers string")
    got = [r[0] for r in df.select(header_millis(F.col("headers"))).collect()]
    assert got == [1793491206153, None, None, None, 1793491206153, None, 9223372036854775807]
    keys = [r[0] for r in df.select(datehour_from_millis(header_millis(F.col("headers")))).collect()]
    assert keys[0] == 2026110101 and keys[-1] is None


def test_next_hour_crosses_year_end(spark):
    df = spark.createDataFrame([(2026123123,), (2027022823,)], "h int")
    assert [r[0] for r in df.select(datehour_plus(F.col("h"), 1)).collect()] == [2027010100, 2027030100]


def test_malformed_hour_keys_give_null(spark):
    df = spark.createDataFrame([(2027023000,), (2027020824,), (2027020823,)], "h int")
    got = [tuple(r) for r in df.select(datehour_plus(F.col("h"), 1), epoch_hour(F.col("h"))).collect()]
    assert got[0] == (None, None) and got[1] == (None, None)
    assert got[2][0] == 2027020900
