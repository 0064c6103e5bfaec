"""Timestamp grammar: accepted forms, offsets, impossible times, mixed parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plugcast.functions.timestamps import parse_iso_timestamp, parse_mixed_timestamp

UTC = dt.timezone.utc

# Made-up device texts covering each accepted shape and the usual junk.
CASES = [
    ("2025-09-03T14:05:07Z", dt.datetime(2025, 9, 3, 14, 5, 7)),
    ("2025-09-03 14:05:07", dt.datetime(2025, 9, 3, 14, 5, 7)),
    ("2025-09-03T16:05:07+02:00", dt.datetime(2025, 9, 3, 14, 5, 7)),
    ("2025-09-03T09:05:07-05:00", dt.datetime(2025, 9, 3, 14, 5, 7)),
    ("2025-09-03T14:05:07.250Z", dt.datetime(2025, 9, 3, 14, 5, 7, 250000)),
    ("2025-09-03T14:05:07.123456", dt.datetime(2025, 9, 3, 14, 5, 7, 123456)),
    ("20250903T140507Z", dt.datetime(2025, 9, 3, 14, 5, 7)),
    ("20250903T140507", dt.datetime(2025, 9, 3, 14, 5, 7)),
    ("2025-06-01T02:15:00+02:00", dt.datetime(2025, 6, 1, 0, 15)),
    ("2025-06-01 00:15:00", dt.datetime(2025, 6, 1, 0, 15)),
    ("1970-01-01T03:50:06Z", dt.datetime(1970, 1, 1, 3, 50, 6)),
    ("09/03/2025 14:05:07", None),
    ("2025-02-30T01:00:00Z", None),
    ("2025-09-03T24:00:00Z", None),
    ("2025-09-03T23:60:00Z", None),
    ("2025-09-03T23:59:60Z", None),
    (" 2025-09-03T14:05:07Z", None),
    ("2025-09-03T14:05:07.1234567Z", None),
    ("", None),
    ("NaT", None),
    ("null", None),
    ("ERR:" + "ab" * 200, None),
    (None, None),
]


def _utc(d):
    return None if d is None else d.replace(tzinfo=UTC)


def _collect(spark, fn, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", F.unix_micros(fn(F.col("t"))).alias("us")).collect()
    return {r.i: r.us for r in rows}


def _micros(d):
    if d is None:
        return None
    return int((_utc(d) - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))


def test_iso_grammar(spark):
    got = _collect(spark, parse_iso_timestamp, [t for t, _ in CASES])
    for i, (text, want) in enumerate(CASES):
        assert got[i] == _micros(want), text


@pytest.mark.parametrize("text,want", [
    ("09/03/2025 14:05:07", dt.datetime(2025, 9, 3, 14, 5, 7)),
    ("09/03/2025", dt.datetime(2025, 9, 3)),
    ("02/30/2025 00:00:00", None),
    ("13/01/2025 00:00:00", None),
    ("2025-09-03T16:05:07+02:00", dt.datetime(2025, 9, 3, 14, 5, 7)),
])
def test_mixed_grammar(spark, text, want):
    got = _collect(spark, parse_mixed_timestamp, [text])
    assert got[0] == _micros(want)
