"""Time windows on split assets, intervals matched to readings and gaps, coverage sketches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plugcast.operators import coverage, matching, rolling
from plugcast.plans import fleet

START = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
DAY = 86_400_000_000


def at(micros):
    return START + dt.timedelta(microseconds=micros)


@pytest.mark.parametrize("per_part", [4_000_000, 60])
def test_rolling_range_equals_brute_force(spark, per_part):
    """Hot and sparse assets, nulls, readings exactly 24 hours apart and one microsecond more."""
    draw = random.Random(5)
    times = {"hot": draw.sample(range(0, 3 * DAY, 10_000_000), 700), "sparse": draw.sample(range(0, 20 * DAY), 25),
             "edge": [0, 5, DAY, DAY + 5, DAY + 6, 2 * DAY + 6, 2 * DAY + 7]}
    rows = [(k, t, draw.choice([None, draw.uniform(5, 100)])) for k, ts in times.items() for t in ts]
    readings = spark.createDataFrame([(k, at(t), v) for k, t, v in rows], "asset_id string, timestamp timestamp, soc double")
    found = rolling.rolling_range(readings, max_rows_per_part=per_part).select(
        "asset_id", F.unix_micros("timestamp"), "readings", "lowest", "highest").collect()
    start = int(START.timestamp()) * 1_000_000
    expected = []
    for key, t, _ in rows:
        window = [v for k, u, v in rows if k == key and t - DAY <= u <= t and v is not None]
        expected.append((key, start + t, len(window), min(window, default=None), max(window, default=None)))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_agreement_takes_the_start_and_not_the_end(spark):
    minute = 60_000_000
    intervals = spark.createDataFrame(
        [("a", at(0), 1), ("a", at(15 * minute), 0), ("a", at(37 * minute), 1), ("b", at(0), 1)],
        "asset_id string, interval_start timestamp, state int")
    readings = spark.createDataFrame(
        [("a", at(m), s) for m, s in [(0, 1), (15 * minute - 1, 0), (15 * minute, 0), (44 * minute, 1),
                                      (46 * minute, 0), (52 * minute, 1)]] + [("c", at(0), 1)],
        "asset_id string, timestamp timestamp, state int")
    found = matching.agreement(intervals, readings).orderBy("asset_id", "interval_start").collect()
    assert [(r.asset_id, r.readings, r.agreeing) for r in found] == [("a", 2, 1), ("a", 1, 1), ("a", 2, 1), ("b", 0, 0)]


@pytest.mark.parametrize("per_part", [4_000_000, 10])
def test_intervals_lie_wholly_in_their_gap(spark, per_part):
    minute, draw = 60_000_000, random.Random(6)
    gaps, end = defaultdict(list), 0
    for seq in range(60):
        # Every third gap begins where the one before it ends.
        begin = end + draw.choice([0, 7, 400]) * minute
        end = begin + draw.randint(241, 900) * minute
        gaps["ab"[seq % 7 == 0]].append((seq, begin, end))
    starts = [(k, s * 15 * minute) for k in "abc" for s in range(0, end // (15 * minute), 3)]
    found = matching.in_gaps(
        spark.createDataFrame([(k, s, at(b), at(e)) for k, g in gaps.items() for s, b, e in g],
                              "asset_id string, _seq long, timestamp_before timestamp, timestamp_after timestamp"),
        spark.createDataFrame([(k, at(s), i) for i, (k, s) in enumerate(starts)],
                              "asset_id string, interval_start timestamp, number long"),
        max_rows_per_part=per_part)
    expected = {(seq, i) for i, (k, s) in enumerate(starts) for seq, b, e in gaps[k] if b <= s and s + 15 * minute <= e}
    rows = [(r._seq, r.number) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_coverage_at_every_level(spark):
    """Exact counts of readings; sketches within 5 %, also when merged over days."""
    rows = spark.range(120_000).select(
        (F.col("id") % 9_001).cast("string").alias("asset_id"),
        F.when(F.col("id") % 9_001 < 8_000, "North").otherwise("north").alias("fleet"),
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("m"), F.col("id") % 3)).alias("model"),
        F.date_add(F.lit("2025-09-01").cast("date"), (F.col("id") % 5).cast("int")).alias("day"))
    found = coverage.coverage_cube(coverage.daily_summaries(rows)).collect()
    exact = {}
    for level in ("", "fleet", "model", "day", "fleet,model", "fleet,day", "model,day", "fleet,model,day"):
        names = level.split(",") if level else []
        for r in rows.groupBy(*names).agg(F.count(F.lit(1)), F.count_distinct("asset_id")).collect():
            exact[(level, *[r[names.index(c)] if c in names else None for c in coverage.GROUPS])] = r[-2:]
    assert {tuple(r)[:4] for r in found} == set(exact) and len(found) == len(exact)
    for r in found:
        readings, assets = exact[tuple(r)[:4]]
        assert r.readings == readings and abs(r.assets - assets) <= max(1, 0.05 * assets)


def test_cube_of_the_fleet(spark, data_root):
    found = fleet.fleet_coverage_cube(spark, f"{data_root}/sf0.001")
    assert found.columns == ["level", "fleet", "model", "day", "readings", "vehicles"]
    totals = found.groupBy("level").agg(F.sum("readings").alias("n")).collect()
    assert len(totals) == 8 and len({r.n for r in totals}) == 1
