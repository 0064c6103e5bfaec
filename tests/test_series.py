"""Per-asset series operators on small hand-built traces, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plugcast.operators import features as feat
from plugcast.operators import gaps
from plugcast.operators import quality
from plugcast.operators.sequence import SeriesSpec, neighbours, split_series
from plugcast.plans import profiles, series

SCHEMA = "asset_id string, timestamp timestamp, is_plugged_in int, soc double, _seq bigint"


def ts(h, m=0, s=0, us=0, day=1):
    return dt.datetime(2025, 6, day, h, m, s, us)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def by_seq(df, *cols):
    return {r["_seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_unsorted_trace_time_diff_and_flags(spark):
    rows = [("van", ts(9, 42), 0, 31.0, 1), ("van", ts(17, 3), 1, 64.5, 2),
            ("van", ts(9, 10), 0, 33.5, 3), ("bus", ts(11), 0, 12.0, 4),
            ("van", ts(13, 42), 1, 30.0, 5)]
    out = by_seq(gaps.gap_flags(frame(spark, rows)), "time_diff_minutes", "gap_flag")
    assert out == {3: (None, False), 1: (32.0, False), 5: (240.0, False), 2: (201.0, False),
                   4: (None, False)}


def test_gap_boundary_strict_and_inclusive(spark):
    rows = [("a", ts(0), 1, 50.0, 1), ("a", ts(4), 1, 50.0, 2),
            ("a", ts(8, us=1), 1, 50.0, 3)]
    df = frame(spark, rows)
    strict = by_seq(gaps.gap_flags(df), "gap_flag")
    inclusive = by_seq(gaps.gap_flags(df, inclusive=True), "gap_flag")
    assert strict == {1: (False,), 2: (False,), 3: (True,)}
    assert inclusive == {1: (False,), 2: (True,), 3: (True,)}


def test_filter_short_assets_counts_at_least(spark):
    lengths = {"tram": 7, "truck": 6, "cart": 2}
    rows = [(name, ts(3) + dt.timedelta(minutes=11 * i), i % 2, 40.0 - i, 10 * k + i)
            for k, (name, n) in enumerate(lengths.items()) for i in range(n)]
    kept = quality.filter_short_assets(frame(spark, rows), min_points=6)
    assert sorted(r.asset_id for r in kept.collect()) == ["tram"] * 7 + ["truck"] * 6


def test_feature_trace_uses_supplied_gap_flag(spark):
    rows = [(8, ts(6, 20), 88.0, 0, False, 1), (8, ts(7, 5), 81.5, 0, False, 2),
            (8, ts(22, 40), 35.0, 1, True, 3), (8, ts(23, 59), 47.25, 1, False, 4)]
    df = spark.createDataFrame(
        rows, "asset_id long, timestamp timestamp, soc double, is_plugged_in long, "
              "gap_flag boolean, _seq long")
    ss = gaps.soc_delta(df, mask="gap_flag")
    ss = neighbours(ss, {"soc_lag_1": ("soc", -1), "plug_future": ("is_plugged_in", 1),
                         "soc_future": ("soc", 1)})
    out = ss.df.withColumns({"hour": feat.hour_of_day(F.col("timestamp")),
                             "day_of_week": feat.day_of_week(F.col("timestamp"))})
    got = by_seq(out, "soc_delta", "hour", "day_of_week", "soc_lag_1", "plug_future",
                 "soc_future")
    assert got == {
        1: (None, 6, 6, None, 0, 81.5),
        2: (-6.5, 7, 6, 88.0, 1, 35.0),
        3: (None, 22, 6, 81.5, 1, 47.25),
        4: (12.25, 23, 6, 35.0, None, None),
    }


def test_null_values_are_not_skipped(spark):
    rows = [("a", ts(0), 1, 50.0, 1), ("a", ts(0, 5), 1, None, 2),
            ("a", ts(0, 10), 1, 55.0, 3)]
    got = by_seq(gaps.soc_delta(frame(spark, rows)).df, "soc_delta")
    assert got == {1: (None,), 2: (None,), 3: (None,)}


def test_assets_never_leak_into_each_other(spark):
    rows = []
    for i in range(10):
        rows.append(("a", ts(0, i * 2), 1, float(i), i * 2))
        rows.append(("b", ts(0, i * 2 + 1), 0, 100.0 + i, i * 2 + 1))
    out = gaps.soc_delta(frame(spark, rows)).df
    for r in out.collect():
        assert r.soc_delta is None or r.soc_delta == 1.0


def test_duplicates_and_keep_last(spark):
    rows = [("a", ts(1), 1, 50.0, 5), ("a", ts(1), 1, 51.0, 9), ("a", ts(2), 0, 40.0, 7),
            ("b", ts(1), 0, 10.0, 1)]
    df = frame(spark, rows)
    assert sorted(r._seq for r in quality.find_duplicates(df).collect()) == [5, 9]
    kept = {(r.asset_id, r.timestamp): r.soc for r in quality.dedupe_keep_last(df).collect()}
    assert kept[("a", ts(1))] == 51.0 and len(kept) == 3


def test_monotonicity_uses_arrival_order(spark):
    rows = [("steady", ts(8), 1, 20.0, 1), ("steady", ts(8), 1, 21.0, 4),
            ("late", ts(12, 30), 0, 60.0, 2), ("late", ts(12, 29), 0, 61.0, 5),
            ("single", ts(2), 0, 5.0, 3)]
    assert [r.asset_id for r in quality.check_monotonicity(frame(spark, rows)).collect()] == ["late"]


def test_prepare_dataset_row_law(spark):
    # Assets of 19 and 20 clean five-minute readings: only the second is kept,
    # and it loses its first 3 and last 4 readings.
    rows = [("short", ts(0) + dt.timedelta(minutes=5 * i), i % 2, 50.0 + i, i)
            for i in range(19)]
    rows += [("long", ts(0) + dt.timedelta(minutes=5 * i), i % 2, 50.0 + i, 100 + i)
             for i in range(20)]
    out = feat.prepare_dataset(frame(spark, rows))
    assert out.count() == 13
    assert {r.asset_id for r in out.collect()} == {"long"}


@pytest.mark.parametrize("max_rows", [3, 7, 50])
def test_split_series_matches_plain_windows(spark, max_rows):
    # A hot asset (many interleaved readings, repeated instants) and cold ones.
    rows = []
    seq = 0
    for i in range(120):
        seq += 1
        rows.append(("hot", ts(0) + dt.timedelta(minutes=(i * 7) % 300), i % 2,
                     float(i % 17) if i % 11 else None, seq))
    for k in range(5):
        for i in range(9):
            seq += 1
            rows.append((f"cold{k}", ts(0) + dt.timedelta(minutes=37 * i), 1, float(i), seq))
    rows.append((None, ts(2), 1, 3.0, 10_000))
    df = frame(spark, rows)
    offsets = {"p1": ("soc", -1), "p3": ("soc", -3), "n1": ("soc", 1), "n4": ("is_plugged_in", 4)}
    plain = neighbours(split_series(df), offsets, running={"c": F.col("is_plugged_in")},
                       count_as="n").df.drop("_part")
    split = split_series(df, SeriesSpec(), max_rows_per_part=max_rows)
    assert split.split
    stitched = neighbours(split, offsets, running={"c": F.col("is_plugged_in")},
                          count_as="n").df.drop("_part")
    assert plain.exceptAll(stitched).count() == 0
    assert stitched.exceptAll(plain).count() == 0


def test_clock_time_targets_window(spark):
    rows = [("a", ts(0), 1, 50.0, 1), ("a", ts(0, 14, 59), 0, 51.0, 2),
            ("a", ts(0, 15), 1, 52.0, 3), ("a", ts(0, 40), 0, 60.0, 4),
            ("b", ts(0), 1, 10.0, 5), ("b", ts(0, 20), 0, 12.0, 6)]
    out = {(r.asset_id, r.timestamp): (r.target_timestamp, r.soc_future)
           for r in feat.clock_time_targets(frame(spark, rows), max_rows_per_part=2).collect()}
    assert out[("a", ts(0))] == (ts(0, 15), 52.0)
    assert out[("a", ts(0, 15))] == (None, None)
    assert out[("b", ts(0))] == (ts(0, 20), 12.0)
    assert out[("b", ts(0, 20))] == (None, None)


def test_segment_masking(spark):
    rows = [("a", ts(0) + dt.timedelta(minutes=10 * i), 1, float(i), i) for i in range(20)]
    rows += [("a", ts(12) + dt.timedelta(minutes=10 * i), 0, 100.0 + i, 100 + i)
             for i in range(5)]
    out = by_seq(feat.segment_masked_features(frame(spark, rows)), "segment_id", "soc_lag_1",
                 "soc_future")
    assert out[100][0] == 1 and out[100][1] is None
    assert out[19][2] is None and out[15][2] == 19.0
    assert out[101][1] == 100.0


def test_supplied_key_stats_only_affect_balance(spark):
    # Counts from elsewhere say which keys to split; the results do not depend on them.
    rows = [("hot", ts(0) + dt.timedelta(minutes=3 * i), i % 2, float(i), i) for i in range(90)]
    rows += [("cold", ts(0) + dt.timedelta(minutes=5 * i), 1, float(i), 1000 + i) for i in range(6)]
    df = frame(spark, rows)
    stats = spark.createDataFrame([("hot", 70), ("absent", 500)], "asset_id string, _n long")
    offsets = {"p1": ("soc", -1), "n2": ("soc", 2)}
    plain = neighbours(split_series(df), offsets, count_as="n").df.drop("_part")
    hinted = split_series(df, SeriesSpec(key_stats=stats), max_rows_per_part=20)
    assert hinted.split
    got = neighbours(hinted, offsets, count_as="n").df.drop("_part")
    assert plain.exceptAll(got).count() == 0 and got.exceptAll(plain).count() == 0
    arrival = split_series(df, SeriesSpec(key_stats=stats), "arrival", max_rows_per_part=20)
    mono = quality.check_monotonicity(df, SeriesSpec(key_stats=stats), max_rows_per_part=20)
    assert arrival.split and mono.count() == 0


def test_running_sums_skip_nulls_alike_when_split(spark):
    rows = [("a", ts(1, i), 1, None if i in (0, 3, 4) else 1.0, i) for i in range(9)]
    df = frame(spark, rows)

    def sums(limit):
        series = split_series(df, max_rows_per_part=limit)
        return by_seq(neighbours(series, running={"total": F.col("soc")}).df, "total")

    assert sums(2) == sums(100) == {0: (None,), 1: (1.0,), 2: (2.0,), 3: (2.0,), 4: (2.0,),
                                    5: (3.0,), 6: (4.0,), 7: (5.0,), 8: (6.0,)}


def test_bursts_and_repeated_instants_are_cut_by_row_count(spark):
    # 20,000 readings: most within one minute, a fifth at one single instant.
    df = (spark.range(20_000).select(
        F.lit("hot").alias("asset_id"),
        F.timestamp_micros(F.when(F.col("id") % 5 == 0, 0).when(F.col("id") < 19_000, F.col("id") * 3_000)
                           .otherwise(F.col("id") * 60_000_000)).alias("timestamp"),
        F.lit(1).alias("is_plugged_in"), F.col("id").cast("double").alias("soc"), F.col("id").alias("_seq")))
    parts = split_series(df, max_rows_per_part=1_000).df.groupBy("_part").agg(
        F.count("*").alias("n"), F.min(F.struct("timestamp", "_seq")).alias("low"),
        F.max(F.struct("timestamp", "_seq")).alias("high")).orderBy("_part").collect()
    assert sum(p.n for p in parts) == 20_000 and max(p.n for p in parts) <= 1_000
    assert all(a.high < b.low for a, b in zip(parts, parts[1:]))


def test_sorted_jobs_return_rows_in_order(spark, data_root):
    folder = f"{data_root}/odd"
    found = [(r.asset_id, r.timestamp, r._seq) for r in series.parse_and_sort(spark, folder).collect()]
    assert len(found) > 100 and found == sorted(found)
    assert [(r.asset_id, r.timestamp, r._seq) for r in series.head_readings(spark, folder).collect()] == found[:10]
    counts = [(-r.readings, r.asset_id) for r in profiles.rows_per_asset(spark, folder).collect()]
    assert len(counts) > 10 and counts == sorted(counts)
