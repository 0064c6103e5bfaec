"""A regular grid of made-up readings: slots at, between and far from readings."""

from __future__ import annotations

import datetime as dt

import pytest

from plugcast.operators.grid import regular_series, state_at

START = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("per_part", [4_000_000, 2])
def test_slots_are_enclosed_by_near_readings(spark, per_part):
    rows = [(0, 1, 40.0), (20, None, 60.0), (45, 0, None), (60, 1, 20.0), (300, 0, 50.0), (541, 1, 10.0), (555, 0, 7.0)]
    readings = spark.createDataFrame(
        [("a", START + dt.timedelta(minutes=m), p, s, i) for i, (m, p, s) in enumerate(rows)],
        "asset_id string, timestamp timestamp, is_plugged_in int, soc double, _seq long")
    found = {int((r.slot.astimezone(dt.timezone.utc) - START).total_seconds() // 60): (r.is_plugged_in, r.soc)
             for r in regular_series(readings, max_rows_per_part=per_part).collect()}
    # 240 minutes between readings are bridged, 241 are not; 555 is a slot and a reading.
    assert list(sorted(found)) == [*range(0, 301, 15), 555]
    assert found[0] == (1, 40.0) and found[15] == (1, 55.0) and found[30] == (None, None)
    assert found[45] == (0, None) and found[60] == (1, 20.0) and found[180] == (1, 35.0) and found[555] == (0, 7.0)


@pytest.mark.parametrize("per_part", [4_000_000, 3])
def test_state_at_any_instant(spark, per_part):
    rows = [(0, 1, 40.0), (20, None, 60.0), (45, 0, None), (60, 1, 20.0), (300, 0, 50.0), (541, 1, 10.0)]
    readings = spark.createDataFrame(
        [("a", START + dt.timedelta(minutes=m), p, s, i) for i, (m, p, s) in enumerate(rows)],
        "asset_id string, timestamp timestamp, is_plugged_in int, soc double, _seq long")
    expected = {-1: (None, None), 0: (1, 40.0), 7: (1, 47.0), 20: (None, 60.0), 30: (None, None), 45: (0, None),
                50: (0, None), 180: (1, 35.0), 300: (0, 50.0), 301: (None, None), 541: (1, 10.0), 542: (None, None)}
    asked = [(asset, START + dt.timedelta(minutes=m), m) for m in expected for asset in ("a", "a", "b")]
    found = state_at(readings, spark.createDataFrame(asked, "asset_id string, instant timestamp, minute int"),
                     max_rows_per_part=per_part).collect()
    assert len(found) == len(asked)
    for r in found:
        assert (r.is_plugged_in, r.soc) == (expected[r.minute] if r.asset_id == "a" else (None, None)), r
