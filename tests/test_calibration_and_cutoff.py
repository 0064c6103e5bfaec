"""Calibration bins and the time cut-off holdout, against hand-worked values."""

from __future__ import annotations

from plugcast.operators.holdout import latest_flags
from plugcast.operators.metrics import calibration


def test_calibration_bins_have_decimal_bounds(spark):
    rows = [("a", 1, 0.3), ("a", 0, 0.35), ("a", 1, 1.0), ("a", 0, 0.0), ("a", None, 0.5),
            ("a", 1, 1.5), ("a", 1, float("nan")), ("b", 0, 0.29)]
    df = spark.createDataFrame(rows, "version string, actual int, p double")
    got = {(r.version, r.bin): (r.forecasts, r.rate)
           for r in calibration(df, "version", "actual", "p").collect()}
    assert len(got) == 20
    assert {k: v for k, v in got.items() if v[0]} == {
        ("a", 1): (1, 0.0), ("a", 4): (2, 0.5), ("a", 10): (1, 1.0), ("b", 3): (1, 0.0)}
    assert got["b", 10] == (0, None)


def test_cutoff_takes_all_ties(spark):
    at = [5, 5, 5, 1_000_005, 1_000_006, -7, 86_400_000_001, 0, 1, 2]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(at)], "id int, t long").selectExpr(
        "id", "timestamp_micros(t) as timestamp")

    def held(fraction):
        return {r.id for r in latest_flags(df, fraction=fraction).where("is_test").collect()}

    assert held(0.1) == {6}
    assert held(0.2) == {4, 6}
    assert held(0.4) == {0, 1, 2, 3, 4, 6}
    assert held(1.0) == set(range(10))
    assert latest_flags(df.where("id < 0")).count() == 0
