"""Exact quartiles of large groups, and the sections of the exploration report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from plugcast.operators import profile
from plugcast.plans import profiles


@pytest.mark.parametrize("limit", [5, 1_000])
def test_quartiles_by_running_counts_equal_buffered_ones(spark, monkeypatch, limit):
    df = spark.range(400).select(
        F.when(F.col("id") % 7 == 0, None).when(F.col("id") < 300, "big").otherwise("small").alias("g"),
        F.when(F.col("id") % 11 != 0, (F.col("id") * 37 % 101) / 3).alias("v"),
        F.lit(None).cast("double").alias("empty"))
    small = profile.grouped_stats(df, ["g"], "v").collect()
    columns = profile.describe(df, ["v", "empty"]).collect()
    monkeypatch.setattr(profile, "BUFFERED_ROWS", 0)

    def rounded(rows):
        return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows), key=str)

    assert rounded(profile.grouped_stats(df, ["g"], "v", max_rows_per_part=limit).collect()) == rounded(small)
    assert rounded(profile.describe(df, ["v", "empty"]).collect()) == rounded(columns)


def test_report_has_the_trace_and_the_frequency_summary(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    kept = spark.sparkContext._jsc.getPersistentRDDs
    before = set(kept())
    report = profiles.exploration_report(spark, folder).collect()
    trace = profiles.busiest_asset_trace(spark, folder).collect()
    assert len([r for r in report if r.section == "busiest_asset_trace"]) == len(trace) > 0
    summary = {r.metric: r.value for r in report if r.section == "plug_frequency_summary"}
    assert summary["count"] == len([r for r in report if r.section == "plug_frequency"
                                    and r.metric == "plug_frequency" and r.value is not None])
    gaps = profiles.gap_ops.gap_events(profiles._clean(spark, folder)).count()
    assert sum(r.value for r in report if r.section == "gaps" and r.metric == "gaps") == gaps
    assert set(kept()) <= before
