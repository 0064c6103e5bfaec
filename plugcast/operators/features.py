"""Gap-aware model features and future targets per asset.

The prepared dataset is built in one ordered pass over each asset's readings:
time since the previous reading, the strict gap flag, the gap-masked SOC
change, calendar features, SOC lags and targets ``horizon`` readings ahead all
come from one (split-aware) window, so the whole chain costs one shuffle.
Rows are dropped only after every window value exists, so trimming never
shifts an offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.functions.values import energy_to_full, minutes_between
from plugcast.operators.gaps import DEFAULT_GAP_MINUTES, as_series, gap_flag
from plugcast.operators.sequence import (
    DEFAULT_MAX_ROWS_PER_PART,
    PART,
    SeriesSpec,
    neighbours,
    split_series,
)

FEATURE_COLUMNS = ["soc", "soc_delta", "hour", "day_of_week",
                   "soc_lag_1", "soc_lag_2", "soc_lag_3"]
TARGET_COLUMNS = ["plug_future", "soc_future", "energy_to_full_future"]
DEFAULT_LAGS = (1, 2, 3)
DEFAULT_HORIZON = 4
DEFAULT_MIN_POINTS = 20


def hour_of_day(ts: Column) -> Column:
    """UTC hour 0-23 (the session zone is UTC)."""
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6 (not Spark's ``dayofweek``, where Sunday = 1)."""
    return F.weekday(ts)


def prepared_columns(lags=DEFAULT_LAGS) -> list[str]:
    return (["asset_id", "timestamp", "is_plugged_in", "soc", "_seq",
             "time_diff_minutes", "gap_flag", "soc_delta", "hour", "day_of_week"]
            + [f"soc_lag_{k}" for k in lags] + TARGET_COLUMNS)


def featurize(readings: DataFrame, horizon: int = DEFAULT_HORIZON, lags=DEFAULT_LAGS,
              threshold: float = DEFAULT_GAP_MINUTES, min_points: int = DEFAULT_MIN_POINTS,
              spec: SeriesSpec = SeriesSpec(),
              max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """All features and targets per reading of assets with ``min_points`` readings.

    No row is dropped for nulls yet; see :func:`prepare_dataset`.
    """
    ss = as_series(readings.select("asset_id", "timestamp", "is_plugged_in", "soc", "_seq"),
                   spec, max_rows_per_part)
    offsets = {"_prev_time": (spec.time, -1)}
    offsets.update({f"soc_lag_{k}": ("soc", -k) for k in lags})
    if 1 not in lags:
        offsets["_prev_soc"] = ("soc", -1)
    offsets["plug_future"] = ("is_plugged_in", horizon)
    offsets["soc_future"] = ("soc", horizon)
    ss = neighbours(ss, offsets, count_as="_asset_rows")
    prev_soc = F.col("soc_lag_1") if 1 in lags else F.col("_prev_soc")
    minutes = minutes_between(F.col("_prev_time"), F.col(spec.time))
    flag = gap_flag(minutes, threshold)
    df = (
        ss.df.where(F.col("_asset_rows") >= F.lit(min_points))
        .withColumns({
            "time_diff_minutes": minutes,
            "gap_flag": flag,
            "soc_delta": F.when(~flag, F.col("soc") - prev_soc),
            "hour": hour_of_day(F.col(spec.time)),
            "day_of_week": day_of_week(F.col(spec.time)),
            "energy_to_full_future": energy_to_full(F.col("soc_future")),
        })
    )
    return df.select(*prepared_columns(lags))


def prepare_dataset(readings: DataFrame, horizon: int = DEFAULT_HORIZON, lags=DEFAULT_LAGS,
                    threshold: float = DEFAULT_GAP_MINUTES,
                    min_points: int = DEFAULT_MIN_POINTS, require_targets: bool = True,
                    spec: SeriesSpec = SeriesSpec(),
                    max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """The training and scoring dataset: complete rows only.

    With ``require_targets=False`` the final null filter ignores the targets,
    so each asset's newest readings (which have no future yet) can be scored.
    """
    df = featurize(readings, horizon, lags, threshold, min_points, spec, max_rows_per_part)
    cols = prepared_columns(lags)
    if not require_targets:
        cols = [c for c in cols if c not in TARGET_COLUMNS]
    return df.na.drop("any", subset=cols)


def segment_masked_features(readings: DataFrame, horizon: int = DEFAULT_HORIZON,
                            lags=DEFAULT_LAGS, threshold: float = DEFAULT_GAP_MINUTES,
                            min_points: int = DEFAULT_MIN_POINTS,
                            spec: SeriesSpec = SeriesSpec(),
                            max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """Lags and targets that never reach across a long reporting gap.

    ``segment_id`` counts gap readings up to and including the current one, so
    a gap opens a new segment. The reading ``k`` back is in the same segment
    when neither the current reading nor the ``k - 1`` before it is a gap; the
    reading ``h`` ahead when none of the next ``h`` readings is a gap. Two
    ordered passes share one partitioning: gap flags, then segment numbers
    with every lookup.
    """
    ss = as_series(readings.select("asset_id", "timestamp", "is_plugged_in", "soc", "_seq"),
                   spec, max_rows_per_part)
    ss = neighbours(ss, {"_prev_time": (spec.time, -1)}, count_as="_asset_rows")
    minutes = minutes_between(F.col("_prev_time"), F.col(spec.time))
    df = (ss.df.where(F.col("_asset_rows") >= F.lit(min_points))
          .withColumn("gap_flag", gap_flag(minutes, threshold))
          .withColumn("_gap", F.col("gap_flag").cast("int")))
    ss = ss.with_df(df)
    max_lag = max(lags)
    offsets = {f"_soc_b{k}": ("soc", -k) for k in lags}
    offsets.update({f"_gap_b{j}": ("_gap", -j) for j in range(1, max_lag)})
    offsets.update({f"_gap_a{j}": ("_gap", j) for j in range(1, horizon + 1)})
    offsets.update({"_plug_a": ("is_plugged_in", horizon), "_soc_a": ("soc", horizon),
                    "_prev_soc": ("soc", -1)})
    ss = neighbours(ss, offsets, running={"segment_id": F.col("_gap").cast("long")})

    def clear(cols: list[Column]) -> Column:
        total = cols[0]
        for c in cols[1:]:
            total = total + c
        return F.coalesce(total, F.lit(0)) == 0

    out = {
        "soc_delta": F.when(~F.col("gap_flag"), F.col("soc") - F.col("_prev_soc")),
    }
    for k in lags:
        back = [F.col("_gap")] + [F.col(f"_gap_b{j}") for j in range(1, k)]
        out[f"soc_lag_{k}"] = F.when(clear(back), F.col(f"_soc_b{k}"))
    ahead = [F.col(f"_gap_a{j}") for j in range(1, horizon + 1)]
    out["plug_future"] = F.when(clear(ahead), F.col("_plug_a"))
    out["soc_future"] = F.when(clear(ahead), F.col("_soc_a"))
    df = ss.df.withColumns(out).withColumn(
        "energy_to_full_future", energy_to_full(F.col("soc_future")))
    return df.select("asset_id", "timestamp", "_seq", "segment_id", "soc_delta",
                     *[f"soc_lag_{k}" for k in lags], *TARGET_COLUMNS)


def clock_time_targets(rows: DataFrame, horizon_minutes: float = 15.0,
                       tolerance_minutes: float = 5.0, spec: SeriesSpec = SeriesSpec(),
                       max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """Targets by the clock: the asset's earliest reading in [t + h, t + h + tol].

    A forward as-of lookup without pairing rows. Each reading contributes a
    probe at ``t + h``; readings and probes are ordered together per asset
    (a probe sorts before a reading at the same instant). A running count of
    readings gives every reading its index and every probe the index of the
    first reading at or after it. The probe then meets its target by an
    equi-join on ``(asset, index)``, which spreads even a hot asset evenly.
    Expects one row per asset and instant.
    """
    key, time = spec.key, spec.time
    h_us = int(round(horizon_minutes * 60_000_000))
    tol_us = int(round(tolerance_minutes * 60_000_000))
    base = rows.select(key, time, "is_plugged_in", "soc")
    real = base.select(key, F.unix_micros(F.col(time)).alias("_pos"),
                       F.lit(1).alias("_real"), F.col(time).alias("_origin"),
                       F.col("is_plugged_in").alias("_plug"), F.col("soc").alias("_soc"))
    probe = base.select(key, (F.unix_micros(F.col(time)) + F.lit(h_us)).alias("_pos"),
                        F.lit(0).alias("_real"), F.col(time).alias("_origin"),
                        F.lit(None).cast("int").alias("_plug"),
                        F.lit(None).cast("double").alias("_soc"))
    ss = split_series(real.unionByName(probe), spec, order=["_pos", "_real"],
                      max_rows_per_part=max_rows_per_part)
    indexed = neighbours(ss, running={"_index": F.col("_real").cast("long")}).df
    targets = indexed.where(F.col("_real") == 1).select(
        key, F.col("_index").alias("_target_index"),
        F.col("_origin").alias("_target_time"), "_plug", "_soc")
    probes = indexed.where(F.col("_real") == 0).select(
        key, F.col("_origin").alias(time), (F.col("_index") + 1).alias("_target_index"),
        F.col("_pos").alias("_probe_pos"))
    within = (F.unix_micros(F.col("_target_time"))
              <= F.col("_probe_pos") + F.lit(tol_us))
    soc_future = F.when(within, F.col("_soc"))
    return (
        probes.join(targets, on=[key, "_target_index"], how="left")
        .select(key, time,
                F.when(within, F.col("_target_time")).alias("target_timestamp"),
                F.when(within, F.col("_plug")).alias("plug_future"),
                soc_future.alias("soc_future"),
                energy_to_full(soc_future).alias("energy_to_full_future"))
    )
