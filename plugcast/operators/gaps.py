"""Reporting gaps and changes between consecutive readings of one asset.

'Previous' always means the preceding reading of the same asset in
``(timestamp, _seq)`` order. Durations are exact fractional minutes: a gap of
240 minutes and one microsecond is a gap at a strict 240-minute threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.functions.values import minutes_between
from plugcast.operators.sequence import (
    DEFAULT_MAX_ROWS_PER_PART,
    PART,
    SeriesSpec,
    SplitSeries,
    neighbours,
    split_series,
)

DEFAULT_GAP_MINUTES = 240.0


def as_series(data: DataFrame | SplitSeries, spec: SeriesSpec = SeriesSpec(),
              max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> SplitSeries:
    """A time-ordered split series from a frame, or the series itself."""
    if isinstance(data, SplitSeries):
        return data
    return split_series(data, spec, "time", max_rows_per_part)


def gap_flag(minutes: Column, threshold: float = DEFAULT_GAP_MINUTES,
             inclusive: bool = False) -> Column:
    """True when ``minutes`` exceeds the threshold (or reaches it, if inclusive).

    Never null: a first reading (null minutes) is not a gap.
    """
    hit = minutes >= F.lit(threshold) if inclusive else minutes > F.lit(threshold)
    return F.coalesce(hit, F.lit(False))


def with_time_diff(data: DataFrame | SplitSeries, spec: SeriesSpec = SeriesSpec(),
                   name: str = "time_diff_minutes",
                   max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> SplitSeries:
    """Add exact minutes since the asset's previous reading (null on its first)."""
    ss = neighbours(as_series(data, spec, max_rows_per_part),
                    {"_prev_time": (spec.time, -1)})
    df = ss.df.withColumn(name, minutes_between(F.col("_prev_time"), F.col(spec.time)))
    return ss.with_df(df.drop("_prev_time"))


def gap_flags(readings: DataFrame, spec: SeriesSpec = SeriesSpec(),
              threshold: float = DEFAULT_GAP_MINUTES, inclusive: bool = False,
              flag_name: str = "gap_flag",
              max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """Each reading with ``time_diff_minutes`` and its long-gap flag."""
    ss = with_time_diff(readings, spec, max_rows_per_part=max_rows_per_part)
    return ss.df.withColumn(
        flag_name, gap_flag(F.col("time_diff_minutes"), threshold, inclusive)).drop(PART)


def long_gap_rows(readings: DataFrame, spec: SeriesSpec = SeriesSpec(),
                  threshold: float = DEFAULT_GAP_MINUTES,
                  max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """The first reading after each long gap, with its gap columns."""
    flagged = gap_flags(readings, spec, threshold, max_rows_per_part=max_rows_per_part)
    return flagged.where(F.col("gap_flag"))


def gap_events(readings: DataFrame, spec: SeriesSpec = SeriesSpec(),
               value: str = "soc", threshold: float = DEFAULT_GAP_MINUTES,
               max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """One row per gap: when the asset went silent, for how long, value change.

    ``soc_drop`` is after minus before, negative for a loss.
    """
    ss = neighbours(as_series(readings, spec, max_rows_per_part),
                    {"_prev_time": (spec.time, -1), "_prev_value": (value, -1)})
    minutes = minutes_between(F.col("_prev_time"), F.col(spec.time))
    return (
        ss.df.where(gap_flag(minutes, threshold))
        .select(
            F.col(spec.key).alias("asset_id"),
            F.col(spec.seq),
            F.col("_prev_time").alias("timestamp_before"),
            F.col(spec.time).alias("timestamp_after"),
            (minutes / F.lit(60.0)).alias("gap_hours"),
            F.col("_prev_value").alias("soc_before_gap"),
            F.col(value).alias("soc_after_gap"),
            (F.col(value) - F.col("_prev_value")).alias("soc_drop"),
        )
    )


def soc_delta(readings: DataFrame | SplitSeries, spec: SeriesSpec = SeriesSpec(),
              value: str = "soc", name: str = "soc_delta", mask: str | None = None,
              max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> SplitSeries:
    """Value minus the previous reading's value.

    Null on a first reading or when either value is null; a null is not
    skipped. With ``mask`` (a boolean column such as ``gap_flag``) the delta is
    also null where the mask is true, using the mask as supplied.
    """
    ss = neighbours(as_series(readings, spec, max_rows_per_part), {"_prev_value": (value, -1)})
    delta = F.col(value) - F.col("_prev_value")
    if mask is not None:
        delta = F.when(~F.coalesce(F.col(mask), F.lit(False)), delta)
    return ss.with_df(ss.df.withColumn(name, delta).drop("_prev_value"))


def is_charging(plug: Column, delta: Column) -> Column:
    """Plugged in and SOC rising; false, never null, when either is missing."""
    return F.coalesce((plug == F.lit(1)) & (delta > F.lit(0)), F.lit(False))


def gap_summary(rows: DataFrame, events: DataFrame, key: str = "asset_id") -> DataFrame:
    """Per-asset gap count, total and longest gap hours, mean SOC change across gaps.

    Both sides are pre-aggregated per asset before they meet, so the join is
    one row per asset on each side.
    """
    assets = rows.select(key).distinct()
    per_asset = events.groupBy(key).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.sum("gap_hours").alias("total_gap_hours"),
        F.max("gap_hours").alias("max_gap_hours"),
        F.avg("soc_drop").alias("mean_soc_drop"),
    )
    return assets.join(per_asset, on=key, how="left").select(
        key,
        F.coalesce(F.col("gaps"), F.lit(0).cast("long")).alias("gaps"),
        F.coalesce(F.col("total_gap_hours"), F.lit(0.0)).alias("total_gap_hours"),
        "max_gap_hours", "mean_soc_drop",
    )
