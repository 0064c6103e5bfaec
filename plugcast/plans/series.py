"""Per-reading reports along each asset's series: gaps, changes, checks.

Inputs are the canonical readings of the landing table in ``folder`` (or,
where stated, the readings deduplicated to one per asset and instant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.functions.values import clip, floor_to_minute, physical_soc, round_half_even, shift_minutes
from plugcast.operators import gaps as gap_ops
from plugcast.operators import quality
from plugcast.operators.grid import regular_series
from plugcast.operators.sequence import SeriesSpec
from plugcast.session import ensure_utc
from plugcast.sources import telemetry as src

READING_COLUMNS = src.READING_COLUMNS


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return src.readings(spark, folder, keep_received=False).select(*READING_COLUMNS)


def _spec(spark: SparkSession, folder: str) -> SeriesSpec:
    """Series names plus hot-key statistics from the landing table (no parsing)."""
    return SeriesSpec(key_stats=src.landing_key_stats(src.read_raw_telemetry(spark, folder)))


def _most_rows(spark: SparkSession, folder: str) -> int:
    """An upper bound on the number of readings, from the landing files' own row counts."""
    return src.read_raw_telemetry(spark, folder).count()


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per asset and instant, the latest arrival."""
    return quality.dedupe_keep_last(_readings(spark, folder))


def gap_flags(spark: SparkSession, folder: str, threshold: float = 240.0) -> DataFrame:
    """Minutes since the previous reading and the strict long-gap flag."""
    return gap_ops.gap_flags(_readings(spark, folder), _spec(spark, folder), threshold=threshold)


def flag_gaps_inclusive(spark: SparkSession, folder: str, threshold: float = 240.0
                        ) -> DataFrame:
    """The device-side rule: at least ``threshold`` minutes is a gap."""
    flagged = gap_ops.gap_flags(_readings(spark, folder), _spec(spark, folder), threshold=threshold,
                                inclusive=True, flag_name="gap_flag_inclusive")
    return flagged.select("asset_id", "timestamp", "_seq", "time_diff_minutes",
                          "gap_flag_inclusive")


def gap_events(spark: SparkSession, folder: str, threshold: float = 240.0) -> DataFrame:
    """One row per reporting gap over ``threshold`` minutes, with SOC change."""
    return gap_ops.gap_events(_clean(spark, folder), _spec(spark, folder), threshold=threshold)


def long_gap_rows(spark: SparkSession, folder: str, threshold: float = 240.0) -> DataFrame:
    """The first reading after each long gap, with its gap columns."""
    return gap_ops.long_gap_rows(_clean(spark, folder), _spec(spark, folder), threshold=threshold)


def soc_delta_unmasked(spark: SparkSession, folder: str) -> DataFrame:
    """SOC change since the previous reading, not masked across gaps."""
    ss = gap_ops.soc_delta(_clean(spark, folder), _spec(spark, folder))
    return ss.df.select("asset_id", "timestamp", "_seq", "soc", "soc_delta")


def is_charging(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that show active charging: plugged in and SOC rising."""
    ss = gap_ops.soc_delta(_clean(spark, folder), _spec(spark, folder))
    return ss.df.select(
        "asset_id", "timestamp", "is_plugged_in", "soc_delta",
        gap_ops.is_charging(F.col("is_plugged_in"), F.col("soc_delta")).alias("is_charging"))


def round_readings(spark: SparkSession, folder: str) -> DataFrame:
    """SOC to 2 decimals and SOC change to 3, half to even."""
    ss = gap_ops.soc_delta(_clean(spark, folder), _spec(spark, folder))
    return ss.df.select(
        "asset_id", "timestamp",
        round_half_even(F.col("soc"), 2).alias("soc_rounded"),
        round_half_even(F.col("soc_delta"), 3).alias("soc_delta_rounded"))


def check_monotonicity(spark: SparkSession, folder: str) -> DataFrame:
    """Assets whose timestamps go backwards in arrival order."""
    return quality.check_monotonicity(_readings(spark, folder), _spec(spark, folder))


def find_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading whose asset and instant occur more than once."""
    return quality.find_duplicates(_readings(spark, folder))


def dedupe_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per asset and instant, the latest-arriving copy."""
    return _clean(spark, folder)


def parse_and_sort(spark: SparkSession, folder: str) -> DataFrame:
    """All readings in (asset_id, timestamp, _seq) order.

    A global sort: Spark range-partitions on sampled bounds, so even a hot
    asset is spread over several tasks; the order is the output order.
    """
    return _readings(spark, folder).orderBy(
        F.asc_nulls_last("asset_id"), F.asc_nulls_last("timestamp"), F.asc("_seq"))


def head_readings(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` sorted readings (a distributed top-n, not a full sort)."""
    return parse_and_sort(spark, folder).limit(n)


def filter_short_assets(spark: SparkSession, folder: str, min_points: int = 65) -> DataFrame:
    """Readings of assets with at least ``min_points`` readings."""
    return quality.filter_short_assets(_readings(spark, folder), min_points)


def unregistered_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry ids missing from the fleet registry, with volume and span."""
    return quality.unregistered_assets(_readings(spark, folder),
                                       src.read_vehicles(spark, folder))


def clip_soc(spark: SparkSession, folder: str, lower: float = 5.0, upper: float = 100.0
             ) -> DataFrame:
    """SOC clamped to the physical range; null stays null."""
    return _readings(spark, folder).select(
        "_seq", "asset_id", "soc", clip(F.col("soc"), lower, upper).alias("soc_clipped"))


def time_floor_shift(spark: SparkSession, folder: str, shift: float = 15.0) -> DataFrame:
    """Reading times floored to the minute and shifted by ``shift`` minutes."""
    minute = floor_to_minute(F.col("timestamp"))
    return _readings(spark, folder).select(
        "_seq", "timestamp", minute.alias("timestamp_minute"),
        shift_minutes(minute, shift).alias("target_time"))


def gap_summary_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset: number of long gaps, total and longest hours, mean SOC change."""
    clean = _clean(spark, folder)
    return gap_ops.gap_summary(clean, gap_ops.gap_events(clean, _spec(spark, folder)))


def quarter_hour_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every vehicle's plug state and SOC at each quarter hour, long gaps left empty."""
    rows = _clean(spark, folder).withColumn("soc", physical_soc(F.col("soc")))
    return regular_series(rows, spec=_spec(spark, folder))


def events_gap_report(spark: SparkSession, folder: str, threshold: float = 240.0
                      ) -> DataFrame:
    """Gap report on the shared ``events`` table read as a keyed series."""
    ensure_utc(spark)
    series = src.events_as_telemetry(src.read_events(spark, folder))
    return (gap_ops.gap_events(series, SeriesSpec(), threshold=threshold)
            .withColumnRenamed("_seq", "event_id")
            .select("asset_id", "event_id", "timestamp_before", "timestamp_after",
                    "gap_hours", "soc_before_gap", "soc_after_gap", "soc_drop"))
