"""Data-quality operators: duplicates, keep-last, arrival order, short traces.

Grouping by ``(asset, instant)`` is done with aggregates rather than windows:
partial aggregation collapses a large group of copies on the map side, so
even a key holding a third of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugcast.operators.sequence import (
    DEFAULT_MAX_ROWS_PER_PART,
    SeriesSpec,
    neighbours,
    split_series,
)


def dedupe_keep_last(readings: DataFrame, spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """One reading per (asset, instant): the copy with the greatest ``_seq``.

    ``max_by`` over a struct of the row, so the result does not depend on row
    order or partitioning, unlike ``dropDuplicates``.
    """
    cols = readings.columns
    keys = [spec.key, spec.time]
    rest = [c for c in cols if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(spec.seq)).alias("_row")
    return (readings.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
            .select(*cols))


def find_duplicates(readings: DataFrame, spec: SeriesSpec = SeriesSpec()) -> DataFrame:
    """Every reading whose (asset, instant) occurs in two or more readings.

    Repeated keys are found by a combined aggregate, then the readings are
    semi-joined to them; adaptive execution splits a skewed join partition.
    """
    keys = [spec.key, spec.time]
    repeated = (readings.groupBy(*keys).count()
                .where(F.col("count") > 1).select(*keys))
    return readings.join(repeated, on=keys, how="left_semi")


def check_monotonicity(readings: DataFrame, spec: SeriesSpec = SeriesSpec(),
                       max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """Assets whose timestamps go backwards in arrival (``_seq``) order.

    Equal timestamps pass. One row per failing asset.
    """
    ss = split_series(readings.select(spec.key, spec.time, spec.seq), spec, "arrival",
                      max_rows_per_part)
    ss = neighbours(ss, {"_prev_time": (spec.time, -1)})
    backwards = F.col(spec.time) < F.col("_prev_time")
    return (ss.df.where(backwards).select(spec.key).distinct())


def asset_counts(readings: DataFrame, key: str = "asset_id") -> DataFrame:
    return readings.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"))


def filter_short_assets(readings: DataFrame, min_points: int = 20,
                        key: str = "asset_id") -> DataFrame:
    """Readings of assets with at least ``min_points`` readings (a semi-join).

    Repeated and incomplete readings count; null keys are dropped.
    """
    long_enough = asset_counts(readings, key).where(
        F.col("readings") >= F.lit(min_points)).select(key)
    return readings.join(long_enough, on=key, how="left_semi")


def unregistered_assets(readings: DataFrame, vehicles: DataFrame,
                        key: str = "asset_id", time: str = "timestamp") -> DataFrame:
    """Telemetry ids that match no registered vehicle, with volume and span.

    Readings are aggregated per id first (map-side combined), so the anti-join
    sees one row per id on each side.
    """
    per_id = readings.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(time).alias("first_timestamp"),
        F.max(time).alias("last_timestamp"))
    registry = vehicles.select(F.col("vehicle_id").alias(key))
    return per_id.join(registry, on=key, how="left_anti")
