"""Readings of one feed matched to the time intervals of another, per asset.

Nothing is paired that does not belong together: short intervals meet readings in
buckets as long as the interval, and intervals are found in gaps through the running
number of the gap.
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


def agreement(intervals: DataFrame, readings: DataFrame, minutes: float = 15.0, key: str = "asset_id") -> DataFrame:
    """How many readings lie in each interval, and how many share its state.

    ``intervals``: key, ``interval_start``, ``state``, one row per key and start; an
    interval holds its start but not its end. ``readings``: key, ``timestamp``, ``state``,
    which is never null. Adds ``readings`` and ``agreeing``, 0 for an interval without any.
    """
    width = F.lit(round(minutes * 60_000_000))
    start, at = F.unix_micros("interval_start"), F.unix_micros("timestamp")
    # An interval that does not begin with a bucket reaches into the next one.
    touched = F.array_distinct(F.array(F.floor(start / width), F.floor((start + width - 1) / width)))
    spread = intervals.withColumn("_bucket", F.explode(touched)).withColumn("_start", start)
    placed = readings.select(F.col(key).alias("_key"), F.floor(at / width).alias("_in"), at.alias("_at"),
                             F.col("state").alias("_state"))
    inside = ((F.col(key) == F.col("_key")) & (F.col("_bucket") == F.col("_in"))
              & (F.col("_at") >= F.col("_start")) & (F.col("_at") < F.col("_start") + width))
    return (spread.join(placed, inside, "left").groupBy(key, "interval_start", "state")
            .agg(F.count("_at").alias("readings"),
                 F.count(F.when(F.col("_state") == F.col("state"), 1)).alias("agreeing")))


def in_gaps(gaps: DataFrame, intervals: DataFrame, minutes: float = 15.0, key: str = "asset_id",
            max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """The intervals that lie wholly within a gap, each with the gap's ``_seq``.

    ``gaps``: key, ``_seq``, ``timestamp_before``, ``timestamp_after``; those of one key do
    not overlap. ``intervals``: key, ``interval_start`` and further columns. Gaps and
    intervals are put in one order, where each interval follows the last gap that began
    before it or with it; the number of gaps so far then leads to that gap.
    """
    begins = gaps.select(key, F.unix_micros("timestamp_before").alias("_pos"), F.lit(0).alias("_kind"),
                         F.struct("_seq", F.unix_micros("timestamp_after").alias("end")).alias("_gap"))
    starts = intervals.select(key, F.unix_micros("interval_start").alias("_pos"), F.lit(1).alias("_kind"),
                              F.struct(*[c for c in intervals.columns if c != key]).alias("_interval"))
    ss = split_series(begins.unionByName(starts, allowMissingColumns=True), SeriesSpec(key=key),
                      order=["_pos", "_kind"], max_rows_per_part=max_rows_per_part)
    numbered = neighbours(ss, running={"_number": (1 - F.col("_kind")).cast("long")}).df
    found = numbered.where("_kind = 0").select(key, "_number", "_gap")
    return (numbered.where("_kind = 1").drop("_gap").join(found, [key, "_number"])
            .where(F.col("_pos") + F.lit(round(minutes * 60_000_000)) <= F.col("_gap.end"))
            .select(key, "_gap._seq", "_interval.*"))
