"""How many readings and assets report per depot, model and day, at every level.

Readings are summarised once per depot, model and day. A summary keeps a sketch of the
assets instead of their ids; sketches merge, so any period and any level of detail
follows from the summaries without the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = ["fleet", "model", "day"]
#: 2 to this power is the number of registers of a sketch: a standard error of 0.6 %.
SKETCH_SIZE = 15


def daily_summaries(readings: DataFrame, key: str = "asset_id") -> DataFrame:
    """Per fleet, model and UTC day: ``readings`` and a sketch of the assets (``assets``).

    ``readings`` has these columns and one row per reading. Rows are counted per asset
    first, so that an asset reaches the sketch once a day.
    """
    per_asset = readings.groupBy(*GROUPS, key).agg(F.count(F.lit(1)).alias("n"))
    return per_asset.groupBy(*GROUPS).agg(F.sum("n").alias("readings"),
                                          F.hll_sketch_agg(key, F.lit(SKETCH_SIZE)).alias("assets"))


def coverage_cube(summaries: DataFrame) -> DataFrame:
    """All subtotals of daily summaries: level, fleet, model, day, readings, assets (approximate).

    ``level`` names the columns that a row is grouped by; the others are null.
    """
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUPS])
    return (summaries.cube(*GROUPS)
            .agg(level.alias("level"), F.sum("readings").alias("readings"),
                 F.hll_sketch_estimate(F.hll_union_agg("assets")).alias("assets"))
            # Without any reading there is no total either.
            .where("readings IS NOT NULL").select("level", *GROUPS, "readings", "assets"))
