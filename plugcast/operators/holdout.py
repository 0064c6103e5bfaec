"""Seeded, exact-size holdout split that does not depend on row order.

Every row gets a 64-bit hash of the seed and its identity. The holdout is the
``ceil(fraction * n)`` rows with the smallest hashes (ties by ``_seq``). The
hash is uniform, so its top 16 bits cut the rows into 65,536 even buckets;
counting rows per bucket (a combined aggregate) and a running sum over those
counts (at most 65,536 rows) finds the one bucket the cut falls in. Only that
bucket's rows, about n / 65,536 of them, are ranked with a window, which gives the
last holdout row; every other row is compared with it. No step sorts all rows or
depends on how they are partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SHIFT = 48


def row_hash(seed: int, identity: list[Column]) -> Column:
    return F.xxhash64(F.lit(seed), *identity)


def holdout_flags(df: DataFrame, identity: list[Column], seq: str = "_seq",
                  fraction: float = 0.2, seed: int = 42, name: str = "is_test") -> DataFrame:
    """``df`` with a boolean ``name``: exactly ceil(fraction * n) rows are true."""
    hashed = df.withColumns({"_h": row_hash(seed, identity)}).withColumn(
        "_b", F.shiftright(F.col("_h"), BUCKET_SHIFT))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most 65,536 bucket rows: one ordered window over them is bounded.
    cumulative = counts.select(
        "_b", "_n", F.sum("_n").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)).alias("_cum"))
    total = counts.agg(F.sum("_n").alias("_total")).select("_total").scalar()
    k = F.ceil(total.cast("double") * F.lit(fraction)).cast("long")
    cut = cumulative.where(F.col("_cum") >= k).agg(
        F.min_by(F.struct("_b", (F.col("_cum") - F.col("_n")).alias("_before")),
                 F.col("_b")).alias("_cut"))
    cut_row = cut.select("_cut").scalar()
    cut_bucket = cut_row.getField("_b")
    need = k - cut_row.getField("_before")
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", seq))
    last = (hashed.where(F.col("_b") == cut_bucket).withColumn("_rank", rank)
            .where(F.col("_rank") == need).select(F.struct("_h", F.col(seq).alias("_seq"))).scalar())
    place = F.struct("_h", F.col(seq).alias("_seq"))
    return hashed.withColumn(name, F.coalesce(place <= last, F.lit(False))).drop("_h", "_b")


def latest_flags(df: DataFrame, time: str = "timestamp", fraction: float = 0.2,
                 name: str = "is_test") -> DataFrame:
    """``df`` with a boolean ``name``, true for at least the latest ``fraction`` of its rows.

    The cut-off is the instant of the ``ceil(fraction * n)``-th row from the latest
    back, and all rows at that instant are true. It is found by counting rows per
    day, then per second of one day, then per instant of one second, so ``df`` is
    read four times: pass a stored table.
    """
    position = F.unix_micros(time)
    rest, wanted, start = df, math.ceil(df.count() * fraction), 0
    if not wanted:
        return df.withColumn(name, F.lit(False))
    later = Window.orderBy(F.desc("_period")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for width in (86_400_000_000, 1_000_000, 1):
        period = F.floor((position - F.lit(start)) / width).cast("long") if width > 1 else position
        counts = rest.groupBy(period.alias("_period")).agg(F.count(F.lit(1)).alias("_n"))
        cut = (counts.withColumn("_seen", F.sum("_n").over(later)).where(F.col("_seen") >= wanted)
               .orderBy(F.desc("_period")).first())
        rest = rest.where(period == F.lit(cut["_period"]))
        wanted -= cut["_seen"] - cut["_n"]
        start = start + cut["_period"] * width if width > 1 else cut["_period"]
    return df.withColumn(name, position >= F.lit(start))
