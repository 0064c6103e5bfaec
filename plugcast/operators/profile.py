"""Profiles of readings: distributions, rates by hour, histograms, densities.

Every profile is an aggregate with map-side combine. Exact quartiles interpolate
linearly at ``(n - 1) q``, as pandas and DuckDB's ``quantile_cont``. Spark's
``percentile`` gives them in one pass, but its buffer holds a group's distinct
values; tables of more than ``BUFFERED_ROWS`` rows take :func:`exact_quartiles`
instead, with the same results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugcast.operators.sequence import (DEFAULT_MAX_ROWS_PER_PART, SeriesSpec, neighbours,
                                         split_series)
from plugcast.session import checkpoint_root

BUFFERED_ROWS = 2_000_000
QUARTILES = (0.25, 0.5, 0.75)
STAT_COLUMNS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def _moments(v: Column, prefix: str = "") -> list[Column]:
    """count, mean, sample std (null below 2 values), min and max."""
    return [F.count(v).alias(f"{prefix}count"), F.avg(v).alias(f"{prefix}mean"),
            F.stddev_samp(v).alias(f"{prefix}std"), F.min(v).alias(f"{prefix}min"),
            F.max(v).alias(f"{prefix}max")]


def stats_aggs(value: Column, prefix: str = "") -> list[Column]:
    """The moments and the exact quartiles, from a buffer of distinct values."""
    v = value.cast("double")
    q = F.percentile(v, F.array(*map(F.lit, QUARTILES)))
    return [*_moments(v, prefix), q.alias(f"{prefix}_q")]


def _stats_select(prefix: str = "") -> list[Column]:
    quartiles = {f"q{round(100 * q)}": F.col(f"{prefix}_q")[i] for i, q in enumerate(QUARTILES)}
    return [quartiles.get(c, F.col(f"{prefix}{c}")).alias(c) for c in STAT_COLUMNS]


def exact_quartiles(df: DataFrame, group_cols: list[str], value: str,
                    max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """Exact quartiles per group without holding a group in one task.

    Returns ``_group`` (the group columns as one value) and ``_q``. Equal values are
    counted first. Running counts along the values, split by parts as any long series,
    then show which values stand at the wanted ranks.
    """
    checkpoint_root(df.sparkSession)
    counted = (df.select(F.struct(*group_cols).alias("_group"), F.col(value).cast("double").alias("_v"))
               .where(F.col("_v").isNotNull()).groupBy("_group", "_v").agg(F.count(F.lit(1)).alias("_n"))
               .checkpoint())
    series = split_series(counted, SeriesSpec(key="_group", time="_v", seq="_v"), order=["_v"],
                          max_rows_per_part=max_rows_per_part)
    reached = neighbours(series, running={"_reached": F.col("_n")}).df
    totals = counted.groupBy("_group").agg(F.sum("_n").alias("_total"))

    def rank(q: float) -> Column:
        return (F.col("_total") - 1) * F.lit(q)

    # The value at rank r, from 0, is the smallest one with more than r values up to it.
    found = reached.join(totals, "_group").groupBy("_group", "_total").agg(*[
        F.min(F.when(F.col("_reached") > side(rank(q)), F.col("_v"))).alias(f"_{name}{i}")
        for i, q in enumerate(QUARTILES) for name, side in (("low", F.floor), ("high", F.ceil))])

    def between(i: int, q: float) -> Column:
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        mixed = (F.ceil(rank(q)) - rank(q)) * low + (rank(q) - F.floor(rank(q))) * high
        return F.when(low == high, low).otherwise(mixed)

    return found.select("_group", F.array(*[between(i, q) for i, q in enumerate(QUARTILES)]).alias("_q"))


def grouped_stats(df: DataFrame, group_cols: list[str], value: str, rows: int | None = None,
                  max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """Summary statistics of ``value`` per group.

    ``rows`` is an upper bound on the size of ``df``; without it, the rows are counted.
    """
    if (df.count() if rows is None else rows) <= BUFFERED_ROWS:
        return (df.groupBy(*group_cols).agg(*stats_aggs(F.col(value)))
                .select(*group_cols, *_stats_select()))
    moments = df.groupBy(*group_cols).agg(*_moments(F.col(value).cast("double")))
    return (moments.withColumn("_group", F.struct(*group_cols))
            .join(exact_quartiles(df, group_cols, value, max_rows_per_part), "_group", "left")
            .select(*group_cols, *_stats_select()))


def column_stats(df: DataFrame, value: str, rows: int | None = None) -> DataFrame:
    """Summary statistics of one column over the whole frame (one row)."""
    return describe(df, [value], rows).drop("column")


def describe(df: DataFrame, columns: list[str], rows: int | None = None) -> DataFrame:
    """One row per column: count, mean, std, min, quartiles, max.

    ``rows`` is an upper bound on the size of ``df``; without it, the rows are counted.
    Small tables are summarised in a single aggregate pass, whose one row is then
    unpivoted; in others, every column is a group of its own.
    """
    if (df.count() if rows is None else rows) > BUFFERED_ROWS:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                    for c in columns])).alias("_c")
        return grouped_stats(df.select(cells).select("_c.*"), ["column"], "value", BUFFERED_ROWS + 1)
    wide = df.agg(*[a for i, c in enumerate(columns) for a in stats_aggs(F.col(c), prefix=f"c{i}_")])
    found = [F.struct(F.lit(c).alias("column"), *_stats_select(f"c{i}_")) for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*found)).alias("_s")).select("_s.*")


def approx_quartiles(df: DataFrame, group_cols: list[str], value: str,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group (Greenwald-Khanna sketches, merged).

    Each result is an observed value whose rank is within ``n / accuracy`` of
    the exact one; the sketch size is bounded whatever the group size.
    """
    v = F.col(value).cast("double")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (df.where(v.isNotNull()).groupBy(*group_cols)
            .agg(F.count(v).alias("intervals"), q.alias("_q"))
            .select(*group_cols, "intervals", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


def mean_rate(df: DataFrame, group_cols: list[str], flag: Column, name: str,
              count_name: str | None = "readings") -> DataFrame:
    """Mean of a 0/1 flag per group, over rows where the flag is known."""
    aggs = [F.avg(flag.cast("double")).alias(name)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    return df.groupBy(*group_cols).agg(*aggs)


def plug_frequency(rows: DataFrame, key: str = "asset_id") -> DataFrame:
    """Share of each asset's readings taken while plugged in (a share of rows).

    ``readings`` counts the rows with a known plug state.
    """
    return rows.groupBy(key).agg(
        F.count("is_plugged_in").alias("readings"),
        F.avg(F.col("is_plugged_in").cast("double")).alias("plug_frequency"))


def top_by(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``value``, ties by ``key``; with rank 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows).
    """
    top = df.where(F.col(value).isNotNull()).orderBy(F.desc(value), F.asc(key)).limit(k)
    # The window runs over the k rows that survive the limit, nothing more.
    rank = F.row_number().over(Window.orderBy(F.desc(value), F.asc(key)))
    return top.select(rank.cast("int").alias("rank"), key, value)


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram over the observed range, empty bins included.

    Bins include their lower edge; the last also includes the maximum. A
    constant column spans value - 0.5 to value + 0.5. The minimum and maximum
    come from one scalar subquery, projected once as a column on each side,
    so the bin of each row is a plain projection followed by a combined
    count; the bin grid (``bins`` rows) is joined at the end.
    """
    spark = df.sparkSession
    v = F.col(value).cast("double")
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull())
    bounds = vals.agg(F.struct(F.min("_v").alias("lo"), F.max("_v").alias("hi"))).scalar()
    lo_raw, hi_raw = F.col("_r.lo"), F.col("_r.hi")
    flat = lo_raw == hi_raw
    lo = F.when(flat, lo_raw - F.lit(0.5)).otherwise(lo_raw)
    hi = F.when(flat, hi_raw + F.lit(0.5)).otherwise(hi_raw)
    width = (hi - lo) / F.lit(float(bins))
    slot = F.floor((F.col("_v") - lo) / width).cast("int") + 1
    counts = (vals.withColumn("_r", bounds)
              .select(F.least(F.greatest(slot, F.lit(1)), F.lit(bins)).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .withColumn("_r", bounds).where(F.col("_r.lo").isNotNull()))
    return (grid.join(counts, on="bin", how="left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count")))


def gaussian_kde(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max.

    Bandwidth ``h = std * n^(-1/5)`` (Scott's rule). Equal values are counted
    first, so the work is (distinct values) x (grid points); each distinct
    value expands to its contributions at every grid point, which a combined
    sum per grid point reduces. No rows when n < 2 or all values are equal.
    """
    v = F.col(value).cast("double")
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull())
    summary = vals.agg(F.struct(F.count("_v").alias("n"), F.stddev_samp("_v").alias("sd"),
                                F.min("_v").alias("lo"), F.max("_v").alias("hi"))).scalar()
    n, sd = F.col("_s.n"), F.col("_s.sd")
    lo, hi = F.col("_s.lo"), F.col("_s.hi")
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / F.lit(float(points - 1))
    # The summary is projected once; everything below reads its fields.
    weighted = (vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_w"))
                .withColumn("_s", summary).where((n >= 2) & (hi > lo)))
    point = F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    x = lo + (F.col("point") - 1).cast("double") * step
    kernel = F.exp(F.lit(-0.5) * F.pow((x - F.col("_v")) / h, 2))
    norm = h * F.lit(math.sqrt(2 * math.pi))
    return (weighted.select("_v", "_w", "_s", point)
            .groupBy("point", "_s")
            .agg(F.sum(F.col("_w") * kernel).alias("_k"))
            .select(F.col("point").cast("int").alias("point"), x.alias("x"),
                    (F.col("_k") / n / norm).alias("density")))
