"""Exploration profiles of the cleaned readings (one per asset and instant).

Every profile is a small table behind a chart or a data-quality finding:
distributions, coverage, plug-in rates by asset, depot and hour, histograms
and a density curve of SOC changes, and the trace of the busiest asset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.functions.values import minutes_between
from plugcast.operators import gaps as gap_ops
from plugcast.operators import profile as prof
from plugcast.operators import quality
from plugcast.operators.sequence import neighbours, split_series
from plugcast.plans.series import _clean, _most_rows, _readings, _spec
from plugcast.session import run_folder

STAT_COLUMNS = prof.STAT_COLUMNS


def _intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned readings with exact minutes since the asset's previous one."""
    ss = gap_ops.with_time_diff(_clean(spark, folder), _spec(spark, folder), name="interval")
    return ss.df


def _deltas(spark: SparkSession, folder: str) -> DataFrame:
    return gap_ops.soc_delta(_clean(spark, folder), _spec(spark, folder)).df


def describe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of soc and plug state (0/1) over the cleaned readings."""
    return prof.describe(_clean(spark, folder), ["soc", "is_plugged_in"], _most_rows(spark, folder))


def asset_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct reporting assets."""
    return _clean(spark, folder).agg(F.count_distinct("asset_id").alias("assets"))


def rows_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per asset, largest first; exposes the default-id hot spot."""
    return (_clean(spark, folder).groupBy("asset_id").agg(F.count(F.lit(1)).alias("readings"))
            .orderBy(F.desc("readings"), F.asc("asset_id")))


def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last reading time per asset."""
    return _clean(spark, folder).groupBy("asset_id").agg(
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))


def sampling_interval_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of minutes between consecutive readings, per asset."""
    return prof.grouped_stats(_intervals(spark, folder), ["asset_id"], "interval",
                              _most_rows(spark, folder))


def approx_sampling_interval_quartiles(spark: SparkSession, folder: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """Approximate interval quartiles per asset, with bounded memory per asset."""
    return prof.approx_quartiles(_intervals(spark, folder), ["asset_id"], "interval", accuracy)


def plug_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each asset's readings taken while plugged in."""
    return prof.plug_frequency(_clean(spark, folder))


def plug_frequency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet-wide distribution of per-asset plug-in frequency."""
    return prof.column_stats(plug_frequency(spark, folder), "plug_frequency",
                             _most_rows(spark, folder))


def top_plug_frequency(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` assets most often plugged in, ranked."""
    return prof.top_by(plug_frequency(spark, folder), "plug_frequency", "asset_id", k)


def fleet_plug_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Plug-in frequency per depot, each registered vehicle weighted equally.

    Per-asset frequencies (one row per asset) meet the registry (one row per
    vehicle) in a plain equi-join; neither side repeats a key.
    """
    from plugcast.sources.telemetry import read_vehicles

    freq = plug_frequency(spark, folder).where(F.col("plug_frequency").isNotNull())
    fleet = read_vehicles(spark, folder).select(F.col("vehicle_id").alias("asset_id"), "fleet")
    return (freq.join(fleet, on="asset_id", how="inner").groupBy("fleet").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("readings").alias("readings"),
        F.avg("plug_frequency").alias("mean_plug_frequency")))


def soc_by_plug_state(spark: SparkSession, folder: str) -> DataFrame:
    """SOC distribution while plugged in versus not."""
    rows = _clean(spark, folder).where(F.col("is_plugged_in").isNotNull())
    return prof.grouped_stats(rows, ["is_plugged_in"], "soc", _most_rows(spark, folder))


def hourly_plug_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Mean plug state by UTC hour of day; hours without readings are absent."""
    rows = _clean(spark, folder).withColumn("hour", F.hour("timestamp"))
    return prof.mean_rate(rows, ["hour"], F.col("is_plugged_in"), "plug_probability") \
        .select("hour", "readings", "plug_probability")


def hourly_charge_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Share of readings actively charging, by UTC hour of day."""
    rows = _deltas(spark, folder)
    charging = gap_ops.is_charging(F.col("is_plugged_in"), F.col("soc_delta"))
    return (rows.groupBy(F.hour("timestamp").alias("hour"))
            .agg(F.avg(charging.cast("double")).alias("charge_probability")))


def soc_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """SOC histogram: 50 equal-width bins over the observed range."""
    return prof.histogram(_clean(spark, folder), "soc", bins)


def soc_delta_histogram(spark: SparkSession, folder: str, bins: int = 200) -> DataFrame:
    """Histogram of per-interval SOC change over its full range, uncropped."""
    return prof.histogram(_deltas(spark, folder), "soc_delta", bins)


def soc_delta_kde(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian density curve of per-interval SOC change."""
    return prof.gaussian_kde(_deltas(spark, folder), "soc_delta", points)


def busiest_asset_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The SOC series of the asset with the most readings (ties: smallest id).

    The winner is a scalar subquery over per-asset counts (a distributed
    top-1); its rows are then a plain filter.
    """
    return _busiest(_clean(spark, folder))


def _busiest(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_n"))
    winner = counts.orderBy(F.desc("_n"), F.asc("asset_id")).limit(1).select("asset_id")
    return (clean.where(F.col("asset_id") == winner.scalar())
            .select("asset_id", "timestamp", "soc", "_seq"))


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exploration run as one job: every profile table in one long table.

    Each section (cleaning counts, quality checks, coverage, distributions,
    rates, histograms, density, gaps, the busiest asset's trace) contributes rows
    of ``(section, item, metric, value)``. The readings, and the cleaned ones with
    their intervals and deltas, are written once to the shared folder and read
    from there by every section.
    """
    out_dir = run_folder(spark, "exploration_report")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    readings = written(_readings(spark, folder), "readings")
    clean = quality.dedupe_keep_last(readings)
    spec = _spec(spark, folder)
    ss = split_series(clean, spec)
    ss = neighbours(ss, {"_prev_time": ("timestamp", -1), "_prev_soc": ("soc", -1)})
    enriched = written(ss.df.withColumns({
        "interval": minutes_between(F.col("_prev_time"), F.col("timestamp")),
        "soc_delta": F.col("soc") - F.col("_prev_soc"),
    }), "enriched")
    rows = enriched.count()
    gaps = enriched.where(gap_ops.gap_flag(F.col("interval"), gap_ops.DEFAULT_GAP_MINUTES)).select(
        "asset_id", (F.col("interval") / 60).alias("gap_hours"), F.col("soc_delta").alias("soc_drop"))
    frequency = prof.plug_frequency(enriched)

    def long(df: DataFrame, section: str, item_col, metrics: list[str]) -> DataFrame:
        item = item_col if item_col is not None else F.lit("")
        return df.select(
            F.lit(section).alias("section"), item.cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                         F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("_m")
        ).select("section", "item", "_m.metric", "_m.value")

    sections = [
        long(readings.agg(F.count(F.lit(1)).alias("readings")), "cleaning", None, ["readings"]),
        long(quality.find_duplicates(readings).agg(F.count(F.lit(1)).alias("duplicate_rows")),
             "cleaning", None, ["duplicate_rows"]),
        long(enriched.agg(F.count(F.lit(1)).alias("clean_readings"),
                          F.count_distinct("asset_id").alias("assets")),
             "cleaning", None, ["clean_readings", "assets"]),
        long(quality.check_monotonicity(readings, spec).agg(
            F.count(F.lit(1)).alias("assets_out_of_order")),
             "quality", None, ["assets_out_of_order"]),
        long(prof.describe(enriched, ["soc", "is_plugged_in"], rows), "describe",
             F.col("column"), STAT_COLUMNS),
        long(enriched.groupBy("asset_id").agg(
            F.count(F.lit(1)).alias("readings"), F.min(F.unix_micros("timestamp")).alias("first"),
            F.max(F.unix_micros("timestamp")).alias("last")),
             "coverage", F.col("asset_id"), ["readings", "first", "last"]),
        long(prof.grouped_stats(enriched, ["asset_id"], "interval", rows), "sampling_interval",
             F.col("asset_id"), STAT_COLUMNS),
        long(frequency, "plug_frequency", F.col("asset_id"), ["readings", "plug_frequency"]),
        long(prof.column_stats(frequency, "plug_frequency", rows), "plug_frequency_summary", None,
             STAT_COLUMNS),
        long(prof.grouped_stats(enriched.where(F.col("is_plugged_in").isNotNull()),
                                ["is_plugged_in"], "soc", rows),
             "soc_by_plug_state", F.col("is_plugged_in"), STAT_COLUMNS),
        long(prof.mean_rate(enriched.withColumn("hour", F.hour("timestamp")), ["hour"],
                            F.col("is_plugged_in"), "plug_probability"),
             "hourly_plug", F.col("hour"), ["readings", "plug_probability"]),
        long(enriched.groupBy(F.hour("timestamp").alias("hour")).agg(
            F.avg(gap_ops.is_charging(F.col("is_plugged_in"), F.col("soc_delta"))
                  .cast("double")).alias("charge_probability")),
             "hourly_charge", F.col("hour"), ["charge_probability"]),
        long(prof.histogram(enriched, "soc", 50), "soc_histogram", F.col("bin"),
             ["lower", "upper", "count"]),
        long(prof.histogram(enriched, "soc_delta", 200), "soc_delta_histogram", F.col("bin"),
             ["lower", "upper", "count"]),
        long(prof.gaussian_kde(enriched, "soc_delta", 200), "soc_delta_kde", F.col("point"),
             ["x", "density"]),
        long(gap_ops.gap_summary(enriched, gaps), "gaps",
             F.col("asset_id"), ["gaps", "total_gap_hours", "max_gap_hours", "mean_soc_drop"]),
        long(_busiest(enriched), "busiest_asset_trace", F.col("timestamp"), ["soc"]),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
