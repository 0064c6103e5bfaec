"""Reports on the fleet and its feeds: coverage, silence, data quality, agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugcast.functions.values import physical_soc
from plugcast.operators import coverage, matching
from plugcast.operators import gaps as gap_ops
from plugcast.operators.rolling import rolling_range, time_span
from plugcast.operators.sequence import SeriesSpec
from plugcast.plans.series import _clean, _spec
from plugcast.session import ensure_utc, run_folder
from plugcast.sources import telemetry as src


def rolling_soc_swing(spark: SparkSession, folder: str, hours: float = 24.0) -> DataFrame:
    """How far each vehicle's charge swung over the past 24 hours, at every reading."""
    rows = _clean(spark, folder).withColumn("soc", physical_soc(F.col("soc")))
    # Arrival times tell well enough which days of which vehicle are too large for one task.
    span = time_span(F.col("vehicle_id"), F.unix_micros("received_at"), hours)
    crowded = src.read_raw_telemetry(spark, folder).groupBy(span.alias("_span")).agg(
        (2 * F.count(F.lit(1))).alias("_n"))
    return rolling_range(rows, hours=hours, spec=SeriesSpec(key_stats=crowded)).select(
        "asset_id", "timestamp", "readings", F.col("lowest").alias("soc_min"), F.col("highest").alias("soc_max"),
        (F.col("highest") - F.col("lowest")).alias("soc_swing"))


def _charger_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and metering interval, over all charge points: plugged in or not, highest SOC."""
    vehicles = src.read_vehicles(spark, folder).select("asset_id", "vehicle_id")
    return (src.read_charger_readings(spark, folder).where("is_plugged_in IS NOT NULL").join(vehicles, "asset_id")
            .groupBy(F.col("vehicle_id").alias("asset_id"), F.col("interval_start_utc").alias("interval_start"))
            .agg(F.max("is_plugged_in").alias("state"), F.max("soc").alias("soc")))


def charger_device_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle and 15-minute interval, how often device and charge point agree on the plug state."""
    devices = (_clean(spark, folder).where("is_plugged_in IS NOT NULL")
               .select("asset_id", "timestamp", F.col("is_plugged_in").alias("state")))
    found = matching.agreement(_charger_intervals(spark, folder).drop("soc"), devices)
    return found.select(
        F.col("asset_id").alias("vehicle_id"), "interval_start", F.col("state").alias("charger_plugged"),
        F.col("readings").alias("device_readings"), "agreeing",
        F.try_divide("agreeing", "readings").alias("agreement"))


def _registered_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting gaps of registered vehicles, with their fleet.

    A gap that begins before the vehicle was registered comes from a reset device clock.
    """
    vehicles = src.read_vehicles(spark, folder).select(
        F.col("vehicle_id").alias("asset_id"), "fleet", "registered_at")
    return (gap_ops.gap_events(_clean(spark, folder), _spec(spark, folder)).join(vehicles, "asset_id")
            .where("timestamp_before >= registered_at"))


def fleet_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting gaps per depot: number, silent hours, and SOC lost per silent hour."""
    change = physical_soc(F.col("soc_before_gap")) - physical_soc(F.col("soc_after_gap"))
    silent = (_registered_gaps(spark, folder).withColumn("_lost", change).groupBy("fleet")
              .agg(F.count(F.lit(1)).alias("gaps"), F.sum("gap_hours").alias("silent_hours"),
                   F.sum("_lost").alias("_lost"),
                   F.sum(F.when(F.col("_lost").isNotNull(), F.col("gap_hours"))).alias("_hours")))
    fleets = src.read_vehicles(spark, folder).groupBy("fleet").agg(F.count(F.lit(1)).alias("vehicles"))
    return fleets.join(silent, "fleet", "left").select(
        "fleet", "vehicles", F.coalesce("gaps", F.lit(0)).alias("gaps"),
        F.coalesce("silent_hours", F.lit(0.0)).alias("silent_hours"),
        F.try_divide("_lost", "_hours").alias("soc_lost_per_silent_hour"))


def silent_gap_activity(spark: SparkSession, folder: str) -> DataFrame:
    """What the charge points saw of each vehicle while its telemetry was silent."""
    gaps = _registered_gaps(spark, folder).select("_seq", "asset_id", "timestamp_before", "timestamp_after")
    seen = matching.in_gaps(gaps, _charger_intervals(spark, folder))
    at = F.when(F.col("soc").isNotNull(), F.col("interval_start"))
    activity = seen.groupBy("_seq").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("state").alias("plugged"),
        (F.max_by("soc", at) - F.min_by("soc", at)).alias("charger_soc_change"))
    return gaps.join(activity, "_seq", "left").select(
        *gaps.columns, F.coalesce("intervals", F.lit(0)).alias("charger_intervals"),
        F.coalesce("plugged", F.lit(0)).alias("plugged_intervals"), "charger_soc_change")


def fleet_coverage_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and vehicles per depot, model and day, with every subtotal.

    The daily summaries stay in the shared folder, so that later reports can merge
    them for other periods.
    """
    vehicles = src.read_vehicles(spark, folder).select(
        F.col("vehicle_id").alias("asset_id"), "fleet", "model", "registered_at")
    rows = (_clean(spark, folder).select("asset_id", "timestamp").join(vehicles, "asset_id")
            .where("timestamp >= registered_at").withColumn("day", F.to_date("timestamp")))
    summaries = coverage.daily_summaries(rows)
    path = f"{run_folder(spark, 'fleet_coverage')}/daily"
    summaries.write.partitionBy("day").parquet(path)
    stored = spark.read.schema(summaries.schema).parquet(path)
    return coverage.coverage_cube(stored).withColumnRenamed("assets", "vehicles")


def telemetry_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: messages, redeliveries, rejects, resends, missing and impossible values, late readings.

    Messages are parsed once. They are counted per reading and day before readings are
    compared across days, so that neither rejects nor resends gather in one task.
    """
    ensure_utc(spark)
    raw = src.read_raw_telemetry(spark, folder).select(*src.INGEST_COLUMNS)
    messages = raw.groupBy(*src.INGEST_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    valid, soc = F.col("_reason").isNull(), F.col("soc")

    def readings(condition=None):
        return F.count(F.when(valid if condition is None else valid & condition, 1))

    counts = {
        "messages": F.count(F.lit(1)), "redelivered": F.sum(F.col("_copies") - 1),
        "rejected": F.count("_reason"), "_readings": readings(), "missing_soc": readings(soc.isNull()),
        "impossible_soc": readings(soc.isNotNull() & physical_soc(soc).isNull()),
        "missing_plug": readings(F.col("plugged_in").isNull()),
        "late": readings(F.unix_micros("received_at") - F.unix_micros("_instant") > F.lit(48 * 3_600_000_000)),
    }
    per_reading = (src.classify_messages(messages).withColumn("soc", F.nanvl("soc_percent", F.lit(None)))
                   .groupBy(F.when(valid, F.col("vehicle_id")).alias("_asset"), F.when(valid, F.col("_instant")).alias("_at"),
                            F.to_date("received_at").alias("day"))
                   .agg(F.min("msg_seq").alias("_first"), *[c.alias(k) for k, c in counts.items()]))
    arrival = F.row_number().over(Window.partitionBy("_asset", "_at").orderBy("_first"))
    resent = F.col("_readings") - F.when((arrival == 1) & (F.col("_readings") > 0), 1).otherwise(0)
    columns = ["messages", "redelivered", "rejected", "resent", "missing_soc", "impossible_soc", "missing_plug", "late"]
    return (per_reading.withColumn("resent", resent).groupBy("day")
            .agg(*[F.sum(c).alias(c) for c in columns]))
