"""Landing tables and their canonical forms.

Two vocabularies meet here. Devices land ``vehicle_id / timestamp (text) /
plugged_in / soc_percent`` with a gateway ``msg_seq``; the charge-point feed
already speaks the canonical ``asset_id / is_plugged_in / soc`` but keys
vehicles by registry number. Every reader declares its schema, so nothing is
inferred from the files.

Canonical readings: ``asset_id, timestamp (UTC), is_plugged_in (0/1), soc,
_seq, received_at``. ``_seq`` is the arrival sequence and breaks timestamp ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plugcast.functions.timestamps import parse_iso_timestamp, parse_mixed_timestamp
from plugcast.functions.values import nan_to_null, plug_state

RAW_TELEMETRY_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("plugged_in", T.BooleanType()),
    T.StructField("soc_percent", T.DoubleType()),
    T.StructField("gap_flag", T.BooleanType()),
    T.StructField("soc_delta", T.DoubleType()),
    T.StructField("msg_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

VEHICLES_SCHEMA = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("fleet", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("battery_kwh", T.DoubleType()),
    T.StructField("registered_at", T.TimestampType()),
])

CHARGER_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("charger_id", T.StringType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("interval_start_utc", T.TimestampType()),
    T.StructField("is_plugged_in", T.IntegerType()),
    T.StructField("soc", T.DoubleType()),
])

FORECAST_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("asset_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("plug_probability", T.DoubleType()),
    T.StructField("predicted_energy_to_full", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

READING_COLUMNS = ["asset_id", "timestamp", "is_plugged_in", "soc", "_seq"]

REJECT_NULL_VEHICLE = "null_vehicle_id"
REJECT_BAD_TIMESTAMP = "bad_timestamp"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet table read with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "telemetry_raw"), RAW_TELEMETRY_SCHEMA)


def read_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "vehicles"), VEHICLES_SCHEMA)


def read_charger_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "charger_readings"), CHARGER_SCHEMA)


def read_forecast_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "forecast_log"), FORECAST_LOG_SCHEMA)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "events"), EVENTS_SCHEMA)


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per ``msg_seq``.

    Redelivered copies of a message are identical rows, so removing identical
    rows leaves one per message. ``distinct`` plans as a hash aggregate keyed
    on the row, with a map-side combine: a message delivered many times is
    collapsed before the shuffle, so a hot group of copies costs nothing
    extra (keeping an arbitrary copy per key would need a slower sort-based
    aggregate over the string columns).
    """
    return raw.distinct()


def classify_messages(messages: DataFrame) -> DataFrame:
    """Attach the parsed UTC instant and a reject reason (null when valid)."""
    parsed = messages.withColumn("_instant", parse_iso_timestamp(F.col("timestamp")))
    reason = (F.when(F.col("vehicle_id").isNull(), F.lit(REJECT_NULL_VEHICLE))
              .when(F.col("_instant").isNull(), F.lit(REJECT_BAD_TIMESTAMP)))
    return parsed.withColumn("_reason", reason)


def canonical_readings(classified: DataFrame) -> DataFrame:
    """Valid messages in the canonical vocabulary (``received_at`` if present)."""
    cols = [
        F.col("vehicle_id").alias("asset_id"),
        F.col("_instant").alias("timestamp"),
        plug_state(F.col("plugged_in")).alias("is_plugged_in"),
        nan_to_null(F.col("soc_percent")).alias("soc"),
        F.col("msg_seq").alias("_seq"),
    ]
    if "received_at" in classified.columns:
        cols.append(F.col("received_at"))
    return classified.where(F.col("_reason").isNull()).select(*cols)


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Quarantine rows: raw id and timestamp text unchanged, with the reason."""
    return classified.where(F.col("_reason").isNotNull()).select(
        "msg_seq", "vehicle_id",
        F.col("timestamp").alias("timestamp_text"),
        F.col("_reason").alias("reason"),
    )


# Landing columns the canonical readings are built from. The device's own
# gap_flag and soc_delta are not carried, so they are never read.
INGEST_COLUMNS = ["vehicle_id", "timestamp", "plugged_in", "soc_percent", "msg_seq",
                  "received_at"]


def ingest_telemetry(raw: DataFrame, keep_received: bool = True
                     ) -> tuple[DataFrame, DataFrame]:
    """Split landing telemetry into canonical readings and quarantined rejects.

    Copies of a message are identical in every column, so deduplicating the
    projected columns is the same as deduplicating whole rows, and the scan
    reads only what the readings need.
    """
    cols = INGEST_COLUMNS if keep_received else INGEST_COLUMNS[:-1]
    classified = classify_messages(distinct_messages(raw.select(*cols)))
    return canonical_readings(classified), rejected_messages(classified)


def readings(spark: SparkSession, folder: str, keep_received: bool = True) -> DataFrame:
    """Canonical readings of the landing table in ``folder``."""
    return ingest_telemetry(read_raw_telemetry(spark, folder), keep_received)[0]


def parse_timestamps_mixed(raw: DataFrame) -> DataFrame:
    """Each message's timestamp text with its instant under the mixed grammar."""
    return distinct_messages(raw.select("msg_seq", "timestamp")).select(
        "msg_seq",
        F.col("timestamp").alias("timestamp_text"),
        parse_mixed_timestamp(F.col("timestamp")).alias("timestamp"),
    )


def charger_readings_canonical(charger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Charge-point feed in canonical names; unidentified readings set aside."""
    canon = charger.where(F.col("asset_id").isNotNull()).select(
        "asset_id",
        F.col("interval_start_utc").alias("timestamp"),
        "is_plugged_in", "soc",
        F.col("reading_id").alias("_seq"),
        "charger_id",
    )
    quarantine = charger.where(F.col("asset_id").isNull())
    return canon, quarantine


def combine_telemetry(device: DataFrame, charger: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Device and charger readings in one table keyed by the telemetry id.

    The registry is joined on its unique ``asset_id``; an inner join leaves out
    charger rows with a null or unknown vehicle. The registry has one row per
    vehicle, so the join is a plain shuffle join that Spark may turn into a
    broadcast when the runtime size allows; skewed vehicles are split by AQE.
    """
    device_part = device.select(*READING_COLUMNS).withColumn("source", F.lit("device"))
    registry = vehicles.select(F.col("asset_id").alias("_reg_id"),
                               F.col("vehicle_id").alias("_vehicle_id"))
    charger_part = (
        charger.join(registry, F.col("asset_id") == F.col("_reg_id"), "inner")
        .select(
            F.col("_vehicle_id").alias("asset_id"),
            F.col("interval_start_utc").alias("timestamp"),
            "is_plugged_in", "soc",
            F.col("reading_id").alias("_seq"),
            F.lit("charger").alias("source"),
        )
    )
    return device_part.unionByName(charger_part)


def events_as_telemetry(events: DataFrame) -> DataFrame:
    """The shared ``events`` table read as a keyed irregular series.

    asset_id = user_id, timestamp = ts taken as UTC, soc = value capped at
    100 (null stays null), plug state = click or purchase, _seq = event_id.
    """
    # A zone-less timestamp cast to an instant is read in the session zone,
    # which the jobs pin to UTC (see plugcast.session.ensure_utc).
    ts_utc = F.col("ts").cast("timestamp")
    return events.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("asset_id"),
        ts_utc.alias("timestamp"),
        F.when(F.col("event_type").isin("click", "purchase"), 1).otherwise(0)
        .alias("is_plugged_in"),
        F.when(F.col("value") > 100.0, F.lit(100.0)).otherwise(F.col("value")).alias("soc"),
        F.col("event_id").alias("_seq"),
    )


def landing_key_stats(raw: DataFrame) -> DataFrame:
    """Messages per device id: one narrow column and a combined aggregate.

    For finding hot assets (see :class:`plugcast.operators.sequence.SeriesSpec`)
    without validating the table a second time.
    """
    return (raw.where(F.col("vehicle_id").isNotNull()).groupBy(F.col("vehicle_id").alias("asset_id"))
            .agg(F.count(F.lit(1)).alias("_n")))
