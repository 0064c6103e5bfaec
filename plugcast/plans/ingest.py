"""Ingest jobs: landing telemetry and the charger feed into canonical tables.

Each job takes the folder holding the landing tables and returns the table it
produced. Jobs that store results write under the shared folder named by
``spark.checkpoint.dir`` (see :mod:`plugcast.session`), with overwrite
semantics, so a rerun after a failure leaves every message exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.operators.quality import dedupe_keep_last
from plugcast.session import ensure_utc, exists, run_folder
from plugcast.sources import telemetry as src
from plugcast.sources.files import read_exchange_csv, write_exchange_csv


def ingest_to(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Validate landing rows; write canonical readings and the quarantine.

    Readings are partitioned by UTC date so later jobs prune by date. Both
    outputs are derived from one classification of the distinct messages,
    persisted to disk once so the landing data is parsed a single time.
    """
    classified = src.classify_messages(
        src.distinct_messages(raw.select(*src.INGEST_COLUMNS))).persist()
    try:
        readings_path = f"{out_dir}/readings"
        rejects_path = f"{out_dir}/rejects"
        (src.canonical_readings(classified)
         .withColumn("date", F.to_date("timestamp"))
         .repartition("date", F.pmod("_seq", F.lit(8)))
         .write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("date").parquet(readings_path))
        src.rejected_messages(classified).write.mode("overwrite").parquet(rejects_path)
    finally:
        classified.unpersist()
    return readings_path, rejects_path


def telemetry_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical readings written by the ingest job, read back from storage."""
    ensure_utc(spark)
    readings_path, _ = ingest_to(spark, src.read_raw_telemetry(spark, folder),
                                 run_folder(spark, "telemetry_ingest"))
    return spark.read.schema(f"{READINGS}, date date").parquet(readings_path).drop("date")


def csv_telemetry_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landing telemetry exchanged as CSV files, then ingested from those files alone."""
    ensure_utc(spark)
    out = run_folder(spark, "csv_telemetry_ingest")
    write_exchange_csv(src.read_raw_telemetry(spark, folder), f"{out}/csv")
    raw = read_exchange_csv(spark, f"{out}/csv", src.RAW_TELEMETRY_SCHEMA)
    readings_path, _ = ingest_to(spark, raw, out)
    return spark.read.schema(f"{READINGS}, date date").parquet(readings_path).drop("date")


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined landing messages with the reason each was rejected."""
    ensure_utc(spark)
    return src.ingest_telemetry(src.read_raw_telemetry(spark, folder))[1]


def parse_timestamp_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's timestamp text parsed under the mixed grammar."""
    ensure_utc(spark)
    return src.parse_timestamps_mixed(src.read_raw_telemetry(spark, folder))


READINGS = "asset_id string, timestamp timestamp, is_plugged_in int, soc double, " \
           "_seq bigint, received_at timestamp"
REJECTS = "msg_seq bigint, vehicle_id string, timestamp_text string, reason string"


def _current_version(spark: SparkSession, table: str) -> int:
    """The number of committed versions of a readings table."""
    version = 0
    while exists(spark, f"{table}/versions/{version + 1:09d}/_SUCCESS"):
        version += 1
    return version


def _version_files(spark: SparkSession, table: str) -> list:
    """Which run wrote each reading date of the current version: rows (kind, date, run)."""
    version = _current_version(spark, table)
    return spark.read.schema("kind string, date string, run string").parquet(
        f"{table}/versions/{version:09d}").collect() if version else []


def _load(spark: SparkSession, table: str, files: list, kind: str, schema: str) -> DataFrame:
    paths = [f"{table}/runs/{f.run}/{kind}" + (f"/date={f.date}" if f.date else "")
             for f in files if f.kind == kind]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(spark: SparkSession, arrivals: DataFrame, table: str) -> None:
    """Merge landing messages that the table has not seen yet; the greater ``_seq`` wins.

    Each run writes the dates it touches, its rejects and the numbers of its
    messages to a folder of its own, then commits a new version: a list of the
    folder that holds each date. Readers see the old version until that list is
    complete, so a stop at any point loses nothing, and the next call takes the
    same messages again. Messages may come in any order and more than once.
    """
    ensure_utc(spark)
    files = _version_files(spark, table)
    # Copies of a message agree in their arrival, so only those days can hold one that was merged before.
    arrived = F.to_date("received_at")
    days = {str(r[0]) for r in arrivals.select(arrived).distinct().collect()}
    applied = _load(spark, table, [f for f in files if f.date in days], "applied", "msg_seq bigint")
    new = arrivals.select(*src.INGEST_COLUMNS).join(applied, "msg_seq", "left_anti")
    run = uuid.uuid4().hex
    out = f"{table}/runs/{run}"
    classified = src.classify_messages(src.distinct_messages(new.select(*src.INGEST_COLUMNS))).persist()
    try:
        if classified.isEmpty():
            return
        batch = src.canonical_readings(classified).withColumn("date", F.to_date("timestamp"))
        # One entry for each day of readings, which a driver holds easily.
        touched = {str(r.date) for r in batch.select("date").distinct().collect()}
        old = _load(spark, table, [f for f in files if f.date in touched], "readings", READINGS)
        merged = dedupe_keep_last(old.unionByName(batch.drop("date")))
        (merged.withColumn("date", F.to_date("timestamp")).repartition("date", F.pmod("_seq", F.lit(8)))
         .write.partitionBy("date").parquet(f"{out}/readings"))
        src.rejected_messages(classified).write.parquet(f"{out}/rejects")
        numbers = classified.select("msg_seq", arrived.alias("date"))
        new_days = {str(r.date) for r in numbers.select("date").distinct().collect()}
        numbers.repartition("date", F.pmod("msg_seq", F.lit(8))).write.partitionBy("date").parquet(f"{out}/applied")
    finally:
        classified.unpersist()
    listed = [tuple(f) for f in files if f.kind != "readings" or f.date not in touched]
    listed += [("readings", day, run) for day in sorted(touched)]
    listed += [("applied", day, run) for day in sorted(new_days)] + [("rejects", None, run)]
    version = _current_version(spark, table) + 1
    # A stopped commit leaves an incomplete list, which this one replaces.
    spark.createDataFrame(listed, "kind string, date string, run string").coalesce(1).write.mode(
        "overwrite").parquet(f"{table}/versions/{version:09d}")


def upserted_readings(spark: SparkSession, table: str) -> DataFrame:
    """The readings of the table's current version."""
    return _load(spark, table, _version_files(spark, table), "readings", READINGS)


def upserted_rejects(spark: SparkSession, table: str) -> DataFrame:
    """All messages that the table's runs rejected, with the reason."""
    return _load(spark, table, _version_files(spark, table), "rejects", REJECTS)


def telemetry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical readings kept current by merging the landing in two arrival batches."""
    raw = src.read_raw_telemetry(spark, folder)
    table = run_folder(spark, "telemetry_upsert")
    middle = raw.agg(F.timestamp_micros(F.avg(F.unix_micros("received_at")).cast("long")).alias("m"))
    upsert(spark, raw.where(F.col("received_at") < middle.select("m").scalar()), table)
    upsert(spark, raw, table)
    return upserted_readings(spark, table)


def charger_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Charge-point readings in canonical names; unidentified ones quarantined."""
    ensure_utc(spark)
    out = run_folder(spark, "charger_feed_ingest")
    canon, quarantine = src.charger_readings_canonical(src.read_charger_readings(spark, folder))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    canon.write.mode("overwrite").parquet(f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


def combined_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Device and charger readings in one table, keyed by telemetry id."""
    ensure_utc(spark)
    return src.combine_telemetry(src.readings(spark, folder, keep_received=False),
                                 src.read_charger_readings(spark, folder),
                                 src.read_vehicles(spark, folder))
