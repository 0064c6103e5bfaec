"""Structured Streaming over landing telemetry.

The landing folder receives Parquet files in arrival order. Every stream reads
it with the declared landing schema and stops and restarts from its
checkpoint. Sinks are ``foreachBatch`` functions that write each micro-batch
under its batch id with overwrite semantics, so a batch replayed after a
failure replaces its own output: nothing is lost or repeated.

Readings that arrive more than ``late_hours`` after their own timestamp are
late. Because the landing is read in arrival order, once arrivals up to time
``R`` have been seen no on-time reading can still come with a timestamp
before ``R - late_hours``. Readings before that *arrival watermark* are final;
the gap alerts and streaming features are computed on final readings only,
with the split-aware batch operators, so they equal the batch results.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.operators import gaps as gap_ops
from plugcast.operators.features import day_of_week, hour_of_day
from plugcast.operators.quality import dedupe_keep_last
from plugcast.operators.sequence import PART, neighbours, split_series
from plugcast.session import exists
from plugcast.sources import telemetry as src

LATE_HOURS = 48
#: Files that a batch stores for one date at most; later batches read them all again.
FILES_PER_DATE = 4


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1
                   ) -> DataFrame:
    """The landing folder as a stream, with the declared landing schema."""
    return (spark.readStream.schema(src.RAW_TELEMETRY_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id:09d}")


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    if not exists(spark, path):  # nothing written yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


SEEN_SCHEMA = "msg_seq bigint, received_at timestamp, batch int, arrived string"


def seen_messages(stored: DataFrame, spans: list[tuple]) -> DataFrame:
    """Numbers of stored messages that arrived within ``spans``: a date, its first and its last arrival in microseconds.

    Messages stored without their arrival time count for the whole date.
    """
    within = F.lit(False)
    for date, first, last in spans:
        inside = F.unix_micros("received_at").between(F.lit(first), F.lit(last))
        within = within | ((F.col("arrived") == F.lit(date)) & F.coalesce(inside, F.lit(True)))
    return stored.where(F.col("arrived").isin([date for date, _, _ in spans]) & within).select("msg_seq")


def ingest_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                  files_per_trigger: int = 1, available_now: bool = True):
    """Validate landing messages continuously into readings and a quarantine.

    Redelivered messages are identical, so they share ``received_at``. Each
    batch is compared with the stored message numbers of its own span of arrivals,
    so a copy is dropped however late it comes, and a late file loses nothing.
    In arrival order that span hardly overlaps with earlier ones, so few are read.
    Outputs: ``out_dir/readings`` and ``out_dir/rejects`` (one folder per batch).
    """
    stream = landing_stream(spark, landing_dir, files_per_trigger)
    messages = f"{out_dir}/messages"

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived, received = F.date_format("received_at", "yyyy-MM-dd"), F.unix_micros("received_at")
        spans = batch.groupBy(arrived).agg(F.min(received), F.max(received)).collect()
        seen = seen_messages(_read_batches(spark, messages, SEEN_SCHEMA).where(F.col("batch") < batch_id), spans)
        columns = src.INGEST_COLUMNS
        new = src.distinct_messages(batch.select(*columns).join(seen, "msg_seq", "left_anti").select(*columns))
        classified = src.classify_messages(new).persist()
        try:
            (classified.select("msg_seq", "received_at", arrived.alias("arrived")).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy("arrived")
             .parquet(f"{messages}/batch={batch_id:09d}"))
            _write_batch(src.canonical_readings(classified), f"{out_dir}/readings", batch_id)
            _write_batch(src.rejected_messages(classified), f"{out_dir}/rejects", batch_id)
        finally:
            classified.unpersist()

    return _run(stream.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", available_now)


READING_SCHEMA = "asset_id string, timestamp timestamp, is_plugged_in int, soc double, " \
                 "_seq bigint, received_at timestamp"


def _on_time(readings: DataFrame, late_hours: int) -> DataFrame:
    lateness = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return readings.where(lateness <= F.lit(late_hours * 3_600_000_000))


class FinalizingSink:
    """A ``foreachBatch`` sink that releases readings once they are final.

    Per batch: on-time readings are stored; the arrival watermark advances to
    the batch's latest arrival minus ``late_hours``; readings stored with a
    timestamp between the previous and the new watermark are final. They are
    deduplicated (latest ``_seq`` per asset and instant), joined with each
    asset's last ``tail`` final readings, and handed to ``emit`` which returns
    the rows to publish. ``flush`` finalises everything still pending, for a
    stream that has ended. Progress (watermark) and tails are stored per batch
    id, so a replayed batch recomputes exactly what it wrote before.
    """

    def __init__(self, spark: SparkSession, out_dir: str, emit, output_schema,
                 tail: int = 1, late_hours: int = LATE_HOURS, dedupe: bool = True):
        self.dedupe = dedupe
        self.spark = spark
        self.out_dir = out_dir
        self.emit = emit
        self.output_schema = output_schema
        self.tail = tail
        self.late_hours = late_hours

    @property
    def pending(self) -> str:
        return f"{self.out_dir}/pending"

    @property
    def progress(self) -> str:
        return f"{self.out_dir}/progress"

    @property
    def tails(self) -> str:
        return f"{self.out_dir}/tails"

    @property
    def output(self) -> str:
        return f"{self.out_dir}/output"

    def _previous(self, batch_id: int) -> tuple[int | None, DataFrame]:
        progress = _read_batches(self.spark, self.progress,
                                 "watermark bigint, batch int")
        last = (progress.where(F.col("batch") < batch_id)
                .orderBy(F.desc("batch")).limit(1).collect())
        tails = _read_batches(self.spark, self.tails, READING_SCHEMA + ", batch int")
        if not last:
            return None, tails.limit(0).drop("batch")
        return last[0]["watermark"], tails.where(F.col("batch") == last[0]["batch"]).drop("batch")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        readings = _on_time(src.ingest_telemetry(batch)[0], self.late_hours)
        # Otherwise every task would write a file of its own for each date.
        (readings.withColumn("date", F.to_date("timestamp")).repartition("date", F.pmod("_seq", F.lit(FILES_PER_DATE)))
         .write.mode("overwrite").partitionBy("date").parquet(f"{self.pending}/batch={batch_id:09d}"))
        # Every arrival, valid or not, shows how far the landing has got.
        arrival = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        previous, tail = self._previous(batch_id)
        if arrival is None:
            watermark = previous
        else:
            candidate = arrival - self.late_hours * 3_600_000_000
            watermark = candidate if previous is None else max(previous, candidate)
        self._finalize(batch_id, previous, watermark, tail)

    def flush(self) -> None:
        """Finalise every pending reading (the stream has ended)."""
        progress = _read_batches(self.spark, self.progress,
                                 "watermark bigint, batch int")
        last = progress.agg(F.max("batch")).first()[0]
        batch_id = (last if last is not None else -1) + 1
        previous, tail = self._previous(batch_id)
        self._finalize(batch_id, previous, (1 << 63) - 1, tail)

    def _finalize(self, batch_id: int, previous, watermark, tail: DataFrame) -> None:
        spark = self.spark
        stored = _read_batches(spark, self.pending, READING_SCHEMA + ", batch int, date date")
        # Watermarks are microseconds since 1970 in UTC, whatever zone the driver is in.
        ts = F.unix_micros("timestamp")
        if watermark is None:
            window = F.lit(False)
        else:
            window = ts < F.lit(watermark)
            if previous is not None:
                # The date partition filter lets the scan skip older days.
                window = window & (ts >= F.lit(previous)) & \
                    (F.col("date") >= F.to_date(F.timestamp_micros(F.lit(previous))))
        final = stored.where(window).drop("batch", "date")
        if self.dedupe:
            final = dedupe_keep_last(final)
        if self.tail > 0:
            # Read for the output and again for the tails.
            final = final.persist()
        try:
            _write_batch(self.emit(final, tail), self.output, batch_id)
            _write_batch(self._last_readings(final, tail).withColumn("batch", F.lit(batch_id)), self.tails, batch_id)
        finally:
            final.unpersist()
        spark.createDataFrame(
            [(watermark, batch_id)],
            "watermark bigint, batch int",
        ).write.mode("overwrite").parquet(f"{self.progress}/batch={batch_id:09d}")

    def _last_readings(self, final: DataFrame, tail: DataFrame) -> DataFrame:
        """Each asset's last ``tail`` readings up to now."""
        both = tail.unionByName(final.select(*tail.columns))
        if self.tail == 1:
            last = F.max_by(F.struct(*tail.columns), F.struct("timestamp", "_seq"))
            return both.groupBy("asset_id").agg(last.alias("_last")).select("_last.*")
        if self.tail > 1:
            # A reading is among its asset's last k when nothing lies k rows
            # after it; the split-aware lookup keeps a hot asset spread out.
            marked = neighbours(split_series(both), {"_after": ("_seq", self.tail)}).df
            return marked.where(F.col("_after").isNull()).select(*tail.columns)
        return tail

    def results(self) -> DataFrame:
        return _read_batches(self.spark, self.output, self.output_schema).drop("batch")


def gap_alert_rows(final: DataFrame, tail: DataFrame) -> DataFrame:
    """Gaps closed by newly final readings, against each asset's last final one.

    That one lies before all the new ones, so it closes no gap itself.
    """
    series = tail.unionByName(final.select(*tail.columns))
    return gap_ops.gap_events(series.select(*src.READING_COLUMNS))


GAP_ALERT_SCHEMA = ("asset_id string, _seq bigint, timestamp_before timestamp, "
                    "timestamp_after timestamp, gap_hours double, soc_before_gap double, "
                    "soc_after_gap double, soc_drop double")


def gap_alert_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                     files_per_trigger: int = 1, available_now: bool = True,
                     late_hours: int = LATE_HOURS) -> FinalizingSink:
    """Alert on each reporting gap over four hours as readings become final."""
    sink = FinalizingSink(spark, out_dir, gap_alert_rows, GAP_ALERT_SCHEMA, tail=1,
                          late_hours=late_hours)
    stream = landing_stream(spark, landing_dir, files_per_trigger)
    _run(stream.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", available_now)
    return sink


def hourly_partials(final: DataFrame, tail: DataFrame) -> DataFrame:
    """Partial hourly aggregates of newly final readings (one per message)."""
    rows = src.distinct_messages(final)
    return (rows.groupBy("asset_id", F.date_trunc("hour", "timestamp").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("is_plugged_in").alias("plug_known"),
                 F.sum("is_plugged_in").cast("long").alias("plugged"),
                 F.min("soc").alias("soc_min"), F.max("soc").alias("soc_max")))


HOURLY_PARTIAL_SCHEMA = ("asset_id string, window_start timestamp, readings bigint, "
                         "plug_known bigint, plugged bigint, soc_min double, soc_max double")


def hourly_stats_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                        files_per_trigger: int = 1, available_now: bool = True,
                        late_hours: int = LATE_HOURS) -> FinalizingSink:
    """Hourly per-asset counts, plug share and SOC range, updated incrementally.

    Readings are released by the arrival watermark (device clocks can run
    ahead of arrival, so an event-time watermark on their timestamps would
    drop on-time readings). Each batch publishes partial aggregates of the
    readings it released; the table merges the partials of each window.
    """
    sink = FinalizingSink(spark, out_dir, hourly_partials, HOURLY_PARTIAL_SCHEMA, tail=0,
                          late_hours=late_hours, dedupe=False)
    stream = landing_stream(spark, landing_dir, files_per_trigger)
    _run(stream.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", available_now)
    return sink


def hourly_stats_table(partials: DataFrame) -> DataFrame:
    """Merge published partial aggregates into one row per (asset, hour)."""
    return (partials.groupBy("asset_id", "window_start")
            .agg(F.sum("readings").alias("readings"),
                 (F.sum("plugged") / F.sum("plug_known")).alias("plug_share"),
                 F.min("soc_min").alias("soc_min"), F.max("soc_max").alias("soc_max")))


def feature_rows(plug_model, energy_model):
    """An ``emit`` function: features of newly final readings and their forecasts."""
    from plugcast.plans.forecast import score

    def emit(final: DataFrame, tail: DataFrame) -> DataFrame:
        columns = src.READING_COLUMNS
        series = (tail.select(*columns, F.lit(False).alias("_new"))
                  .unionByName(final.select(*columns, F.lit(True).alias("_new"))))
        ss = neighbours(split_series(series), {
            "_prev_time": ("timestamp", -1), "soc_lag_1": ("soc", -1),
            "soc_lag_2": ("soc", -2), "soc_lag_3": ("soc", -3)})
        minutes = (F.unix_micros("timestamp") - F.unix_micros("_prev_time")) / 6e7
        gap = gap_ops.gap_flag(minutes)
        feats = ss.df.withColumns({
            "time_diff_minutes": minutes,
            "gap_flag": gap,
            "soc_delta": F.when(~gap, F.col("soc") - F.col("soc_lag_1")),
            "hour": hour_of_day(F.col("timestamp")),
            "day_of_week": day_of_week(F.col("timestamp")),
        }).drop("_prev_time", PART)
        complete = feats.where("_new").na.drop("any", subset=["soc", "soc_delta", "soc_lag_1", "soc_lag_2",
                                                              "soc_lag_3"])
        return score(plug_model, energy_model, complete).select(
            "asset_id", "timestamp", "_seq", "soc", "soc_delta", "hour", "day_of_week",
            "soc_lag_1", "soc_lag_2", "soc_lag_3", "plug_probability",
            "predicted_energy_to_full")
    return emit


FEATURE_SCORE_SCHEMA = ("asset_id string, timestamp timestamp, _seq bigint, soc double, "
                        "soc_delta double, hour int, day_of_week int, soc_lag_1 double, "
                        "soc_lag_2 double, soc_lag_3 double, plug_probability double, "
                        "predicted_energy_to_full double")


def feature_scoring_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                           model_dir: str, files_per_trigger: int = 1,
                           available_now: bool = True,
                           late_hours: int = LATE_HOURS) -> FinalizingSink:
    """Features from each asset's last readings and forecasts, as readings become final."""
    from plugcast.plans.forecast import load_models

    plug, energy = load_models(model_dir)
    sink = FinalizingSink(spark, out_dir, feature_rows(plug, energy), FEATURE_SCORE_SCHEMA,
                          tail=3, late_hours=late_hours)
    stream = landing_stream(spark, landing_dir, files_per_trigger)
    _run(stream.writeStream.foreachBatch(sink), f"{out_dir}/_checkpoint", available_now)
    return sink


def ingested_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_batches(spark, f"{out_dir}/readings", READING_SCHEMA + ", batch int") \
        .drop("batch")


def ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_batches(spark, f"{out_dir}/rejects",
                         "msg_seq bigint, vehicle_id string, timestamp_text string, "
                         "reason string, batch int").drop("batch")
