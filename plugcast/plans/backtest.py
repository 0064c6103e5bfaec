"""Forecasts of the next 48 hours, tested on past data."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.functions.values import physical_soc
from plugcast.operators.features import prepare_dataset
from plugcast.operators.grid import state_at
from plugcast.plans import forecast
from plugcast.plans.dataset import prepared
from plugcast.plans.retraining import fit_if_possible
from plugcast.plans.series import _clean, _readings, _spec
from plugcast.session import run_folder

STEPS = 192


def errors_by_step(outcomes: DataFrame, steps: int = STEPS) -> DataFrame:
    """Brier score and mean absolute error at each lead time, beside those of assuming no change.

    ``outcomes``: step, both forecasts, ``plug_before`` and ``missing_before`` (the state that
    no change would keep), and the actual ``is_plugged_in`` and ``soc``. Forecasts without both
    actual values are only counted. Every step has a row.
    """
    known = F.col("is_plugged_in").isNotNull() & F.col("soc").isNotNull()
    plug, missing = F.col("is_plugged_in"), 100 - F.col("soc")

    def squared(guess: str):
        return F.avg(F.when(known, (F.col(guess) - plug) * (F.col(guess) - plug)))

    def absolute(guess: str):
        return F.avg(F.when(known, F.abs(F.col(guess) - missing)))

    found = outcomes.groupBy("step").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count(F.when(known, 1)).alias("outcomes"),
        squared("plug_probability").alias("brier"), absolute("predicted_energy_to_full").alias("mae"),
        squared("plug_before").alias("no_change_brier"), absolute("missing_before").alias("no_change_mae"))
    every = outcomes.sparkSession.range(1, steps + 1).select(F.col("id").cast("int").alias("step"))
    return every.join(found, "step", "left").na.fill(0, ["forecasts", "outcomes"])


def horizon_backtest(spark: SparkSession, folder: str, cutoff: str = "2025-09-22",
                     rounds: int = forecast.DEFAULT_ROUNDS) -> DataFrame:
    """How good the 48-hour forecasts are at each lead time, by models that know nothing since ``cutoff``.

    They start from each vehicle's latest scorable reading of every UTC day since 00:00 of
    ``cutoff``. What really happened is read off the vehicle's readings at each target time.
    """
    since = F.lit(cutoff).cast("timestamp")
    spec = _spec(spark, folder)
    train = prepare_dataset(_readings(spark, folder).where(F.col("timestamp") < since), spec=spec)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = fit_if_possible(train, rounds)
    finally:
        train.unpersist()
    kept = ["asset_id", "plug_before", "missing_before"]
    origins = forecast.latest_readings(
        prepared(spark, folder, require_targets=False).where(F.col("timestamp") >= since)
        .withColumn("day", F.to_date("timestamp")), "day").withColumns(
        {"plug_before": F.col("is_plugged_in"), "missing_before": 100 - F.col("soc")})
    if models is None:
        none = "asset_id string, plug_before int, missing_before double, " + forecast.STEPS.split(", ", 1)[1]
        forecasts = spark.createDataFrame([], none)
    else:
        # Written once, as the models would otherwise run again for every use.
        path = f"{run_folder(spark, 'horizon_backtest')}/forecasts"
        rolled = forecast.roll_models_forward(*models, origins, STEPS, key=kept)
        rolled.write.parquet(path)
        forecasts = spark.read.schema(rolled.schema).parquet(path)
    actual = _clean(spark, folder).withColumn("soc", physical_soc(F.col("soc")))
    return errors_by_step(state_at(actual, forecasts.withColumnRenamed("target_time", "instant"), spec=spec))
