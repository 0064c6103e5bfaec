"""Forecast models on a learnable trace: quality, ranges and save/load round trip."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from plugcast.plans import forecast
from plugcast.operators.features import prepare_dataset
from plugcast.operators.holdout import holdout_flags


def learnable_readings(spark, assets=6, days=4):
    """Five-minute readings: plugged in from 18:00 to 22:00, SOC a daily rise and fall."""
    steps = days * 24 * 12
    df = spark.range(assets * steps).select(
        (F.col("id") % assets).cast("string").alias("asset_id"),
        (F.col("id") / assets).cast("long").alias("_i"),
        F.col("id").alias("_seq"))
    minute_of_day = (F.col("_i") * 5) % 1440
    plugged = ((minute_of_day >= 18 * 60) & (minute_of_day < 22 * 60)).cast("int")
    soc = 55.0 + 35.0 * F.sin(F.lit(2 * math.pi) * minute_of_day / F.lit(1440.0))
    return df.select(
        "asset_id",
        F.timestamp_micros(F.lit(1_748_736_000_000_000) + F.col("_i") * 300_000_000)
        .alias("timestamp"),
        plugged.alias("is_plugged_in"), F.round(soc, 2).alias("soc"), "_seq")


def test_models_beat_constant_predictors(spark, tmp_path):
    data = prepare_dataset(learnable_readings(spark))
    split = holdout_flags(data, [F.col("_seq")]).cache()
    plug, energy = forecast.fit_models(split.where(~F.col("is_test")), rounds=15, step=0.3)
    test = split.where(F.col("is_test"))
    m = forecast.holdout_metrics(plug, energy, test).collect()[0]
    train_mean = split.where(~F.col("is_test")).agg(F.avg("energy_to_full_future")).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("energy_to_full_future") - train_mean))).first()[0]
    assert m.auc > 0.9
    assert m.mae < 0.5 * baseline
    assert m.tn + m.fp + m.fn + m.tp == test.count()
    assert m.rmse >= m.mae >= 0

    plug.write().overwrite().save(str(tmp_path / "plug"))
    energy.write().overwrite().save(str(tmp_path / "energy"))
    from pyspark.ml import PipelineModel
    again = forecast.score(PipelineModel.load(str(tmp_path / "plug")),
                           PipelineModel.load(str(tmp_path / "energy")), test)
    first = forecast.score(plug, energy, test)
    cols = ["_seq", "plug_probability", "predicted_energy_to_full"]
    assert first.select(*cols).exceptAll(again.select(*cols)).count() == 0
    probs = first.agg(F.min("plug_probability"), F.max("plug_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    split.unpersist(blocking=True)


class CountingModel:
    """Forecasts 0.25 for each row and counts the rows it was asked for."""

    def __init__(self, spark, output):
        self.asked, self.output = spark.sparkContext.accumulator(0), output

    def transform(self, df):
        asked = self.asked

        @F.udf("double")
        def forecast_of(soc):
            asked.add(1)
            return 0.25

        return df.withColumn(self.output, forecast_of("soc"))


def test_holdout_metrics_make_each_forecast_once(spark):
    rows = spark.createDataFrame([(float(i), i % 2, 10.0) for i in range(40)],
                                 "soc double, plug_future int, energy_to_full_future double")
    plug, energy = CountingModel(spark, "plug_probability"), CountingModel(spark, "predicted_energy_to_full")
    found = forecast.holdout_metrics(plug, energy, rows).first()
    assert (found.auc, found.tn, found.fp, found.fn, found.tp, found.mae, found.rmse) == (0.5, 20, 0, 20, 0, 9.75, 9.75)
    assert (plug.asked.value, energy.asked.value) == (40, 40)


def test_training_holds_only_what_it_reads(spark):
    split = forecast._learning_rows(prepare_dataset(learnable_readings(spark)))
    assert split.columns == [*forecast.FEATURE_COLUMNS, "plug_future", "energy_to_full_future", "is_test"]
