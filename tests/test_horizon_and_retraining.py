"""Forecasts that roll forward, stored features, and models that have to earn their service."""

from __future__ import annotations

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from plugcast.operators.features import FEATURE_COLUMNS, prepare_dataset
from plugcast.operators.holdout import latest_flags
from plugcast.operators.horizon import Trees
from plugcast.plans import backtest, dataset, forecast, retraining
from test_models import CountingModel, learnable_readings

ROUNDS = 4


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """A tables folder whose landing telemetry is a made-up, learnable trace."""
    folder = tmp_path_factory.mktemp("tables")
    write(learnable_readings(spark), folder)
    return folder


def write(readings, folder):
    readings.select(
        F.col("asset_id").alias("vehicle_id"), F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        (F.col("is_plugged_in") == 1).alias("plugged_in"), F.col("soc").alias("soc_percent"),
        F.lit(False).alias("gap_flag"), F.lit(None).cast("double").alias("soc_delta"),
        F.col("_seq").alias("msg_seq"), F.col("timestamp").alias("received_at"),
    ).write.mode("overwrite").parquet(f"{folder}/telemetry_raw.parquet")


def test_trees_as_arrays_score_like_the_models(spark):
    rows = prepare_dataset(learnable_readings(spark, assets=3, days=2))
    plug, energy = forecast.fit_models(rows, ROUNDS, 0.3)
    scored = forecast.score(plug, energy, rows).toPandas()
    features = scored[FEATURE_COLUMNS].to_numpy(dtype=float)
    chance = 1 - 1 / (1 + np.exp(2 * Trees.of(plug.stages[-1]).sum(features)))
    np.testing.assert_allclose(chance, scored.plug_probability, rtol=1e-12)
    np.testing.assert_allclose(Trees.of(energy.stages[-1]).sum(features), scored.predicted_energy_to_full, rtol=1e-12)


def test_horizon_starts_with_the_models_own_forecast(spark, landing):
    """Step 1 is the batch forecast; step 2 equals scoring the rolled row by the models."""
    found = forecast.horizon_forecast_48h(spark, str(landing), ROUNDS)
    per_asset = found.groupBy("asset_id").agg(F.count("*").alias("n"), F.min("step"), F.max("step"),
                                              F.min("plug_probability"), F.max("plug_probability")).collect()
    assert len(per_asset) == 6
    assert all(r[1:4] == (192, 1, 192) and 0 <= r[4] <= r[5] <= 1 for r in per_asset)

    latest = forecast.latest_readings(dataset.prepared(spark, str(landing), require_targets=False))
    batch = forecast.batch_predict_all_readings(spark, str(landing), ROUNDS)
    first = found.where("step = 1").join(latest.select("asset_id", "timestamp"), "asset_id")
    assert first.where("unix_micros(target_time) != unix_micros(timestamp) + 900000000").isEmpty()
    assert first.select(*batch.columns).exceptAll(batch).isEmpty()

    rolled = first.drop("timestamp").join(latest.drop("hour", "day_of_week", "soc_delta"), "asset_id").select(
        "asset_id", (100 - F.col("predicted_energy_to_full")).alias("soc"), F.hour("target_time").alias("hour"),
        F.weekday("target_time").alias("day_of_week"), F.col("soc").alias("soc_lag_1"),
        F.col("soc_lag_1").alias("soc_lag_2"), F.col("soc_lag_2").alias("soc_lag_3"))
    models = forecast.load_models(forecast.ensure_models(spark, str(landing), rounds=ROUNDS))
    second = forecast.score(*models, rolled.withColumn("soc_delta", F.col("soc") - F.col("soc_lag_1")))
    both = second.alias("a").join(found.where("step = 2").alias("b"), "asset_id").select(
        "a.plug_probability", "b.plug_probability", "a.predicted_energy_to_full", "b.predicted_energy_to_full").collect()
    np.testing.assert_allclose([r[0] for r in both], [r[1] for r in both], rtol=1e-9)
    np.testing.assert_allclose([r[2] for r in both], [r[3] for r in both], rtol=1e-9)


def test_batch_forecasts_are_those_of_all_readings(spark, landing):
    some = forecast.batch_predict(spark, str(landing), ROUNDS)
    assert some.count() == dataset.prepare_dataset(spark, str(landing)).count()
    assert some.exceptAll(forecast.batch_predict_all_readings(spark, str(landing), ROUNDS)).isEmpty()


def test_batch_forecasts_look_for_new_landing_rows_once(spark, landing, monkeypatch):
    found, tag = [], dataset.landing_tag
    for module in (dataset, forecast):
        monkeypatch.setattr(module, "landing_tag", lambda *table: found.append(tag(*table)) or found[-1])
    forecast.batch_predict(spark, str(landing), ROUNDS)
    assert len(found) == 1


def test_new_rows_lead_to_new_features_and_a_new_fit(spark, tmp_path):
    write(learnable_readings(spark, assets=2, days=2), tmp_path)
    store = forecast.ensure_models(spark, str(tmp_path), rounds=1)
    assert forecast.train_models(spark, str(tmp_path), 1).first().plug_model_auc > 0.5
    assert forecast.ensure_models(spark, str(tmp_path), rounds=1) == store

    # A run that stopped before its metrics were complete is repeated.
    shutil.rmtree(f"{store.removeprefix('file:')}/metrics")
    assert forecast.train_models(spark, str(tmp_path), 1).count() == 1

    before = dataset.stored_features(spark, str(tmp_path)).count()
    write(learnable_readings(spark, assets=2, days=3), tmp_path)
    spark.catalog.clearCache()
    assert forecast.ensure_models(spark, str(tmp_path), rounds=1) != store
    assert dataset.stored_features(spark, str(tmp_path)).count() > before


def test_second_write_replaces_only_its_dates(spark, tmp_path):
    rows = prepare_dataset(learnable_readings(spark, assets=2, days=3))
    days = [r[0] for r in rows.select(F.to_date("timestamp")).distinct().orderBy(F.to_date("timestamp")).collect()]
    dataset.write_feature_table(rows, str(tmp_path / "table"))
    later = rows.where(F.to_date("timestamp") == days[1]).withColumn("soc", F.lit(7.0))
    table = dataset.write_feature_table(later, str(tmp_path / "table"))
    assert table.where("soc = 7.0").select("date").distinct().collect() == [(days[1],)]
    assert table.count() == rows.count()


def test_only_a_candidate_that_is_no_worse_scores(spark, tmp_path):
    rows = prepare_dataset(learnable_readings(spark)).persist()
    test = rows.where("_seq % 3 = 0")
    good = forecast.fit_models(rows, 8, 0.3)
    shuffled = rows.withColumn("plug_future", 1 - F.col("plug_future")).withColumn("energy_to_full_future", F.lit(0.0))
    bad = forecast.fit_models(shuffled, 1)
    registry = retraining.ModelRegistry(spark, str(tmp_path / "registry"))
    with pytest.raises(LookupError):
        registry.load()
    # Nothing is in service yet, so there is nothing that a candidate could be compared with.
    assert retraining.decide(registry, bad, test).first().promoted is False
    registry.put_into_service(1)
    assert retraining.decide(registry, good, test).first().promoted is True
    assert registry.in_service() == 2
    again = retraining.decide(registry, bad, test).first()
    assert again.promoted is False and again.candidate_mae > again.current_mae
    assert retraining.decide(registry, None, test).first().candidate_auc is None
    assert registry.in_service() == 2 and registry.decisions().count() == 4
    scored = [forecast.score(*m, test).agg(F.sum("plug_probability")).first()[0] for m in (registry.load(), good, bad)]
    assert scored[0] == pytest.approx(scored[1]) != pytest.approx(scored[2])
    rows.unpersist()


def test_no_change_baseline_by_hand(spark):
    rows = [(1.0, 20.0, 1, 30.0), (0.0, 50.0, 1, 50.0), (0.0, 10.0, 0, 6.0), (1.0, 0.0, 0, 0.0)]
    scored = spark.createDataFrame([("no_change", *r) for r in rows], "model string, plug_probability double, "
                                   "predicted_energy_to_full double, plug_future int, energy_to_full_future double")
    found = retraining.compare_forecasts(scored).first()
    assert found.auc == 0.5 and found.brier == 0.5 and found.mae == 3.5
    assert found.rmse == pytest.approx((116 / 4) ** 0.5)


def test_comparison_and_retraining_run_on_a_tables_folder(spark, landing):
    found = {r.model: r for r in retraining.baseline_comparison(spark, str(landing), ROUNDS).collect()}
    assert set(found) == {"trees", "linear", "no_change"}
    assert all(0 <= r.auc <= 1 and 0 <= r.brier <= 1 and r.rmse >= r.mae >= 0 for r in found.values())
    days = [str(r[0]) for r in learnable_readings(spark).select(F.to_date("timestamp")).distinct().sort(F.to_date("timestamp")).collect()]
    row = retraining.retrain_and_promote(spark, str(landing), days[1], days[2], ROUNDS).first()
    assert row.validation_rows > 0
    assert row.promoted == (row.candidate_auc >= row.current_auc and row.candidate_mae <= row.current_mae)
    early = retraining.retrain_and_promote(spark, str(landing), "2020-01-01", days[2], ROUNDS).first()
    assert early.current_auc is None and early.current_mae is None and early.promoted is False


def test_compared_forecasts_are_made_once(spark, landing, monkeypatch):
    pairs = [(CountingModel(spark, "plug_probability"), CountingModel(spark, "predicted_energy_to_full")) for _ in range(2)]
    monkeypatch.setattr(forecast, "fit_models", lambda *_: pairs[0])
    monkeypatch.setattr(retraining, "_linear_models", lambda *_: pairs[1])
    assert retraining.baseline_comparison(spark, str(landing), ROUNDS).count() == 3
    held_out = latest_flags(dataset.stored_features(spark, str(landing))).where("is_test").count()
    assert held_out and {model.asked.value for pair in pairs for model in pair} == {held_out}


def test_errors_by_lead_time_by_hand(spark):
    rows = [(1, 0.5, 30.0, 1, 40.0, 1, 80.0), (1, 1.0, 10.0, 0, 0.0, 0, 90.0), (1, 0.3, 1.0, 1, 1.0, None, 50.0),
            (3, 0.2, 5.0, 0, 5.0, 0, None)]
    found = backtest.errors_by_step(spark.createDataFrame(
        rows, "step int, plug_probability double, predicted_energy_to_full double, plug_before int, "
              "missing_before double, is_plugged_in int, soc double"), steps=3).sort("step").collect()
    assert tuple(found[0]) == (1, 3, 2, 0.625, 5.0, 0.0, 15.0)
    assert tuple(found[1]) == (2, 0, 0, None, None, None, None)
    assert tuple(found[2]) == (3, 1, 0, None, None, None, None)


def test_backtest_starts_from_each_day_since_the_cutoff(spark, landing):
    days = [str(r[0]) for r in learnable_readings(spark).select(F.to_date("timestamp").alias("d")).distinct().sort("d").collect()]
    found = backtest.horizon_backtest(spark, str(landing), days[-2], ROUNDS).sort("step").collect()
    assert [r.step for r in found] == list(range(1, 193))
    assert all(r.forecasts == 12 for r in found)
    assert 0 < found[0].outcomes <= 12 and found[-1].outcomes == 0 and found[-1].brier is None
    assert 0 <= found[0].brier <= 1 and found[0].mae >= 0 and 0 <= found[0].no_change_brier <= 1
    nothing = backtest.horizon_backtest(spark, str(landing), "2001-01-01", ROUNDS).agg(F.sum("forecasts")).first()
    assert nothing[0] == 0
