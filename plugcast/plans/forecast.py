"""Fleet-wide forecasting with boosted trees: train, persist, batch-score, evaluate.

Two global models, not one per vehicle:

* a gradient-boosted tree classifier for ``plug_future`` (plugged in
  ``horizon`` readings later), reporting the probability of class 1;
* a gradient-boosted tree regressor for ``energy_to_full_future``
  (100 - SOC ``horizon`` readings later), squared error, not clamped.

Both use the seven features ``soc, soc_delta, hour, day_of_week, soc_lag_1..3``
(the current plug state is deliberately not one), 200 boosting rounds at
learning rate 0.05, trees of depth 5 with at least 20 rows per leaf and 255
bins. The holdout is exactly ``ceil(0.2 n)`` rows chosen by a seeded hash, the
same rows for both models; there is no refit on all rows.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.operators import metrics
from plugcast.operators.boosting import LOG, SQUARED, BoostedTreesModel, Trees, boost
from plugcast.operators.features import FEATURE_COLUMNS
from plugcast.operators.horizon import STEPS, roll_forward
from plugcast.plans.dataset import landing_tag, prepared, stored_features, with_holdout
from plugcast.session import checkpoint_root, exists, run_folder
from plugcast.sources.files import read_csv, write_csv, write_json_record

LABELS = ["plug_future", "energy_to_full_future"]
PLUG_MODEL = "plug_model"
ENERGY_MODEL = "energy_model"
DEFAULT_ROUNDS = 200
DEFAULT_STEP = 0.05


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")


def score(plug: PipelineModel, energy: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``plug_probability``, ``plug_class`` and ``predicted_energy_to_full``.

    Both models are narrow transforms on the same rows; nothing leaves the executors.
    """
    scored = plug.transform(df)
    if "plug_prob_vec" in scored.columns:
        # MLlib's classifiers give the probabilities of all classes.
        scored = scored.withColumn("plug_probability", vector_to_array(F.col("plug_prob_vec"))[1]).drop(
            "features", "plug_prob_vec", "plug_raw", "plug_prediction")
    scored = scored.withColumn("plug_class", (F.col("plug_probability") > 0.5).cast("int"))
    return energy.transform(scored).drop("features")


def fit_models(train: DataFrame, rounds: int = DEFAULT_ROUNDS, step: float = DEFAULT_STEP
               ) -> tuple[PipelineModel, PipelineModel]:
    """Fit both boosted-tree models on the same training rows, in the same passes over them."""
    losses = dict(zip(LABELS, (LOG, SQUARED)))
    outputs = ("plug_probability", "predicted_energy_to_full")
    return tuple(
        PipelineModel([BoostedTreesModel(inputCols=FEATURE_COLUMNS, outputCol=output, trees=trees.to_json(), loss=loss)])
        for trees, loss, output in zip(boost(train, FEATURE_COLUMNS, losses, rounds, step), losses.values(), outputs))


def holdout_metrics(plug: PipelineModel, energy: PipelineModel, test: DataFrame) -> DataFrame:
    """AUC, confusion counts, MAE and RMSE of both models on the holdout (one row).

    The metrics read the forecasts several times, so these are made once and held until all are known.
    """
    scored = score(plug, energy, test).select(
        *LABELS, "plug_probability", "plug_class", "predicted_energy_to_full").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = _metrics(scored)
        return test.sparkSession.createDataFrame(found.collect(), found.schema)
    finally:
        scored.unpersist()


def _metrics(scored: DataFrame) -> DataFrame:
    auc = metrics.roc_auc(scored, "plug_future", "plug_probability").select("auc").scalar()
    residual = F.col("energy_to_full_future") - F.col("predicted_energy_to_full")
    a, p = F.col("plug_future"), F.col("plug_class")
    return scored.agg(
        F.count(F.when((a == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((a == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((a == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((a == 1) & (p == 1), 1)).alias("tp"),
        F.avg(F.abs(residual)).alias("mae"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    ).select(auc.alias("auc"), "tn", "fp", "fn", "tp", "mae", "rmse")


def _learning_rows(dataset: DataFrame) -> DataFrame:
    """What fitting and the holdout metrics read of the split dataset."""
    return with_holdout(dataset).select(*FEATURE_COLUMNS, *LABELS, "is_test")


def train_and_save(dataset: DataFrame, out_dir: str, rounds: int = DEFAULT_ROUNDS,
                   step: float = DEFAULT_STEP) -> DataFrame:
    """Fit on the non-holdout rows, save both models and the metrics JSON.

    The split dataset is persisted once; boosting iterates over it many times.
    Returns the metrics as written: ``plug_model_auc``, ``energy_model_mae``.
    """
    split = _learning_rows(dataset).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plug, energy = fit_models(split.where(~F.col("is_test")), rounds, step)
        plug.write().overwrite().save(f"{out_dir}/{PLUG_MODEL}")
        energy.write().overwrite().save(f"{out_dir}/{ENERGY_MODEL}")
        summary = holdout_metrics(plug, energy, split.where(F.col("is_test"))).select(
            F.col("auc").alias("plug_model_auc"), F.col("mae").alias("energy_model_mae"))
        write_json_record(summary, f"{out_dir}/metrics")
    finally:
        split.unpersist()
    spark = dataset.sparkSession
    return spark.read.schema("plug_model_auc double, energy_model_mae double") \
        .json(f"{out_dir}/metrics")


def load_models(model_dir: str) -> tuple[PipelineModel, PipelineModel]:
    return (PipelineModel.load(f"{model_dir}/{PLUG_MODEL}"),
            PipelineModel.load(f"{model_dir}/{ENERGY_MODEL}"))


def model_store(spark: SparkSession, landing: str, horizon: int, rounds: int) -> str:
    """Where the models for the landing rows with this tag and these settings live.

    The place depends on the rows themselves, so new telemetry leads to a new fit.
    """
    tag = hashlib.sha1(f"{landing}|{horizon}|{rounds}|{DEFAULT_STEP}|binned".encode()).hexdigest()
    return f"{checkpoint_root(spark)}/plugcast/models/{tag[:16]}"


def ensure_models(spark: SparkSession, folder: str, horizon: int = 4,
                  rounds: int = DEFAULT_ROUNDS, tag: str | None = None) -> str:
    """Train and save the models for these tables, whose landing has this ``tag``, unless already stored."""
    tag = tag or landing_tag(spark, folder)
    store = model_store(spark, tag, horizon, rounds)
    # The metrics are written last, so they show that the models are complete.
    if not exists(spark, f"{store}/metrics/_SUCCESS"):
        rows = stored_features(spark, folder, tag) if horizon == 4 else prepared(spark, folder, horizon)
        train_and_save(rows, store, rounds)
    return store


def train_models(spark: SparkSession, folder: str, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Fit both models, score the holdout, save models and metrics.

    Models and metrics go to the model store of these tables and settings,
    where the batch scoring jobs load them; a fit with identical inputs and
    seed is not repeated.
    """
    store = ensure_models(spark, folder, 4, rounds)
    return spark.read.schema("plug_model_auc double, energy_model_mae double") \
        .json(f"{store}/metrics")


def predict_to(spark: SparkSession, folder: str, model_dir: str, out_path: str,
               require_targets: bool = True, tag: str | None = None) -> DataFrame:
    """Score prepared rows with saved models; write forecasts as CSV with a header."""
    plug, energy = load_models(model_dir)
    rows = (stored_features(spark, folder, tag) if require_targets
            else prepared(spark, folder, 4, require_targets=False))
    forecasts = score(plug, energy, rows).select(
        "asset_id", "timestamp", "plug_probability", "predicted_energy_to_full")
    write_csv(forecasts, out_path)
    return read_csv(spark, out_path, "asset_id string, timestamp timestamp, "
                                     "plug_probability double, predicted_energy_to_full double")


def batch_predict(spark: SparkSession, folder: str, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Forecasts for every prepared row (each asset's last 4 readings excluded)."""
    tag = landing_tag(spark, folder)
    store = ensure_models(spark, folder, 4, rounds, tag)
    return predict_to(spark, folder, store, f"{run_folder(spark, 'batch_predict')}/forecasts", tag=tag)


def batch_predict_all_readings(spark: SparkSession, folder: str,
                               rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Forecasts for every reading with complete features, newest ones included."""
    store = ensure_models(spark, folder, 4, rounds)
    return predict_to(spark, folder, store,
                      f"{run_folder(spark, 'batch_predict_all')}/forecasts",
                      require_targets=False)


def latest_readings(rows: DataFrame, *by: str) -> DataFrame:
    """The latest of ``rows`` per asset and value of ``by``; the greater ``_seq`` among equal times."""
    row = F.max_by(F.struct(*rows.columns), F.struct("timestamp", "_seq"))
    return rows.groupBy("asset_id", *by).agg(row.alias("row")).select("row.*")


def roll_models_forward(plug: PipelineModel, energy: PipelineModel, origins: DataFrame, steps: int = 192,
                        key: list[str] | None = None) -> DataFrame:
    """Both models' forecasts for ``steps`` quarter hours after each origin reading."""
    return roll_forward(score(plug, energy, origins), Trees.of(plug.stages[-1]), Trees.of(energy.stages[-1]),
                        steps, key=key)


def horizon_forecast_48h(spark: SparkSession, folder: str, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Forecasts for every quarter hour of the next 48 hours, from each vehicle's latest reading.

    They are written as Parquet for the charging optimiser and read back.
    """
    plug, energy = load_models(ensure_models(spark, folder, 4, rounds))
    origins = latest_readings(prepared(spark, folder, 4, require_targets=False))
    out = f"{run_folder(spark, 'horizon_forecast')}/forecasts"
    roll_models_forward(plug, energy, origins).write.parquet(out)
    return spark.read.schema(STEPS).parquet(out)


def evaluate_models(spark: SparkSession, folder: str, rounds: int = DEFAULT_ROUNDS
                    ) -> DataFrame:
    """Fit on the horizon-1 dataset; holdout AUC, confusion counts, MAE, RMSE."""
    split = _learning_rows(prepared(spark, folder, 1)).persist(StorageLevel.MEMORY_AND_DISK)
    plug, energy = fit_models(split.where(~F.col("is_test")), rounds)
    # The one-row summary is written out so the split can be released.
    out = f"{run_folder(spark, 'evaluate_models')}/metrics"
    try:
        holdout_metrics(plug, energy, split.where(F.col("is_test"))).write.parquet(out)
    finally:
        split.unpersist()
    return spark.read.parquet(out)
