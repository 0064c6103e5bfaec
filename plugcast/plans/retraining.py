"""Versions of the forecast models: what is in service, and what may take over.

A registry is a folder. Each fit is stored under a number of its own and never changed.
A second row of numbered entries says which version is in service; the highest complete
entry counts, so a switch is one small write that either happened or did not.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.operators import metrics
from plugcast.operators.holdout import latest_flags
from plugcast.plans import forecast
from plugcast.plans.dataset import stored_features
from plugcast.session import exists, run_folder

DECISION = ("validation_rows long, current_auc double, candidate_auc double, current_mae double, "
            "candidate_mae double, promoted boolean")
Models = tuple[PipelineModel, PipelineModel]


class ModelRegistry:
    """Numbered model versions in one shared folder, and the one in service."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def _last(self, kind: str) -> int:
        number = 0
        while exists(self._spark, f"{self._folder}/{kind}/{number + 1:06d}/_SUCCESS"):
            number += 1
        return number

    def _write(self, rows: DataFrame, path: str) -> None:
        # A write that was stopped leaves an incomplete entry, which this one replaces.
        rows.coalesce(1).write.mode("overwrite").json(path)

    def store(self, models: Models | None, description: DataFrame) -> int:
        """Keep ``models`` as a new version; ``description`` is written last and completes it."""
        version = self._last("versions") + 1
        path = f"{self._folder}/versions/{version:06d}"
        for name, model in zip((forecast.PLUG_MODEL, forecast.ENERGY_MODEL), models or ()):
            model.write().overwrite().save(f"{path}-models/{name}")
        self._write(description, path)
        return version

    def put_into_service(self, version: int) -> None:
        entry = self._spark.createDataFrame([(version,)], "version int")
        self._write(entry, f"{self._folder}/service/{self._last('service') + 1:06d}")

    def in_service(self) -> int | None:
        """The number of the version that scores, if any does."""
        last = self._last("service")
        if not last:
            return None
        return self._spark.read.schema("version int").json(f"{self._folder}/service/{last:06d}").first().version

    def load(self, version: int | None = None) -> Models:
        """The models of a version; of the one in service by default."""
        version = version or self.in_service()
        if version is None:
            raise LookupError(f"no model version is in service in {self._folder}")
        return forecast.load_models(f"{self._folder}/versions/{version:06d}-models")

    def decisions(self) -> DataFrame:
        """What was measured and decided for each version that was a candidate."""
        found = self._spark.read.schema(f"version int, {DECISION}").json(f"{self._folder}/versions/*")
        return found.where("promoted IS NOT NULL")


def fit_if_possible(rows: DataFrame, rounds: int) -> Models | None:
    """Both models, or none if there is nothing to learn from."""
    return None if rows.isEmpty() else forecast.fit_models(rows, rounds)


def _quality(models: Models | None, rows: DataFrame) -> tuple[float | None, float | None]:
    if models is None:
        return None, None
    found = forecast.holdout_metrics(*models, rows).first()
    return found.auc, found.mae


def no_worse(current: tuple, candidate: tuple) -> bool:
    """Whether (AUC, mean absolute error) of a candidate reach those of the current models."""
    if None in (*current, *candidate):
        return False
    return candidate[0] >= current[0] and candidate[1] <= current[1]


def decide(registry: ModelRegistry, candidate: Models | None, validation: DataFrame) -> DataFrame:
    """Store a candidate with its metrics, and put it into service only if it is no worse.

    Returns one row: the metrics of both on ``validation``, and the decision.
    """
    spark = validation.sparkSession
    version = registry.in_service()
    current = _quality(registry.load(version) if version else None, validation)
    new = _quality(candidate, validation)
    promoted = no_worse(current, new)
    decision = spark.createDataFrame(
        [(validation.count(), current[0], new[0], current[1], new[1], promoted)], DECISION)
    number = registry.store(candidate, decision)
    if promoted:
        registry.put_into_service(number)
    return decision


def retrain_and_promote(spark: SparkSession, folder: str, current_until: str = "2025-09-15",
                        candidate_until: str = "2025-09-22", rounds: int = forecast.DEFAULT_ROUNDS) -> DataFrame:
    """Retrain on newer data, and let the new models take over if they are no worse on later readings.

    The current models know the readings before ``current_until``, the candidates those
    before ``candidate_until`` (00:00 UTC); both are compared on all readings since then.
    """
    rows = stored_features(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    registry = ModelRegistry(spark, run_folder(spark, "model_registry"))
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            current, candidate = pool.map(
                lambda until: fit_if_possible(rows.where(F.col("timestamp") < F.lit(until).cast("timestamp")), rounds),
                (current_until, candidate_until))
        if current:
            registry.put_into_service(registry.store(current, spark.createDataFrame([(current_until,)], "until string")))
        return decide(registry, candidate, rows.where(F.col("timestamp") >= F.lit(candidate_until).cast("timestamp")))
    finally:
        rows.unpersist()


def _linear_models(train: DataFrame) -> Models:
    """Logistic regression of the plug state and linear regression of the missing charge."""
    vectors = forecast.assembler()
    rows = vectors.transform(train).select("features", "plug_future", "energy_to_full_future")
    return tuple(PipelineModel([vectors, learner.fit(rows)]) for learner in (
        LogisticRegression(labelCol="plug_future", probabilityCol="plug_prob_vec", rawPredictionCol="plug_raw",
                           predictionCol="plug_prediction"),
        LinearRegression(labelCol="energy_to_full_future", predictionCol="predicted_energy_to_full")))


def compare_forecasts(scored: DataFrame) -> DataFrame:
    """AUC, Brier score, MAE and RMSE of each ``model`` on rows with forecasts and outcomes."""
    error = F.col("plug_probability") - F.col("plug_future")
    residual = F.col("energy_to_full_future") - F.col("predicted_energy_to_full")
    errors = scored.groupBy("model").agg(
        F.avg(error * error).alias("brier"), F.avg(F.abs(residual)).alias("mae"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"))
    auc = metrics.roc_auc(scored, "plug_future", "plug_probability", ["model"]).select("model", "auc")
    return errors.join(auc, "model", "left").select("model", "auc", "brier", "mae", "rmse")


def baseline_comparison(spark: SparkSession, folder: str, rounds: int = forecast.DEFAULT_ROUNDS) -> DataFrame:
    """Boosted trees against linear models and no change, on the latest fifth of the readings."""
    rows = latest_flags(stored_features(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    out = run_folder(spark, "baseline_comparison")
    try:
        train, test = rows.where("NOT is_test"), rows.where("is_test")
        forecasts = ["plug_probability", "predicted_energy_to_full"]
        outcomes = ["plug_future", "energy_to_full_future"]
        scored = test.select(F.lit("no_change").alias("model"), F.col("is_plugged_in").cast("double").alias(forecasts[0]),
                             (100 - F.col("soc")).alias(forecasts[1]), *outcomes)
        for name, models in (("trees", forecast.fit_models(train, rounds)), ("linear", _linear_models(train))):
            scored = scored.unionByName(forecast.score(*models, test).select(
                F.lit(name).alias("model"), *forecasts, *outcomes))
        # The comparison reads the forecasts several times.
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            compare_forecasts(scored).write.parquet(out)
        finally:
            scored.unpersist()
    finally:
        rows.unpersist()
    return spark.read.parquet(out)
