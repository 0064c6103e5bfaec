"""Profiles and metrics on tiny inputs with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from plugcast.operators import metrics, profile
from plugcast.operators.holdout import holdout_flags


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(50.0,), (52.0,), (55.0,), (70.0,)], "v double")
    r = profile.describe(df, ["v"]).collect()[0]
    assert r["count"] == 4 and r["mean"] == pytest.approx(56.75)
    assert r["std"] == pytest.approx(9.069179, abs=1e-6)
    assert (r.q25, r.q50, r.q75) == pytest.approx((51.5, 53.5, 58.75))


def test_std_is_null_for_one_value(spark):
    df = spark.createDataFrame([(1.0,)], "v double")
    assert profile.column_stats(df, "v").collect()[0]["std"] is None


def test_histogram_edges_and_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "v double")
    rows = profile.histogram(df, "v", 2).orderBy("bin").collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [
        (1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = profile.histogram(const, "v", 4).orderBy("bin").collect()
    assert rows[0].lower == 2.5 and rows[-1].upper == 3.5 and sum(r["count"] for r in rows) == 2
    empty = spark.createDataFrame([(None,)], "v double")
    assert profile.histogram(empty, "v", 4).count() == 0


def test_kde_matches_formula(spark):
    vals = [-1.0, 0.0, 0.0, 2.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = {r.point: (r.x, r.density) for r in profile.gaussian_kde(df, "v", 5).collect()}
    n = len(vals)
    mean = sum(vals) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = sd * n ** -0.2
    for p in range(1, 6):
        x = -1.0 + (p - 1) * 3.5 / 4
        want = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert rows[p][0] == pytest.approx(x) and rows[p][1] == pytest.approx(want)
    flat = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    assert profile.gaussian_kde(flat, "v").count() == 0


def test_auc_confusion_and_report(spark):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1, 1], [0.1, 0.5, 0.5, 0.8, 0.3])),
                               "y int, p double")
    r = metrics.roc_auc(df, "y", "p").collect()[0]
    assert r.auc == pytest.approx(0.75) and (r.positives, r.negatives) == (3, 2)
    grouped = metrics.roc_auc(df.withColumn("g", F.lit(7)), "y", "p", ["g"]).collect()[0]
    assert grouped.auc == pytest.approx(0.75)
    cm = {(r.actual, r.predicted): r["count"] for r in metrics.confusion_matrix(
        df, "y", metrics.predicted_class(F.col("p"))).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 2, (1, 1): 1}
    rep = {r.label: r for r in metrics.classification_report(
        metrics.confusion_matrix(df, "y", metrics.predicted_class(F.col("p")))).collect()}
    assert rep["1"].precision == 1.0 and rep["1"].recall == pytest.approx(1 / 3)
    assert rep["accuracy"].f1_score == pytest.approx(0.6) and rep["accuracy"].precision is None
    assert rep["weighted avg"].support == 5


def test_auc_of_clustered_scores(spark):
    """Nearly all scores lie close together; buckets still share them out evenly."""
    rows = spark.range(20_000).select((F.xxhash64("id") % 2 == 0).cast("int").alias("y"), F.when(
        F.col("id") == 0, 1.0).otherwise(F.col("id") * 1e-12).alias("p"))
    found = metrics.roc_auc(rows, "y", "p", buckets=16).first()
    ranked = rows.orderBy("p").toPandas()
    below = (ranked.y == 0).cumsum()
    assert found.auc == pytest.approx(below[ranked.y == 1].sum() / found.positives / found.negatives)
    cuts = rows.agg(metrics.bucket_starts("p", 16).alias("cuts"))
    sizes = (rows.join(F.broadcast(cuts)).groupBy(metrics.bucket_of("p", "cuts", 16).alias("b")).count()
             .toPandas().set_index("b")["count"])
    assert len(sizes) == 16 and sizes.max() < 2 * 20_000 / 16


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.9)], "y int, p double")
    r = metrics.roc_auc(df, "y", "p").collect()[0]
    assert r.auc is None and r.negatives == 0


def test_regression_errors(spark):
    df = spark.createDataFrame([(48.0, 50.0), (45.0, 45.0), (30.0, 26.0)], "y double, p double")
    r = metrics.error_metrics(df, F.col("y") - F.col("p")).collect()[0]
    assert r.mae == pytest.approx(2.0) and r.rmse == pytest.approx(2.581989, abs=1e-6)


def test_psi_baseline_is_zero(spark):
    counts = spark.createDataFrame(
        [(1, 0, 5), (1, 1, 5), (2, 0, 9), (2, 1, 1)], "week int, bin int, n long")
    rows = {r.week: r.psi for r in metrics.population_stability(
        counts, "week", "bin", [0, 1, 2], 1).collect()}
    assert rows[1] == pytest.approx(0.0)
    p, q = [0.9, 0.1, 1e-4], [0.5, 0.5, 1e-4]
    assert rows[2] == pytest.approx(sum((a - b) * math.log(a / b) for a, b in zip(p, q)))


@pytest.mark.parametrize("n", [0, 1, 7, 1000])
def test_holdout_size_and_order_independence(spark, n):
    df = spark.range(n).withColumnRenamed("id", "_seq")
    a = holdout_flags(df, [F.col("_seq")])
    b = holdout_flags(df.repartition(5).orderBy(F.desc("_seq")), [F.col("_seq")])
    assert a.where("is_test").count() == math.ceil(0.2 * n)
    assert a.exceptAll(b).count() == 0 and a.count() == n
