"""Forecast quality: exact ROC AUC, confusion counts, report, errors, drift.

All metrics take any table of labels and scores, so they serve freshly
trained models and logged forecasts alike, overall or per group (a scoring
run, a week).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Every score travels with the starts of all buckets until it is placed, so they are few.
AUC_BUCKETS = 128


def bucket_starts(value: str, buckets: int) -> Column:
    """Aggregate: values that cut a group's rows into buckets of about equal row count."""
    shares = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    return F.percentile_approx(value, shares, 10 * buckets)


def bucket_of(value: str, starts: str, buckets: int) -> Column:
    """How many of the ascending ``starts`` are at or below a value, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(buckets.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(starts, at + step - 1) <= F.col(value), at + step).otherwise(at))


def roc_auc(df: DataFrame, label: str, score: str, group_cols: list[str] | None = None,
            buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting one half.

    AUC = sum over distinct scores s of pos(s) * (neg_below(s) + neg(s) / 2),
    divided by P * N; null when a class is missing. Scores are first counted
    per distinct value (a combined aggregate). The running count of negatives
    below each score is a prefix sum done in score buckets: within-bucket
    running sums plus per-bucket offsets from a small bucket table, so no
    single task has to sort every score of a group. Buckets hold about as many
    distinct scores each, however the scores cluster.

    Output: group columns, ``auc``, ``positives``, ``negatives``.
    """
    single = not group_cols
    groups = list(group_cols) if group_cols else ["_all"]
    # With one group the per-group tables have one row (ranges, totals) or at
    # most ``buckets`` rows (offsets): a proven bound, so they are broadcast.
    small = F.broadcast if single else (lambda d: d)
    y = F.col(label).cast("int")
    s = F.col(score).cast("double")
    pairs = df.where(y.isNotNull() & s.isNotNull())
    if single:
        pairs = pairs.withColumn("_all", F.lit(0))
    pairs = pairs.select(*groups, y.alias("_y"), s.alias("_s"))
    by_score = pairs.groupBy(*groups, "_s").agg(
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("long").alias("_p"),
        F.sum(F.when(F.col("_y") == 1, 0).otherwise(1)).cast("long").alias("_q"))
    ranges = by_score.groupBy(*groups).agg(
        bucket_starts("_s", buckets).alias("_cuts"),
        F.sum("_p").alias("positives"), F.sum("_q").alias("negatives"))
    keyed = (by_score.join(small(ranges.select(*groups, "_cuts")), on=groups)
             .withColumn("_b", bucket_of("_s", "_cuts", buckets)).drop("_cuts"))
    wb = Window.partitionBy(*groups, "_b").orderBy("_s")
    local = keyed.withColumn(
        "_neg_below_local",
        F.coalesce(F.sum("_q").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    per_bucket = keyed.groupBy(*groups, "_b").agg(F.sum("_q").alias("_bq"))
    wo = Window.partitionBy(*groups).orderBy("_b")
    offsets = per_bucket.select(
        *groups, "_b",
        F.coalesce(F.sum("_bq").over(wo.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    contrib = (local.join(small(offsets), on=[*groups, "_b"])
               .select(*groups, (F.col("_p").cast("double") * (F.col("_neg_below_local") + F.col("_off")
                                                + F.col("_q") / F.lit(2.0))).alias("_c")))
    area = contrib.groupBy(*groups).agg(F.sum("_c").alias("_area"))
    pn = F.col("positives").cast("double") * F.col("negatives")
    if single:
        # A global aggregate always yields one row, even with no pairs at all.
        totals = pairs.agg(
            F.coalesce(F.sum(F.col("_y")), F.lit(0)).cast("long").alias("positives"),
            F.coalesce(F.sum(1 - F.col("_y")), F.lit(0)).cast("long").alias("negatives"))
        area_total = area.select("_area").scalar()
        return totals.select(
            F.when(pn > 0, area_total / pn.cast("double")).alias("auc"),
            "positives", "negatives")
    return ranges.join(area, on=groups, how="left").select(
        *groups,
        F.when(pn > 0, F.col("_area") / pn.cast("double")).alias("auc"),
        "positives", "negatives")


def predicted_class(probability: Column, threshold: float = 0.5) -> Column:
    """1 when the probability exceeds the threshold (the threshold itself is 0)."""
    return F.when(probability > F.lit(threshold), 1).otherwise(0)


def confusion_matrix(df: DataFrame, actual: str, predicted: Column) -> DataFrame:
    """Counts per (actual, predicted) in {0,1} x {0,1}, zero cells included.

    A single combined aggregate produces all four cells as one row, which is
    then unpivoted; no join with a class grid is needed.
    """
    a = F.col(actual).cast("int")
    counted = df.where(a.isNotNull() & predicted.isNotNull()).select(
        a.alias("_a"), predicted.cast("int").alias("_p"))
    cells = [(x, y) for x in (0, 1) for y in (0, 1)]
    wide = counted.agg(*[
        F.count(F.when((F.col("_a") == x) & (F.col("_p") == y), 1)).alias(f"c{x}{y}")
        for x, y in cells])
    rows = [F.struct(F.lit(x).alias("actual"), F.lit(y).alias("predicted"),
                     F.col(f"c{x}{y}").alias("count")) for x, y in cells]
    return wide.select(F.explode(F.array(*rows)).alias("_c")).select("_c.*")


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted.

    Any 0/0 gives 0.0. Input: four rows of (actual, predicted, count).
    """
    def cell(x: int, y: int) -> Column:
        return F.sum(F.when((F.col("actual") == x) & (F.col("predicted") == y),
                            F.col("count")).otherwise(0))

    wide = confusion.agg(cell(0, 0).alias("tn"), cell(0, 1).alias("fp"),
                         cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f0 = ratio(F.lit(2.0) * p0 * r0, p0 + r0)
    f1 = ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, fn + tp
    total = s0 + s1
    w0, w1 = ratio(s0, total), ratio(s1, total)

    def row(label: str, p, r, f, s) -> Column:
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1_score"),
                        s.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows = [
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", none, none, ratio(tn + tp, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total),
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def calibration(df: DataFrame, group: str, actual: str, probability: str,
                bins: int = 10) -> DataFrame:
    """Mean forecast and realised rate per group and equal-width probability bin.

    Bin ``i`` holds probabilities from ``(i - 1) / bins`` up to but without
    ``i / bins``; the last bin includes 1. Rows without an outcome or with a
    probability outside 0 to 1 do not count. Each group has all its bins; the
    means of an empty one are null.
    """
    p = F.col(probability)
    number = F.lit(1)
    for i in range(1, bins):
        number = number + (p >= F.lit(i / bins)).cast("int")
    binned = (df.where(F.col(actual).isNotNull() & p.between(0.0, 1.0))
              .groupBy(group, number.alias("bin"))
              .agg(F.count(F.lit(1)).alias("forecasts"), F.avg(p).alias("mean_probability"),
                   F.avg(actual).alias("rate")))
    found = binned.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct(
        "bin", F.struct("forecasts", "mean_probability", "rate")))).alias("_found"))
    cell = F.col("_found")[F.col("bin")]
    return (found.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .select(group, "bin", F.coalesce(cell["forecasts"], F.lit(0)).alias("forecasts"),
                    cell["mean_probability"].alias("mean_probability"), cell["rate"].alias("rate")))


def error_metrics(df: DataFrame, residual: Column, group_cols: list[str] | None = None
                  ) -> DataFrame:
    """MAE, RMSE and the number of rows with a residual, per group."""
    r = residual.cast("double")
    aggs = [F.avg(F.abs(r)).alias("mae"), F.sqrt(F.avg(r * r)).alias("rmse"),
            F.count(r).alias("rows")]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def population_stability(counts: DataFrame, period: str, bin_col: str, bins: list,
                         baseline, floor: float = 1e-4) -> DataFrame:
    """Population stability index of each period's bin shares against a baseline.

    ``counts``: (period, bin, n). Each period becomes one row holding its bin
    shares as an array over the full bin list (empty bins count as 0, then as
    ``floor``); the baseline's array is a scalar subquery, so no join is
    needed. Output: period, ``values`` (its total), ``psi`` (null when the
    baseline has no values).
    """
    per = counts.groupBy(period).agg(
        F.map_from_entries(F.collect_list(F.struct(bin_col, "n"))).alias("_m"),
        F.sum("n").alias("values"))
    grid = F.array(*[F.lit(b) for b in bins])
    per = per.withColumn("_shares", F.transform(
        grid, lambda b: F.coalesce(F.col("_m")[b], F.lit(0)) / F.col("values")))
    base = per.where(F.col(period) == F.lit(baseline)).select("_shares").scalar()

    def share(c: Column) -> Column:
        return F.when(c == 0, F.lit(floor)).otherwise(c)

    # The baseline is projected as a column first: subqueries may not sit
    # inside higher-order functions.
    per = per.withColumn("_base", base)
    terms = F.zip_with("_shares", "_base",
                       lambda p, q: (share(p) - share(q)) * F.log(share(p) / share(q)))
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)
    return per.select(period, F.col("values").cast("long").alias("values"), psi.alias("psi"))
