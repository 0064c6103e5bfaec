"""Training and scoring datasets and their audits.

The prepared dataset (features, targets ``horizon`` readings ahead, complete
rows only) is built from the canonical readings of the landing table in one
ordered pass per asset. The audits here check what preparation kept.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.operators import features as feat
from plugcast.operators import profile as prof
from plugcast.operators.holdout import holdout_flags, latest_flags
from plugcast.plans.series import _clean, _most_rows, _readings, _spec
from plugcast.session import checkpoint_root, exists, run_folder
from plugcast.sources.telemetry import read_raw_telemetry

DESCRIBED_COLUMNS = ["is_plugged_in", "soc", "time_diff_minutes", "soc_delta", "hour",
                     "day_of_week", "soc_lag_1", "soc_lag_2", "soc_lag_3", "plug_future",
                     "soc_future", "energy_to_full_future"]

FEATURE_TABLE = ("asset_id string, timestamp timestamp, is_plugged_in int, soc double, _seq bigint, "
                 "time_diff_minutes double, gap_flag boolean, soc_delta double, hour int, day_of_week int, "
                 "soc_lag_1 double, soc_lag_2 double, soc_lag_3 double, plug_future int, soc_future double, "
                 "energy_to_full_future double, date date")


def prepared(spark: SparkSession, folder: str, horizon: int = 4,
             require_targets: bool = True) -> DataFrame:
    return feat.prepare_dataset(_readings(spark, folder), horizon=horizon,
                                require_targets=require_targets, spec=_spec(spark, folder))


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Features and 4-reading-ahead targets per reading, complete rows only."""
    return prepared(spark, folder, horizon=4)


def prepare_dataset_horizon_1(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluation dataset: the same features, targets one reading ahead."""
    return prepared(spark, folder, horizon=1)


def with_holdout(df: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Prepared rows with ``is_test``: exactly ceil(fraction * n) holdout rows."""
    identity = [F.col("asset_id"), F.unix_micros("timestamp"), F.col("_seq")]
    return holdout_flags(df, identity, "_seq", fraction, seed)


def holdout_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded, unstratified 80/20 split of the prepared dataset."""
    return with_holdout(prepare_dataset(spark, folder), seed=seed).select("_seq", "is_test")


def time_cutoff_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """The latest fifth of the prepared dataset held out, so that tests lie after training."""
    path = run_folder(spark, "time_cutoff")
    rows = prepare_dataset(spark, folder).select("_seq", "timestamp")
    rows.write.parquet(path)
    return latest_flags(spark.read.schema(rows.schema).parquet(path))


def training_set_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric feature and target."""
    return prof.describe(prepare_dataset(spark, folder), DESCRIBED_COLUMNS,
                         _most_rows(spark, folder))


def target_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share of each plug_future class.

    The share's denominator is a scalar subquery over the same rows.
    """
    df = prepare_dataset(spark, folder)
    counts = df.groupBy("plug_future").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select("plug_future", "rows",
                         (F.col("rows") / total.cast("double")).alias("share"))


def rows_kept_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per asset against rows surviving preparation.

    Both sides are counted per asset before the join (one row per asset each).
    """
    readings = _readings(spark, folder)
    total = readings.groupBy("asset_id").agg(F.count(F.lit(1)).alias("readings"))
    kept = (feat.prepare_dataset(readings, spec=_spec(spark, folder)).groupBy("asset_id")
            .agg(F.count(F.lit(1)).alias("kept")))
    return (total.join(kept, on="asset_id", how="left")
            .select("asset_id", "readings",
                    F.coalesce(F.col("kept"), F.lit(0).cast("long")).alias("kept"))
            .withColumn("dropped", F.col("readings") - F.col("kept")))


def landing_tag(spark: SparkSession, folder: str) -> str:
    """A name for the landing rows of a tables folder, which changes whenever they do."""
    rows = read_raw_telemetry(spark, folder)
    content = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(str(tuple(content)).encode()).hexdigest()[:16]


def write_feature_table(df: DataFrame, path: str) -> DataFrame:
    """Write prepared rows partitioned by UTC date, replacing only those dates.

    Features are computed over each asset's whole history before the write,
    so rewriting some dates never changes the rows of another. Each date is
    written by at most eight tasks, which bounds the number of files.
    """
    (df.withColumn("date", F.to_date("timestamp")).repartition("date", F.pmod("_seq", F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path))
    return read_feature_table(df.sparkSession, path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored prepared rows with their date."""
    return spark.read.schema(FEATURE_TABLE).parquet(path)


def feature_table_path(spark: SparkSession, folder: str) -> str:
    """The one feature table of a tables folder."""
    place = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/plugcast/features/{place}"


def _note(spark: SparkSession, path: str, tag: str) -> None:
    spark.createDataFrame([(tag,)], "tag string").coalesce(1).write.mode("overwrite").parquet(f"{path}/_landing")


def feature_dataset_write(spark: SparkSession, folder: str, tag: str | None = None) -> DataFrame:
    """The prepared dataset stored as the folder's feature table, which training and scoring read.

    Dates that the landing does not have any more stay in the table. ``tag`` is the
    landing's, where the caller has just found it.
    """
    path, tag = feature_table_path(spark, folder), tag or landing_tag(spark, folder)
    # The note names the landing rows that the table holds; while it is written, none.
    _note(spark, path, "")
    table = write_feature_table(prepare_dataset(spark, folder), path)
    _note(spark, path, tag)
    return table


def stored_features(spark: SparkSession, folder: str, tag: str | None = None) -> DataFrame:
    """The prepared dataset from the feature table, which is brought up to date first if it is not.

    Finding the landing's ``tag`` reads all of it, so a caller that has just done so passes it on.
    """
    path, tag = feature_table_path(spark, folder), tag or landing_tag(spark, folder)
    if exists(spark, f"{path}/_landing/_SUCCESS"):
        held = spark.read.schema("tag string").parquet(f"{path}/_landing").first()
        if held and held.tag == tag:
            return read_feature_table(spark, path).drop("date")
    return feature_dataset_write(spark, folder, tag).drop("date")


def clock_time_targets(spark: SparkSession, folder: str, horizon_minutes: float = 15.0,
                       tolerance_minutes: float = 5.0) -> DataFrame:
    """Targets 15 minutes ahead by the clock (earliest reading in a window)."""
    return feat.clock_time_targets(_clean(spark, folder), horizon_minutes, tolerance_minutes,
                                   spec=_spec(spark, folder))


def segment_masked_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lags and targets that never reach across a long reporting gap."""
    return feat.segment_masked_features(_readings(spark, folder), spec=_spec(spark, folder))
