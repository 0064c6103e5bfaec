"""Shared steps of the corpus operators: scratch tables, row numbers, row selection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugcast.session import run_folder

#: What counts as white space between and inside words.
WHITE = r"[\x20\x09-\x0D]"
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers at most ``BATCH_ROWS`` rows at a time, as texts can be long."""
    if int(spark.conf.get(BATCH_SETTING, "10000")) > BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Later steps read the written table, so a lost executor costs a re-read and
    never a recomputation, and row ids made before the write stay as they are.
    """
    bound_batches(df.sparkSession)
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space; a null text counts as empty."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), WHITE + "+", "")
    return F.unhex(F.sha2(bare, 256))


def numbered(df: DataFrame, group: list[str], order: list[Column], spread: Column,
             out: str, rows: int, rows_per_bin: int = 50_000) -> DataFrame:
    """Add ``out``: a gapless number from 0 in each group, without one task per group.

    Each group is cut by the hash ``spread`` into bins of about ``rows_per_bin``
    rows. Rows are numbered in their bin by ``order`` and moved up by the number
    of rows in earlier bins. ``rows`` is the size of the table.
    """
    bins = max(1, math.ceil(rows / rows_per_bin))
    binned = df.withColumn("_bin", F.pmod(spread, F.lit(bins)).cast("int"))
    keys = [*group, "_bin"]
    earlier = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    before = (binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (binned.withColumn("_inside", inside).join(before, same)
            .withColumn(out, (F.col("_before") + F.col("_inside")).cast("long"))
            .drop("_bin", "_inside", "_before", *[f"_k{i}" for i in range(len(keys))]))


def select_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``(doc_id, digest of the text)`` is listed in ``kept``.

    ``kept`` lists a pair at most once. Rows that repeat a listed pair stand for
    the same document, so only the longest of them is returned.
    """
    # The row travels as one value, so its own column names cannot clash with these.
    keyed = docs.select(F.struct(*docs.columns).alias("row"), text_digest(F.col("text")).alias("digest"),
                        F.col("doc_id").isNull().alias("no_id"),
                        F.coalesce("doc_id", F.lit(0)).alias("id"),
                        F.char_length("text").alias("n_chars"))
    keys = ["digest", "no_id", "id"]
    wanted = kept.select("digest", F.col("doc_id").isNull().alias("no_id"),
                         F.coalesce("doc_id", F.lit(0)).alias("id"))
    repeat = Window.partitionBy(*keys).orderBy(F.col("n_chars").desc())
    return (keyed.join(wanted, keys, "left_semi")
            .withColumn("repeat", F.row_number().over(repeat)).where("repeat = 1").select("row.*"))
