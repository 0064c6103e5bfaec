"""The latest readings before an instant, as they were known at a later time.

Readings arrive late and are sent again with new values, so what a job saw depends on when
it looked. Each asset's readings are numbered along the split series and packed into blocks
of a fixed number of rows. A request looks through the block in which it falls and the one
before; only if too few readings had arrived by then does it go further back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.operators.sequence import (
    DEFAULT_MAX_ROWS_PER_PART,
    SeriesSpec,
    neighbours,
    split_series,
)

ROWS_PER_BLOCK = 32
#: Blocks that a request looks through at first, and in each later pass.
FIRST_REACH, REACH = 2, 64
FOUND = "array<struct<at:timestamp,soc:double>>"


def _newest(rows: Column, count: int) -> Column:
    """The first ``count`` instants of ``rows``, which run backwards in time, each with its first SOC."""
    def add(found: Column, row: Column) -> Column:
        same = F.coalesce(F.get(found, F.size(found) - 1)["at"] == row["at"], F.lit(False))
        more = F.concat(found, F.array(F.struct(row["at"].alias("at"), row["soc"].alias("soc"))))
        return F.when((F.size(found) < count) & ~same, more).otherwise(found)

    return F.aggregate(rows, F.array().cast(FOUND), add)


def newest_as_known(requests: DataFrame, readings: DataFrame, work_folder: str, count: int = 4,
                    spec: SeriesSpec = SeriesSpec(), max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """The ``count`` latest readings up to each request's instant: as known then, and as known by now.

    ``requests``: distinct rows with the key, the time column and ``known_at``. ``readings``
    need ``received_at`` and ``soc``. Adds two arrays of (at, soc), latest first: ``known``
    from the readings received by ``known_at``, ``final`` from all. Of readings with equal
    time the one with the greatest sequence number counts. The arrays are shorter, or empty,
    where an asset has fewer readings. Intermediate tables go to ``work_folder``.
    """
    spark = requests.sparkSession
    key, time = spec.key, spec.time
    own = requests.columns
    asked = requests.select(key, F.col(time).alias("_time"), F.lit(1).alias("_kind"), F.struct(*own).alias("_request"))
    rows = readings.join(requests.select(key).distinct(), key, "left_semi").select(
        key, F.col(time).alias("_time"), F.lit(0).alias("_kind"), F.col(spec.seq).alias("_order"), "soc", "received_at")
    # A request follows all readings of its instant, so its number is that of the last of them.
    ss = split_series(rows.unionByName(asked, allowMissingColumns=True),
                      SeriesSpec(key=key, key_stats=spec.key_stats), order=["_time", "_kind", "_order"],
                      max_rows_per_part=max_rows_per_part)
    numbered = neighbours(ss, running={"_number": (1 - F.col("_kind")).cast("long")}).df.withColumn(
        "_block", F.floor((F.col("_number") - 1) / ROWS_PER_BLOCK))
    numbered.write.parquet(f"{work_folder}/numbered")
    numbered = spark.read.schema(numbered.schema).parquet(f"{work_folder}/numbered")

    row = F.struct("_number", F.col("_time").alias("at"), "soc", "received_at")
    blocks = (numbered.where("_kind = 0").groupBy(F.col(key).alias("_key"), F.col("_block").alias("_in"))
              .agg(F.sort_array(F.collect_list(row), asc=False).alias("_rows")))
    nothing = F.array().cast(FOUND)
    waiting = numbered.where("_kind = 1").select("_request", "_block", nothing.alias("known"), nothing.alias("final"))
    finished, reach = [], FIRST_REACH
    while True:
        path = f"{work_folder}/pass-{len(finished)}"
        _look_back(waiting, blocks, spec, reach, count).write.parquet(path)
        found = spark.read.schema(waiting.schema).parquet(path)
        complete = (F.col("_block") < 0) | ((F.size("known") == count) & (F.size("final") == count))
        finished.append(found.where(complete))
        waiting, reach = found.where(~complete), REACH
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, finished).select("_request.*", "known", "final")


def _look_back(waiting: DataFrame, blocks: DataFrame, spec: SeriesSpec, reach: int, count: int) -> DataFrame:
    """Extend what each request has found by the ``reach`` blocks up to ``_block``, and move that back."""
    last = F.col("_block")
    span = F.when(last >= 0, F.sequence(F.greatest(last - (reach - 1), F.lit(0)), last))
    spread = waiting.withColumn("_look", F.explode_outer(span))
    own = F.col(f"_request.{spec.key}") == F.col("_key")
    met = spread.join(blocks, own & (F.col("_look") == F.col("_in")), "left")
    # The block in which a request falls may go on after it.
    before = F.filter("_rows", lambda r: r["at"] <= F.col(f"_request.{spec.time}"))
    arrived = F.filter(before, lambda r: r["received_at"] <= F.col("_request.known_at"))
    part = F.struct("_look", _newest(arrived, count).alias("known"), _newest(before, count).alias("final"))
    merged = (met.groupBy("_request", "_block")
              .agg(F.any_value("known").alias("_known"), F.any_value("final").alias("_final"),
                   F.sort_array(F.collect_list(F.when(F.col("_look").isNotNull(), part)), asc=False).alias("_parts")))
    return merged.select("_request", (last - reach).alias("_block"), *[
        _newest(F.concat(f"_{name}", F.flatten(F.col("_parts")[name])), count).alias(name)
        for name in ("known", "final")])
