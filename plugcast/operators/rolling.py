"""Lowest, highest and number of values in a window of time before every reading.

The window goes by time, and its frame would hold any number of readings, so no frame
is scanned. Time is cut into spans as long as the window. The window then covers the
end of one span, from its own beginning on, and the start of the next, up to the
reading. Both are running totals: one forwards at the reading, one backwards at a
marker placed where the window begins. Spans of a hot asset are split into parts, and
the totals of its other parts are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugcast.operators.sequence import (
    DEFAULT_MAX_ROWS_PER_PART,
    PART,
    SeriesSpec,
    SplitSeries,
    split_series,
)

SPAN = "_span"


def time_span(key: Column, micros: Column, hours: float) -> Column:
    """The key and the number of the span that an instant lies in."""
    return F.struct(key.alias("key"), F.floor(micros / F.lit(_width(hours))).alias("number"))


def _width(hours: float) -> int:
    return round(hours * 3_600_000_000)


def _totals(value: str, over=None) -> dict[str, Column]:
    found = {"n": F.count(value), "lo": F.min(value), "hi": F.max(value)}
    return {k: c.over(over) if over is not None else c for k, c in found.items()}


def _running(ss: SplitSeries, value: str) -> DataFrame:
    """Running totals of each span: ``f_`` from its first row on, ``b_`` from its last row back."""
    reverse = [F.desc(c) for c in ("_pos", "_real")]
    orders = {"f": (ss.order, F.asc(PART)), "b": (reverse, F.desc(PART))}
    to_here = (Window.unboundedPreceding, Window.currentRow)
    columns = {}
    for way, (order, _) in orders.items():
        over = Window.partitionBy(*ss.partition_cols).orderBy(*order).rowsBetween(*to_here)
        columns |= {f"{way}_{k}": c for k, c in _totals(value, over).items()}
    rows = ss.df.withColumns(columns)
    if not ss.split:
        return rows
    parts = ss.df.groupBy(SPAN, PART).agg(*[c.alias(k) for k, c in _totals(value).items()])
    for way, (_, order) in orders.items():
        others = Window.partitionBy(SPAN).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.withColumns({f"{way}{way}_n": F.sum("n").over(others), f"{way}{way}_lo": F.min("lo").over(others),
                                   f"{way}{way}_hi": F.max("hi").over(others)})
    rows = rows.join(parts.drop("n", "lo", "hi"), [SPAN, PART])
    return rows.withColumns({f"{way}_{k}": joint(F.col(f"{way}_{k}"), F.col(f"{way}{way}_{k}"))
                             for way in orders for k, joint in (
                                 ("n", lambda a, b: a + F.coalesce(b, F.lit(0))), ("lo", F.least), ("hi", F.greatest))})


def rolling_range(readings: DataFrame, value: str = "soc", hours: float = 24.0,
                  spec: SeriesSpec = SeriesSpec(),
                  max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """Per reading: how many values the ``hours`` up to it hold, their lowest and highest.

    Both ends of the window count, to the microsecond; nulls do not. Expects one reading
    per asset and instant. ``spec.key_stats`` counts rows per :func:`time_span` here.
    Returns key, time, ``readings``, ``lowest``, ``highest``.
    """
    key, time = spec.key, spec.time
    pos = F.unix_micros(time)
    real = readings.select(key, time, pos.alias("_pos"), F.lit(1).alias("_real"), F.col(value).alias("_value"))
    marks = readings.select(key, time, (pos - F.lit(_width(hours))).alias("_pos"), F.lit(0).alias("_real"),
                            F.lit(None).cast("double").alias("_value"))
    rows = real.unionByName(marks).withColumn(SPAN, time_span(F.col(key), F.col("_pos"), hours))
    ss = split_series(rows, SeriesSpec(key=SPAN, key_stats=spec.key_stats), order=["_pos", "_real"],
                      max_rows_per_part=max_rows_per_part)
    running = _running(ss, "_value")
    half = {k: F.when(F.col("_real") == 1, F.col(f"f_{k}")).otherwise(F.col(f"b_{k}")) for k in ("n", "lo", "hi")}
    return (running.select(key, time, *[c.alias(k) for k, c in half.items()]).groupBy(key, time)
            .agg(F.sum("n").alias("readings"), F.min("lo").alias("lowest"), F.max("hi").alias("highest")))
