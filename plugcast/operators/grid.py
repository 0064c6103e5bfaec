"""Irregular readings on a regular grid or at given instants, without bridging long gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.operators.gaps import DEFAULT_GAP_MINUTES
from plugcast.operators.sequence import (
    DEFAULT_MAX_ROWS_PER_PART,
    SeriesSpec,
    neighbours,
    split_series,
)


def _on_line(at: Column, t0: Column, v0: Column, t1: Column, v1: Column) -> Column:
    """The value at ``at`` on the line between two readings, never beyond either; null if either is."""
    line = v0 + (v1 - v0) * ((at - t0) / (t1 - t0))
    return F.when(v0.isNotNull() & v1.isNotNull(), F.greatest(F.least(line, F.greatest(v0, v1)), F.least(v0, v1)))


def regular_series(readings: DataFrame, minutes: int = 15, longest_gap: float = DEFAULT_GAP_MINUTES,
                   spec: SeriesSpec = SeriesSpec(),
                   max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """Plug state and SOC of each asset at every slot that its readings enclose.

    Slots lie ``minutes`` apart, from 1970 on. Each reading fills the slots after the
    reading before it, up to its own time, so a gap of at most ``longest_gap`` minutes
    bounds the number of slots that a row becomes. The plug state is that of the reading
    before the slot; SOC lies on the line between both readings, null if either is. A
    reading exactly at a slot stands for itself. Expects one reading per asset and instant.
    """
    width = F.lit(minutes * 60_000_000)
    ss = neighbours(split_series(readings.select(spec.key, spec.time, "is_plugged_in", "soc", spec.seq), spec,
                                 max_rows_per_part=max_rows_per_part),
                    {"_time": (spec.time, -1), "_plug": ("is_plugged_in", -1), "_soc": ("soc", -1)})
    before, at, slot = F.unix_micros("_time"), F.unix_micros(spec.time), F.col("_slot") * width
    near = F.coalesce(at - before <= F.lit(round(longest_gap * 60_000_000)), F.lit(False))
    last = F.floor(at / width)
    # After a long gap only a slot at the reading itself is left.
    first = F.when(near, F.floor(before / width) + 1).otherwise(F.ceil(at / width))
    own = slot == at
    between = _on_line(slot, before, F.col("_soc"), at, F.col("soc"))
    return (ss.df.where(first <= last).withColumn("_slot", F.explode(F.sequence(first, last)))
            .select(spec.key, F.timestamp_micros(slot).alias("slot"),
                    F.when(own, F.col("is_plugged_in")).otherwise(F.col("_plug")).alias("is_plugged_in"),
                    F.when(own, F.col("soc")).otherwise(between).alias("soc")))


def state_at(readings: DataFrame, instants: DataFrame, longest_gap: float = DEFAULT_GAP_MINUTES,
             spec: SeriesSpec = SeriesSpec(), max_rows_per_part: int = DEFAULT_MAX_ROWS_PER_PART) -> DataFrame:
    """Plug state and SOC at each row of ``instants`` (key, ``instant``, other columns), by the same rules.

    Adds ``is_plugged_in`` and ``soc``, null where no near readings enclose the instant.
    Readings and instants are put in one order, where the number of readings so far leads
    from an instant to the reading before it. Expects one reading per asset and instant.
    """
    key = spec.key
    reading = F.struct(F.unix_micros(spec.time).alias("at"), "is_plugged_in", "soc")
    rows = readings.select(key, F.unix_micros(spec.time).alias("_pos"), F.lit(0).alias("_kind"),
                           reading.alias("_reading"))
    asked = instants.select(key, F.unix_micros("instant").alias("_pos"), F.lit(1).alias("_kind"),
                            F.struct(*[c for c in instants.columns if c != key]).alias("_asked"))
    ss = split_series(rows.unionByName(asked, allowMissingColumns=True), SeriesSpec(key=key),
                      order=["_pos", "_kind"], max_rows_per_part=max_rows_per_part)
    numbered = neighbours(ss, running={"_number": (1 - F.col("_kind")).cast("long")})
    pairs = neighbours(numbered.with_df(numbered.df.where("_kind = 0").drop("_asked")), {"_next": ("_reading", 1)}).df
    a, b, at = F.col("_reading"), F.col("_next"), F.col("_pos")
    own = at == a["at"]
    near = b["at"] - a["at"] <= F.lit(round(longest_gap * 60_000_000))
    between = _on_line(at, a["at"], a["soc"], b["at"], b["soc"])
    return (numbered.df.where("_kind = 1").drop("_reading")
            .join(pairs.select(key, "_number", "_reading", "_next"), [key, "_number"], "left")
            .select(key, "_asked.*", F.when(own | near, a["is_plugged_in"]).alias("is_plugged_in"),
                    F.when(own, a["soc"]).when(near, between).alias("soc")))
