"""Column expressions on reading values and durations.

All are built-in Spark expressions, evaluated inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000.0


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL NULL, so comparisons treat it as missing, not as huge."""
    return F.when(~F.isnan(c), c)


def plug_state(c: Column) -> Column:
    """Plug state as 1, 0 or null, from a boolean, integer or text column."""
    return c.cast("boolean").cast("int")


def minutes_between(earlier: Column, later: Column) -> Column:
    """Exact fractional minutes from ``earlier`` to ``later`` (microseconds kept)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_MINUTE)


def clip(c: Column, lower: float = 5.0, upper: float = 100.0) -> Column:
    """Clamp to [lower, upper]; null stays null (unlike least/greatest)."""
    return (F.when(c < F.lit(lower), F.lit(float(lower)))
            .when(c > F.lit(upper), F.lit(float(upper)))
            .otherwise(c))


def round_half_even(c: Column, scale: int) -> Column:
    """Round to ``scale`` decimals, ties to even on the decimal value."""
    return F.bround(c, scale)


def energy_to_full(soc: Column) -> Column:
    """Charge missing to a full battery, in SOC percentage points; not clamped."""
    return F.lit(100.0) - soc


def floor_to_minute(ts: Column) -> Column:
    """Timestamp with seconds and fractions set to zero (UTC)."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(60_000_000)).cast("long") * F.lit(60_000_000))


def shift_minutes(ts: Column, minutes: float) -> Column:
    """Timestamp moved by a (possibly negative) number of minutes."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(minutes * 60_000_000))))


def physical_soc(soc: Column, lower: float = 5.0, upper: float = 100.0) -> Column:
    """SOC within the range that a battery can have; other values become null."""
    return F.when(soc.between(lower, upper), soc)
