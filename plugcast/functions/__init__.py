"""Column-level functions: timestamp grammar and reading value helpers."""

from plugcast.functions.timestamps import parse_iso_timestamp, parse_mixed_timestamp
from plugcast.functions.values import (
    clip,
    energy_to_full,
    floor_to_minute,
    minutes_between,
    nan_to_null,
    plug_state,
    round_half_even,
    shift_minutes,
)

__all__ = [
    "clip", "energy_to_full", "floor_to_minute", "minutes_between", "nan_to_null",
    "parse_iso_timestamp", "parse_mixed_timestamp", "plug_state", "round_half_even",
    "shift_minutes",
]
