"""Timestamp text grammar: device text to UTC instants, as JVM expressions.

Devices write reading times in several ISO 8601 shapes. The accepted grammar:

* ``YYYY-MM-DD`` then ``T`` or one space, then ``hh:mm:ss``, optionally ``.``
  and 1-6 fraction digits, optionally ``Z`` or a ``+hh:mm`` / ``-hh:mm`` offset;
* the compact ``YYYYMMDDThhmmss``, optionally ``Z``.

Text is matched exactly, with no trimming. No zone means UTC; an offset is
subtracted to give UTC. The time must exist on the calendar (hour at most 23,
minute and second at most 59, a real day of the month). Everything here is a
built-in Spark expression, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended ISO form: date, 'T' or space, time, optional fraction, optional zone.
ISO_PATTERN = (r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})"
               r"(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$")
# Compact basic form: YYYYMMDD'T'hhmmss with an optional 'Z'.
COMPACT_PATTERN = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(Z)?$"
# Month-first US form: MM/DD/YYYY with an optional hh:mm:ss.
MONTH_FIRST_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2}):(\d{2}))?$"


# Formatter patterns for the accepted shapes. A fraction of 1-6 digits and an
# optional 'Z' or +hh:mm offset are optional sections; parsing is strict, so
# impossible dates, hour 24 or second 60 give null.
ISO_T_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"
ISO_SPACE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]"
COMPACT_FORMAT = "yyyyMMdd'T'HHmmss[X]"
MONTH_FIRST_FORMATS = ("MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy")


def parse_iso_timestamp(text: Column) -> Column:
    """UTC instant of text in the accepted ISO grammar; null for anything else.

    The shape is checked by one regular expression, then the JVM date-time
    formatter resolves the calendar and the offset. Text without a zone is
    read in the session zone, which the jobs pin to UTC.
    """
    iso = text.rlike(ISO_PATTERN)
    return (
        F.when(iso & (F.substring(text, 11, 1) == "T"),
               F.try_to_timestamp(text, F.lit(ISO_T_FORMAT)))
        .when(iso, F.try_to_timestamp(text, F.lit(ISO_SPACE_FORMAT)))
        .when(text.rlike(COMPACT_PATTERN), F.try_to_timestamp(text, F.lit(COMPACT_FORMAT)))
    )


def parse_mixed_timestamp(text: Column) -> Column:
    """Like :func:`parse_iso_timestamp`, also accepting month-first dates.

    ``MM/DD/YYYY hh:mm:ss`` or ``MM/DD/YYYY`` (midnight); always month first,
    no zone meaning UTC. The date must exist.
    """
    with_time, date_only = MONTH_FIRST_FORMATS
    month_first = (F.when(F.length(text) > 10, F.try_to_timestamp(text, F.lit(with_time)))
                   .otherwise(F.try_to_timestamp(text, F.lit(date_only))))
    return F.coalesce(parse_iso_timestamp(text),
                      F.when(text.rlike(MONTH_FIRST_PATTERN), month_first))
