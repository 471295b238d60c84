"""The column-level date parse rule.

A text value parses when, trimmed, it is a real calendar date written

* ISO: ``yyyy-MM-dd``, optionally followed by a space or ``T`` and
  ``HH:mm[:ss[.fraction]]``, or
* slashed: ``dd/MM/yyyy`` optionally followed by ``HH:mm[:ss]``, always day
  first.

Anything else (``01/13/2024``, ``31/02/2021``, ``00/00/0000``, ``unknown``, blank) is null.
The result is a ``timestamp_ntz``.  Calendar validity is checked by
``try_cast`` to ``timestamp_ntz`` of a canonical ISO string, so the whole
rule stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?$"
SLASH_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})(?: (\d{2}):(\d{2})(?::(\d{2}))?)?$"
# A value "looks ISO" for the column mode when it starts with dddd-dd-dd.
ISO_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}"

PARSE_MODE_EMPTY = "empty"
PARSE_MODE_NATIVE = "native"
PARSE_MODE_ISO = "ISO/default"
PARSE_MODE_DAYFIRST = "dayfirst=True"
ISO_MODE_SHARE = 0.8


def parse_text_date(c: Column) -> Column:
    """Parse a text column by the rule above; failures give null."""
    t = F.trim(c)
    iso = F.when(
        t.rlike(ISO_PATTERN),
        F.regexp_replace(t, "T", " ").try_cast(T.TimestampNTZType()),
    )
    # The slashed date is rewritten to ISO order; a trailing HH:mm[:ss] stays as it is.
    day_first = F.regexp_replace(t, r"^(\d{2})/(\d{2})/(\d{4})", "$3-$2-$1").try_cast(T.TimestampNTZType())
    slashed = F.when(t.rlike(SLASH_PATTERN), day_first)
    return F.coalesce(iso, slashed)


def as_instant(c: Column, dtype: T.DataType) -> Column:
    """Date-like column as ``timestamp_ntz``: native types cast, text parsed."""
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, (T.DateType, T.TimestampType)):
        return c.cast(T.TimestampNTZType())
    return parse_text_date(c.cast("string"))


def iso_prefix(c: Column) -> Column:
    """True when the trimmed text starts like an ISO date (drives the mode label)."""
    return F.trim(c.cast("string")).rlike(ISO_PREFIX_PATTERN)


def parse_mode(populated: Column, iso_n: Column, native: bool) -> Column:
    """Column-level mode label from the populated count and the ISO-looking count."""
    if native:
        return F.when(populated == 0, F.lit(PARSE_MODE_EMPTY)).otherwise(F.lit(PARSE_MODE_NATIVE))
    return (
        F.when(populated == 0, F.lit(PARSE_MODE_EMPTY))
        .when(iso_n >= F.lit(ISO_MODE_SHARE) * populated, F.lit(PARSE_MODE_ISO))
        .otherwise(F.lit(PARSE_MODE_DAYFIRST))
    )


def days_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional days for timestamp_ntz instants."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000.0)


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in fractional minutes for timestamp_ntz instants."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)
