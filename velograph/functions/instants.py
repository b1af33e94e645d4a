"""Strict parsing of trip instants and zone-free time arithmetic.

Export files write instants as ``yyyy-MM-dd HH:mm:ss``, sometimes with a
fractional second. Only zero-padded, real dates and times parse; the fraction
is dropped from the instant itself. Everything here is zone-free
(``timestamp_ntz``), so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted instant text: zero-padded date and time, optional fractional second.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
FRACTION_PATTERN = r"\.([0-9]+)\z"

_EPOCH_TEXT = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """``timestamp_ntz`` of a strict instant text, fraction dropped; null if it does not parse."""
    text = _col(text)
    return F.when(text.rlike(INSTANT_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def epoch_millis(ts) -> Column:
    """Milliseconds from 1970-01-01 00:00:00 to a zone-free instant."""
    return F.timestamp_diff("MILLISECOND", F.lit(_EPOCH_TEXT).cast("timestamp_ntz"), _col(ts))


def parse_instant_millis(text) -> Column:
    """Epoch milliseconds of a strict instant text, its fraction truncated to milliseconds."""
    text = _col(text)
    whole = epoch_millis(parse_instant(text))
    digits = F.regexp_extract(text, FRACTION_PATTERN, 1)
    millis = F.when(digits == "", F.lit(0)).otherwise(F.rpad(F.substring(digits, 1, 3), 3, "0").cast("int"))
    return whole + millis


def hour_start(ts) -> Column:
    """The whole hour that a zone-free instant lies in, whatever the session's time zone."""
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))


def duration_seconds(start, end) -> Column:
    """``end - start`` in fractional seconds (may be zero or negative)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def duration_millis(start, end) -> Column:
    """``end - start`` in whole milliseconds, sub-millisecond parts truncated toward zero."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    # Remainder takes the dividend's sign, so this truncates toward zero exactly.
    return ((micros - micros % 1000) / 1000).cast("bigint")


def to_instant(value) -> Column:
    """A window bound as a ``timestamp_ntz`` literal; a date alone means its midnight."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else str(value)
    return F.lit(text).cast("timestamp_ntz")
