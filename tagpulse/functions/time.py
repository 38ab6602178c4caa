"""Time parsing and the hourly keys derived from it.

All keys are computed on ``TIMESTAMP_NTZ`` wall-clock values so that they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The feed's creation-time layout, e.g. "Sun Feb 07 23:10:00 +0000 2027", minus the weekday,
# which Spark's parser does not accept; the weekday is checked by a pattern instead.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"
_WEEKDAY_PREFIX = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (.+)\z"



def parse_created_at(col: Column) -> Column:
    """Creation text to a timestamp; null for null text or any other layout."""
    rest = F.regexp_extract(col, _WEEKDAY_PREFIX, 1)
    return F.when(rest != "", F.try_to_timestamp(rest, F.lit(CREATED_AT_FORMAT)))


# Epoch milliseconds of 0001-01-01 and of the last millisecond of 9999-12-31: the timestamp range.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def utc_wall_clock(ms: Column) -> Column:
    """Epoch milliseconds to the UTC wall-clock time as ``TIMESTAMP_NTZ``; null outside the range."""
    in_range = ms.between(_MIN_MILLIS, _MAX_MILLIS)
    return F.when(in_range, F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


def header_millis(headers: Column, key: str = "timestamp") -> Column:
    """An epoch-millisecond value stored as text (or number) under ``key`` of a JSON header object."""
    raw = F.get_json_object(headers, f"$.{key}")
    return F.when(raw.rlike(r"^-?[0-9]+\z"), raw.try_cast("bigint"))


def datehour_from_millis(ms: Column, offset_hours: int = 1) -> Column:
    """``yyyyMMddHH`` of the instant shifted by ``offset_hours``, as an INT (UTC).

    Null where the key exceeds an INT (from the year 2148 on).
    """
    shifted = F.timestamp_add("HOUR", F.lit(offset_hours), utc_wall_clock(ms))
    return F.date_format(shifted, "yyyyMMddHH").try_cast("int")


def datehour_from_ts(ts: Column, offset_hours: int = 1) -> Column:
    return datehour_from_millis(F.unix_millis(ts), offset_hours)


def hour_path(ms: Column, zone: str = "Europe/Berlin") -> Column:
    """Local ``yyyy/MM/dd/HH`` folder of an epoch-millisecond instant in ``zone``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ms))
    return F.date_format(local, "yyyy/MM/dd/HH")


def _key_day(datehour: Column) -> Column:
    """The day of a ``yyyyMMddHH`` key; null for a malformed key (no error is raised)."""
    return F.try_to_date((datehour / 100).cast("int").cast("string"), "yyyyMMdd")


def _key_hour(datehour: Column) -> Column:
    hour = datehour % 100
    return F.when((hour >= 0) & (hour <= 23), hour)


def datehour_wall_clock(datehour: Column) -> Column:
    """A ``yyyyMMddHH`` key back to its hour as ``TIMESTAMP_NTZ``; null if malformed."""
    return F.timestamp_add("HOUR", _key_hour(datehour), _key_day(datehour).cast("timestamp_ntz"))


def epoch_hour(datehour: Column) -> Column:
    """Hours since the epoch of a ``yyyyMMddHH`` key, by date arithmetic (no time zone involved)."""
    return (F.unix_date(_key_day(datehour)).cast("long") * 24 + _key_hour(datehour)).cast("long")


def datehour_plus(datehour: Column, hours: int) -> Column:
    """The key ``hours`` later, across day, month and year ends."""
    later = F.timestamp_add("HOUR", F.lit(hours), datehour_wall_clock(datehour))
    return F.date_format(later, "yyyyMMddHH").try_cast("int")
