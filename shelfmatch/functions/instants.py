"""Parse and format announcement timestamps independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    timestamp_millis,
    to_csv,
    unix_millis,
    when,
)

from shelfmatch.functions.columns import ColumnOrName

_HOUR = r"(?:[01]\d|2[0-3])"
# Capture groups: local datetime, offset sign, offset hours, offset minutes.
_TIMESTAMP_PATTERN = rf"\A(\d{{4}}-\d\d-\d\dT{_HOUR}:[0-5]\d:[0-5]\d\.\d{{3}})(?:Z|([+-])({_HOUR}):?([0-5]\d))\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``2020-01-31T19:00:00.000`` plus ``Z``, ``-05:00`` or ``-0500``; null otherwise."""
    local_datetime, sign, hours, minutes = (
        regexp_extract(text, _TIMESTAMP_PATTERN, group) for group in (1, 2, 3, 4)
    )
    offset_minutes = coalesce(
        hours.try_cast("int") * 60 + minutes.try_cast("int"), lit(0)
    )
    offset_millis = offset_minutes * when(sign == "-", -60_000).otherwise(60_000)
    local_as_utc = concat(local_datetime, lit("Z")).try_cast("timestamp")
    return timestamp_millis(unix_millis(local_as_utc) - offset_millis)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """The instant in UTC, shaped like ``2020-02-01T00:00:00.000+0000``."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSZ"}
    return when(isnotnull(timestamp), to_csv(struct(timestamp), options))
