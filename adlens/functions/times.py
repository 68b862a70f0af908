"""Event times, which the log holds as text.

A time is valid when it reads ``yyyy-MM-dd HH:mm:ss`` and exists; ``/`` may
stand for ``-``. Anything else counts as no time. Times have no zone, so no
session setting changes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_time(name: str = "requestdate") -> Column:
    """The valid time in column ``name``, written with ``-``; else NULL. Such texts sort by time."""
    text = f"translate(`{name}`, '/', '-')"
    return F.expr(f"CASE WHEN {text} rlike r'{_SHAPE}' AND try_cast({text} AS TIMESTAMP_NTZ) IS NOT NULL THEN {text} END")


def event_day(name: str = "requestdate") -> Column:
    """The date of the valid time in column ``name``, else NULL."""
    return F.to_date(F.substring(event_time(name), 1, 10))


def seconds(time: str) -> Column:
    """Seconds from 1970 on of a valid time in column ``time``."""
    return F.expr(f"unix_date(CAST(substr(`{time}`, 1, 10) AS DATE)) * 86400L + int(substr(`{time}`, 12, 2)) * 3600 "
                  f"+ int(substr(`{time}`, 15, 2)) * 60 + int(substr(`{time}`, 18, 2))")


def time_text(name: str) -> Column:
    """The time that lies so many seconds after 1970 began, as text."""
    return F.expr(f"CAST(timestampadd(SECOND, `{name}`, TIMESTAMP_NTZ'1970-01-01 00:00:00') AS STRING)")
