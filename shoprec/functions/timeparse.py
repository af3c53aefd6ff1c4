"""Parsing log times without depending on the session time zone.

Access logs write ``[dd/MMM/yyyy:HH:mm:ss +hhmm]`` (English month); the CSV
action log writes ``dd/MMM/yyyy:HH:mm:ss`` or ``yyyy-MM-dd`` with no zone.

Every text is parsed with an explicit offset in the text itself, so the
session zone never shifts a value: zone-free clock times are read as if
at ``+0000`` and turned into ``timestamp_ntz`` by adding their epoch seconds
to the NTZ epoch.  Spark's parser is strict, so an impossible date (31 Feb,
hour 24, month 13) gives NULL.  Each parse is one compact expression, which
keeps whole-stage code generation small even after filters are pushed
through it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access-log clock and offset as written: tokens 3 and 4 joined by a space.
ACCESS_TIME_FORMAT = "'['dd/MMM/yyyy:HH:mm:ss Z']'"
# Action-log clock time and ISO date; both are read with ' +0000' appended.
CLOCK_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
DATE_FORMAT = "yyyy-MM-dd Z"

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as the UTC wall-clock time, zone-free."""
    return F.timestamp_add("SECOND", seconds, F.expr(_NTZ_EPOCH))


def _as_utc_clock(text: Column, fmt: str) -> Column:
    return epoch_to_ntz(F.unix_seconds(F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt))))


def access_time(clock_token: Column, offset_token: Column) -> Column:
    """UTC instant of '[dd/MMM/yyyy:HH:mm:ss' '+hhmm]'; NULL if either part is unreadable."""
    return F.try_to_timestamp(F.concat_ws(" ", clock_token, offset_token), F.lit(ACCESS_TIME_FORMAT))


def access_local_time(clock_token: Column, offset_token: Column) -> Column:
    """The written clock time of an access-log line, without its offset."""
    as_utc = F.concat_ws(" ", clock_token, F.regexp_replace(offset_token, r"^[+-]\d{4}\]\z", "+0000]"))
    return epoch_to_ntz(F.unix_seconds(F.try_to_timestamp(as_utc, F.lit(ACCESS_TIME_FORMAT))))


def clf_local_time(text: Column) -> Column:
    """'dd/MMM/yyyy:HH:mm:ss' as a zone-free clock time (timestamp_ntz)."""
    return _as_utc_clock(text, CLOCK_FORMAT)


def iso_date_midnight(text: Column) -> Column:
    """'yyyy-MM-dd' as midnight of that day (timestamp_ntz)."""
    return _as_utc_clock(text, DATE_FORMAT)


def action_log_time(text: Column) -> Column:
    """CSV action-log time: the access-log clock format, else an ISO date."""
    return F.coalesce(clf_local_time(text), iso_date_midnight(text))


def utc_hour_start(ts: Column) -> Column:
    """Instant truncated to its UTC hour, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def ntz_date(ts: Column) -> Column:
    """Calendar date of a zone-free clock time."""
    return F.to_date(ts)
