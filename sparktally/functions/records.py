"""Positional fields of space-separated access-log records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_fields_schema(fields: int = 5) -> str:
    """Positional layout of a record: wider records keep their first fields, shorter ones get nulls."""
    return ", ".join(f"_c{i} string" for i in range(fields))


LOG_FIELDS_SCHEMA = log_fields_schema()

# Spark's CSV parser with a space separator: double quotes group a field that
# holds spaces, and two spaces in a row make an empty (null) field.
LOG_FIELDS_OPTIONS = {"sep": " ", "quote": '"', "mode": "PERMISSIVE"}

# Record time: 'YYYY-MM-DDTHH:MM:SS', optionally followed by '+00:00'.
LOG_TIME_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(\+00:00)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c: str | Column) -> Column:
    """Remove one trailing carriage return, which belongs to the line end."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def holds_record(c: str | Column) -> Column:
    """Whether a line holds more than spaces and control characters, that is, any character above U+0020."""
    return _col(c).rlike(r"[^\x00-\x20]")


def log_fields(c: str | Column, fields: int = 5) -> Column:
    """Struct of the first positional fields, parsed by Spark's CSV reader."""
    return F.from_csv(_col(c), log_fields_schema(fields), LOG_FIELDS_OPTIONS)


def status_field(c: str | Column) -> Column:
    """The seventh positional field of a log line, the HTTP status; null where the line is shorter."""
    return log_fields(c, 7)["_c6"]


def status_class(status: str | Column) -> Column:
    """``1xx`` to ``5xx``, or null if the status is missing or anything but three digits of these classes."""
    return F.when(_col(status).rlike(r"\A[1-5][0-9]{2}\z"), F.concat(F.left(_col(status), F.lit(1)), F.lit("xx")))


def client_address(field: str | Column) -> Column:
    """The client field up to, not including, its first tab."""
    return F.substring_index(_col(field), "\t", 1)


def parse_log_time(c: str | Column) -> Column:
    """Record time as ``timestamp_ntz``; null when it does not match the layout."""
    body = F.regexp_extract(_col(c), LOG_TIME_PATTERN, 1)
    return F.when(body != "", body.try_cast("timestamp_ntz"))


def clock_hour(time: str | Column) -> Column:
    """Start of the hour that a ``timestamp_ntz`` names; no time zone takes part, unlike in ``date_trunc``."""
    whole = _col(time)
    return whole - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(whole), F.date_part(F.lit("SECOND"), whole))
