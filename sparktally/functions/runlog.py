"""Parsing run records written as JSON Lines by the settings tuner.

Ids and the total are quoted in the log, so they are read as text and cast;
parameter values are kept as the text they were written with (numbers as
written, booleans ``true``/``false``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparktally.functions.numbers import decimal_value, integer_text_value

CORRUPT = "_corrupt_record"

# Explicit read schema of one run record. Scalars are read as text, so that quoted
# numbers survive; ids are read with their JSON type, which must be text.
RUN_RECORD_SCHEMA = (
    "instance string, instance_id variant, configuration_id variant, "
    "parameters map<string,string>, begin string, end string, total string, "
    "execution_status string"
)

RUN_RECORD_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

# Stands for an id that is not written as a JSON string; no integer, so it fails the check of ids.
NOT_QUOTED = "not quoted"

# Timestamps as the tuner writes them: no fraction when the microseconds are 0.
RUN_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Cost the tuner assigns to a failed run, in seconds.
FAILED_RUN_COST = 100_000_000.0

# Bookkeeping entries of the parameter object that are not settings.
BOOKKEEPING_PARAMS = ["instanceId", "instance", "configId", "seed"]

# The day of a run is taken on a clock set this many hours back.
RUN_DAY_OFFSET_HOURS = 3


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_run_record(c: str | Column) -> Column:
    """Struct of a run line that is one JSON object, else null.

    The line is parsed as the only element of a list inside an outer object
    with a field behind it. The list has one element and the field is reached
    only if the line holds one whole value and nothing after it. An id counts
    as read only if it is written as a JSON string, or null.
    """
    outer = F.concat(F.lit('{"record":['), _col(c), F.lit('],"end":1}'))
    schema = f"record array<struct<{RUN_RECORD_SCHEMA}>>, end int, {CORRUPT} string"
    parsed = F.from_json(outer, schema, RUN_RECORD_OPTIONS)

    def id_text(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string")).when(kind != "VOID", F.lit(NOT_QUOTED))

    def checked(whole: Column) -> Column:
        record = F.get(whole["record"], F.lit(0))
        status = F.lower(record["execution_status"])
        typed = record.withField("execution_status", F.when(status == "true", True).when(status == "false", False))
        for name in ("instance_id", "configuration_id"):
            typed = typed.withField(name, id_text(record[name]))
        return F.when((whole["end"] == 1) & (F.size(whole["record"]) == 1) & whole[CORRUPT].isNull(), typed)

    return F.get(F.transform(F.array(parsed), checked), 0)


def run_time(c: str | Column) -> Column:
    """``timestamp_ntz`` of 'YYYY-MM-DD HH:MM:SS[.ffffff]' text, else null."""
    text = _col(c)
    return F.when(text.rlike(RUN_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def run_id_value(c: str | Column) -> Column:
    """bigint of an id written as integer text, else null."""
    return integer_text_value(c)


def total_value(c: str | Column) -> Column:
    """Recorded total seconds as double, else null."""
    return decimal_value(c)


def elapsed_seconds(begin: str | Column, end: str | Column) -> Column:
    """End minus begin in seconds, exact to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", _col(begin), _col(end))
    return micros / F.lit(1_000_000.0)


def run_cost(status: str | Column, begin: str | Column, end: str | Column,
             penalty: float = FAILED_RUN_COST) -> Column:
    """Elapsed seconds for a successful run, a fixed penalty otherwise."""
    return F.when(_col(status), elapsed_seconds(begin, end)).otherwise(F.lit(penalty))


def run_date(begin: str | Column, offset_hours: int = RUN_DAY_OFFSET_HOURS) -> Column:
    """Calendar date of ``begin`` on a clock set ``offset_hours`` back."""
    shifted = _col(begin) - F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return F.to_date(shifted)
