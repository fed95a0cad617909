"""Parsing numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_value(c: str | Column) -> Column:
    """Value of a decimal number written as text; null when it is not one."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def comma_decimal_value(c: str | Column) -> Column:
    """Value of space-padded text where one comma may stand for the decimal point.

    ``' 175,5 '`` gives 175.5; text with a comma and a point, two commas or
    anything else that is not a decimal number gives null.
    """
    text = F.trim(_col(c))
    one_comma = (F.length(text) - F.length(F.replace(text, F.lit(","), F.lit(""))) == 1) & ~text.contains(".")
    normal = F.when(one_comma, F.replace(text, F.lit(","), F.lit("."))).otherwise(text)
    return decimal_value(normal)


def integer_text_value(c: str | Column) -> Column:
    """bigint of text that is an optional minus and digits; null otherwise."""
    text = _col(c)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
