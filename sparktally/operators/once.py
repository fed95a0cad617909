"""Evaluate costly per-row expressions once, even when rows are filtered on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluated_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``keep`` columns plus ``exprs``, computed inside a generator.

    Later filters on these columns stay above the generator instead of being
    pushed beneath it with the expressions copied in, so each expression is
    evaluated once per row however the result is filtered.
    """
    row = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(row)))


def with_non_null(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``keep`` columns plus ``exprs``, for the rows where no expression is null.

    The expressions are computed once per row by ``evaluated_once``; the null
    check stays above the generator, where it reads the computed values.
    """
    complete = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in exprs])
    return evaluated_once(df, keep, **exprs).where(complete)
