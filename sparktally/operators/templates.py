"""Layouts that log lines share, with the parts that vary turned into wildcards.

Numbers always vary, so each becomes ``#``. Lines are then cut at spaces. Lines with as many parts form a tree: the first part
leads to the second, and so on. Where more than ``MOST_VALUES`` different
values follow the same beginning, they become one wildcard, and what follows
them is put together.

Every task builds the tree of its own lines, a batch at a time, and keeps only
the templates; these are then put together in the same way. A place with too
many values in one task has too many in all of them, so the templates don't
depend on how the lines are dealt out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.records import strip_trailing_cr

MOST_VALUES = 12
WILDCARD = "<*>"
TEMPLATES = "parts array<string>, lines bigint, first_line bigint"


def merged_templates(rows: list[tuple[tuple, int, int]], most: int) -> list[tuple[tuple, int, int]]:
    """Templates of ``(parts, lines, first_line)`` rows, which may be templates themselves; None is a wildcard."""
    by_size = defaultdict(list)
    for row in rows:
        by_size[len(row[0])].append((row, ()))
    found, waiting = [], list(by_size.values())
    while waiting:
        group = waiting.pop()
        (parts, _, _), start = group[0]
        at = len(start)
        if at == len(parts):
            found.append((start, sum(row[1] for row, _ in group), min(row[2] for row, _ in group)))
            continue
        values = defaultdict(list)
        for row, _ in group:
            values[row[0][at]].append(row)
        if None in values or len(values) > most:
            waiting.append([(row, (*start, None)) for row, _ in group])
        else:
            waiting += [[(row, (*start, value)) for row in alike] for value, alike in values.items()]
    return found


def line_templates(lines: DataFrame, most: int = MOST_VALUES) -> DataFrame:
    """``(template, lines, first_line)`` of ``lines (line_id, line)``: each line belongs to one template.

    ``first_line`` is the smallest ``line_id`` of the template's lines, as an
    example. A blank line has a template of its own; a null line is left out.
    """
    def frame(rows: list[tuple[tuple, int, int]]) -> pd.DataFrame:
        return pd.DataFrame([(list(parts), n, first) for parts, n, first in rows], columns=["parts", "lines", "first_line"])

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = []
        for batch in batches:
            kept = merged_templates(kept + [(tuple(line.split(" ")), 1, name) for name, line in batch.itertuples(index=False)], most)
        yield frame(kept)

    def together(group: pd.DataFrame) -> pd.DataFrame:
        return frame(merged_templates([(tuple(parts), n, first) for parts, n, first in group.itertuples(index=False)], most))

    plain = F.regexp_replace(strip_trailing_cr("line"), "[0-9]+", "#")
    cut = lines.where("line is not null").select("line_id", plain.alias("line"))
    parts = cut.mapInPandas(own, TEMPLATES).groupBy("parts").agg(F.sum("lines").alias("lines"), F.min("first_line").alias("first_line"))
    whole = parts.groupBy(F.size("parts")).applyInPandas(together, TEMPLATES)
    text = F.array_join("parts", " ", WILDCARD)
    return whole.select(text.alias("template"), "lines", "first_line")
