"""Running totals and next values in ordered groups of any size.

A window over a whole group sorts it in one task. Here a group is cut into
blocks along its order; windows run inside the blocks, and a small table with
one row per block carries totals forward and first values back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_order(rows: DataFrame, group: list[str], block: str, order: list[str],
             before: dict[str, Column] | None = None, following: dict[str, Column] | None = None) -> DataFrame:
    """``rows`` with sums over earlier rows and values of the next row of their group.

    ``group`` and ``block`` are columns without nulls; ``block`` must not
    decrease along ``order``. ``before`` names the sums, 0 in a group's first
    row; ``following`` names the values to take from the next row, null in the
    last. The largest set of rows that one task sorts is a block.
    """
    before, following = before or {}, following or {}
    inside = Window.partitionBy(*group, block).orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    valued = rows.select(
        "*",
        *[F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias(f"__sum_{name}") for name, value in before.items()],
        *[F.struct(value.alias("value")).alias(f"__own_{name}") for name, value in following.items()],
    )
    valued = valued.select("*", *[F.lead(f"__own_{name}").over(inside).alias(f"__next_{name}") for name in following])
    totals = rows.groupBy(*group, block).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(value).alias(f"__all_{name}") for name, value in before.items()],
        *[F.min_by(F.struct(value.alias("value")), F.struct(*order)).alias(f"__first_{name}") for name, value in following.items()],
    )
    blocks = Window.partitionBy(*group).orderBy(block)
    carried = totals.select(
        *group, block,
        *[F.coalesce(F.sum(f"__all_{name}").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"__carry_{name}") for name in before],
        *[F.lead(f"__first_{name}").over(blocks).alias(f"__after_{name}") for name in following],
    )
    return valued.join(carried, [*group, block]).select(
        *rows.columns,
        *[(F.col(f"__sum_{name}") + F.col(f"__carry_{name}")).alias(name) for name in before],
        *[F.coalesce(f"__next_{name}", f"__after_{name}")["value"].alias(name) for name in following],
    )
