"""Ranges for speed-ups, by drawing the timed runs anew many times."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from sparktally.operators.once import evaluated_once
from sparktally.operators.timings import GROUP, compare_to_default

DRAWS = 2000
BLOCK_VALUES = 1000
LEAST_SAMPLES = 6
RANGE = (0.025, 0.975)


@F.arrow_udf(ArrayType(DoubleType()))
def drawn_sums(key: pa.Array, block: pa.Array, shares: pa.Array, seconds: pa.Array, copies: pa.Array) -> pa.Array:
    """Sums of a block's values in each draw of a whole group.

    A group is drawn in two steps: how many samples each block gives, then
    which of its values. All blocks repeat the first step with the same seed,
    so that together they give as many samples as the group has.
    """
    rows = []
    for name, place, sizes, values, counts in zip(*(column.to_pylist() for column in (key, block, shares, seconds, copies)), strict=True):
        seed = zlib.crc32(name.encode())
        sizes, counts = np.array(sizes), np.array(counts)
        given = np.random.default_rng(seed).multinomial(sizes.sum(), sizes / sizes.sum(), DRAWS)[:, place]
        drawn = np.random.default_rng([seed, place]).multinomial(given, counts / counts.sum())
        rows.append(drawn @ np.array(values))
    return pa.array(rows, pa.list_(pa.float64()))


def drawn_totals(samples: DataFrame) -> DataFrame:
    """``(study, scenario, config, n, lowest, totals)``: the sum of the samples in each of ``DRAWS`` draws with replacement.

    Equal samples are counted first, and a group with many different values is
    drawn in blocks of about ``BLOCK_VALUES``.
    """
    values = samples.groupBy(*GROUP, "seconds").agg(F.count(F.lit(1)).alias("copies"))
    sizes = values.groupBy(*GROUP).agg(
        F.sum("copies").alias("n"), F.min("seconds").alias("lowest"), F.ceil(F.count(F.lit(1)) / BLOCK_VALUES).alias("parts")
    )
    dealt = values.join(sizes.hint("merge"), GROUP).withColumn("hash", F.pmod(F.xxhash64("seconds"), "parts"))
    blocks = dealt.groupBy(*GROUP, "n", "lowest", "hash").agg(
        F.sum("copies").alias("own"), F.sort_array(F.collect_list(F.struct("seconds", "copies"))).alias("values")
    )
    shares = blocks.groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct("hash", "own"))).alias("shares"))
    placed = blocks.join(shares.hint("merge"), GROUP).withColumn("block", F.array_position("shares", F.struct("hash", "own")).cast("int") - 1)
    name = F.to_json(F.array(*GROUP))
    sums = drawn_sums(name, "block", F.col("shares.own"), F.col("values.seconds"), F.col("values.copies"))
    parts = placed.select(*GROUP, "n", "lowest", "block", sums.alias("sums"))

    def added(frame: DataFrame, *keys) -> DataFrame:
        """Sums of the blocks of each key, always added up in the same order."""
        listed = frame.groupBy(*GROUP, "n", "lowest", *keys).agg(F.sort_array(F.collect_list(F.struct("block", "sums"))).alias("parts"))
        nothing = F.array_repeat(F.lit(0.0), DRAWS)
        total = F.reduce("parts.sums", nothing, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
        return listed.select(*GROUP, "n", "lowest", F.element_at("parts.block", 1).alias("block"), total.alias("sums"))

    # Two steps, so that no task adds up more than a thousand blocks of a group at once.
    return added(added(parts, F.floor(F.col("block") / 1000))).select(*GROUP, "n", "lowest", F.col("sums").alias("totals"))


def speedup_ranges(samples: DataFrame, baseline: str = "Default") -> DataFrame:
    """Each configuration's speed-up over the baseline with a 95% range: ``(study, scenario, config, speedup, low, high)``.

    The range holds the middle 95% of the speed-ups found when the samples of
    both are drawn anew with replacement. It is null with fewer than six
    samples on either side; with a sample of 0 or less, the speed-up is null
    too. Seeds come from the group's name, so a rerun gives the same range.
    """
    drawn = drawn_totals(samples)
    base = drawn.where(F.col("config") == baseline).select(
        "study", "scenario", F.col("n").alias("base_n"), F.col("lowest").alias("base_lowest"), F.col("totals").alias("base_totals")
    )
    # A group's draws take 16 kB, far more than Spark expects: without the hint it would send all of them to every executor.
    pairs = drawn.where(F.col("config") != baseline).join(base.hint("merge"), ["study", "scenario"])
    ratios = F.array_sort(F.zip_with("base_totals", "totals", lambda a, b: a / b * F.col("n") / F.col("base_n")))
    timed = (F.col("lowest") > 0) & (F.col("base_lowest") > 0)
    known = timed & (F.least("n", "base_n") >= LEAST_SAMPLES)
    ends = F.transform(F.array(*[F.lit(round(part * (DRAWS - 1))) for part in RANGE]), lambda place: F.get("ratios", place))
    ranges = evaluated_once(pairs, GROUP, timed=timed, ratios=F.when(known, ratios))
    ranges = evaluated_once(ranges, [*GROUP, "timed"], ends=ends)
    speedups = compare_to_default(samples, baseline).select(*GROUP, "speedup")
    return ranges.join(speedups.hint("merge"), GROUP).select(
        *GROUP, F.when(F.col("timed"), F.col("speedup")).alias("speedup"), F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high")
    )
