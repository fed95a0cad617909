"""Runs over time and against each other: concurrency, lasting shifts, throughput, and configurations worth choosing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.records import clock_hour
from sparktally.operators.in_order import in_order
from sparktally.operators.runs import failed, with_cost

LEAST_PART = 5
LEAST_SHIFT = 16


def runs_in_progress(runs_df: DataFrame) -> DataFrame:
    """Longest periods with the same number of runs in progress: ``(period_start, period_end, running)``.

    A run is in progress from its begin up to, not including, its end. Begins
    count 1 and ends -1; moments at which these cancel out change nothing. The
    sums are carried from hour to hour, so no task holds more than an hour.
    """
    timed = runs_df.where(F.col("end_ts") > F.col("begin_ts"))
    ends = F.array(
        F.struct(F.col("begin_ts").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end_ts").alias("at"), F.lit(-1).alias("change"))
    )
    changes = timed.select(F.inline(ends)).groupBy("at").agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    moments = changes.withColumn("hour", clock_hour("at"))
    counted = in_order(moments, [], "hour", ["at"], before={"earlier": F.col("change")}, following={"period_end": F.col("at")})
    running = (F.col("earlier") + F.col("change")).cast("bigint")
    return counted.select(F.col("at").alias("period_start"), "period_end", running.alias("running")).where(F.col("running") > 0)


def run_time_shifts(runs_df: DataFrame, configuration_id: int = 1, least: int = LEAST_PART, strength: float = LEAST_SHIFT) -> DataFrame:
    """Whether a configuration's run time on an instance changed for good, and when.

    A series holds one scenario's successful runs on one instance name, null
    included, in order of begin. It is split where the squared differences to
    the means of both parts are least, each part having ``least`` runs; of
    equal splits the earliest counts. ``shifted`` says whether the split
    explains ``strength`` times as much as is left per run.

    Output ``(scenario, instance, runs, split_at, mean_before, mean_after,
    shifted)``, with nulls after ``runs`` for series too short to split. All
    sums come from running totals, carried from day to day.
    """
    timed = with_cost(runs_df).where(F.col("execution_status") & (F.col("configuration_id") == configuration_id))
    runs = timed.select(F.struct("scenario", "instance").alias("series"), "begin_ts", "campaign", "instance_id", "cost", F.to_date("begin_ts").alias("day"))
    means = runs.groupBy("series").agg(F.count(F.lit(1)).alias("runs"), F.avg("cost").alias("mean"))
    # Costs are taken from their mean, so that the squares stay small and exact for constant series.
    centred = runs.join(means, "series").withColumn("off", F.col("cost") - F.col("mean"))
    whole = centred.groupBy("series", "runs", "mean").agg(F.sum("off").alias("sum"), F.sum(F.col("off") * F.col("off")).alias("squares"))
    placed = in_order(centred, ["series"], "day", ["begin_ts", "campaign", "instance_id"], before={"n": F.lit(1), "part": F.col("off")})
    splits = placed.where((F.col("n") >= least) & (F.col("runs") - F.col("n") >= least)).join(whole.select("series", "sum"), "series")
    rest = F.col("runs") - F.col("n")
    explained = F.col("part") * F.col("part") / F.col("n") + (F.col("sum") - F.col("part")) * (F.col("sum") - F.col("part")) / rest
    # Rounding errors must not decide between equal splits.
    order = F.struct(F.round(explained, 6), -F.col("n"))
    best = splits.groupBy("series").agg(F.max_by(F.struct("begin_ts", "n", "part", explained.alias("explained")), order).alias("best"))
    total = F.col("squares") - F.col("sum") * F.col("sum") / F.col("runs")
    gain = F.col("best.explained") - F.col("sum") * F.col("sum") / F.col("runs")
    left = F.greatest(total - gain, F.lit(0.0))
    shifted = (gain > 1e-9) & ((F.col("runs") - 2) * gain >= strength * left)
    return whole.join(best, "series", "left").select(
        "series.*", "runs", F.col("best.begin_ts").alias("split_at"),
        (F.col("mean") + F.col("best.part") / F.col("best.n")).alias("mean_before"),
        (F.col("mean") + (F.col("sum") - F.col("best.part")) / (F.col("runs") - F.col("best.n"))).alias("mean_after"),
        shifted.alias("shifted"),
    )


def not_beaten(configs: pd.DataFrame) -> pd.DataFrame:
    """Rows that no other row of the same scenario beats on seconds, failures and number of runs together.

    Rows are taken from the fastest on. One that is no faster than those kept
    so far is beaten if one of them fails no more often and has as many runs;
    equal rows don't beat each other.
    """
    measures = configs[["mean_seconds", "failure_rate", "runs"]].to_numpy(float) * [1, 1, -1]
    order = np.lexsort((measures[:, 2], measures[:, 1], measures[:, 0]))
    kept, rows = np.empty((0, 3)), []
    for row in order:
        own = measures[row]
        worse = (kept <= own).all(axis=1) & (kept < own).any(axis=1)
        if not worse.any():
            rows.append(row)
            if not len(kept) or (kept[-1] != own).any():
                kept = np.vstack([kept, own])
    return configs.iloc[rows]


def cheap_reliable_configs(runs_df: DataFrame) -> DataFrame:
    """Each scenario's configurations that no other one beats on run time, failure rate and number of runs.

    Output ``(scenario, campaign, configuration_id, runs, failure_rate,
    mean_seconds)``. Every task first keeps the unbeaten ones of its own rows,
    which are few; a scenario's final comparison holds only those.
    """
    per_config = with_cost(runs_df).groupBy("scenario", "campaign", "configuration_id").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(failed().cast("int")).alias("failure_rate"),
        F.round(F.avg(F.when(~failed(), F.col("seconds"))), 6).alias("mean_seconds"),
    ).where(F.col("mean_seconds").isNotNull())

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (not_beaten(group) for _, group in batch.groupby("scenario"))

    fronts = per_config.mapInPandas(local, per_config.schema)
    return fronts.groupBy("scenario").applyInPandas(not_beaten, per_config.schema)


def config_throughput(runs_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Log lines per second of each configuration's successful runs.

    ``lines`` are those a run reads, by ``instance``; runs on an instance
    without lines are left out. Output ``(campaign, configuration_id, runs,
    lines_read, seconds, lines_per_second)``.
    """
    sizes = lines.groupBy("instance").agg(F.count(F.lit(1)).alias("lines"))
    read = with_cost(runs_df).where("execution_status").join(sizes, "instance")
    totals = read.groupBy("campaign", "configuration_id").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("lines").alias("lines_read"), F.sum("cost").alias("seconds")
    )
    return totals.withColumn("lines_per_second", F.when(F.col("seconds") > 0, F.col("lines_read") / F.col("seconds")))
