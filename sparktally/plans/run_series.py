"""Reports on runs over time and against each other, over ``run_log``, ``access_lines`` and ``timing_samples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.operators import run_series as RS
from sparktally.operators.logs import txt_files_only
from sparktally.operators.runs import latest_per_key, tracked_run_records
from sparktally.operators.speedups import speedup_ranges as ranges
from sparktally.operators.timings import clean_samples
from sparktally.plans.common import load
from sparktally.plans.runs import TRACKED_RUNS_CTE


def _latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(tracked_run_records(load(spark, data_dir, "run_log")))


def runs_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tuning runs were going on at the same time, over all campaigns."""
    return RS.runs_in_progress(_latest_runs(spark, data_dir))


def run_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the default configuration's run time on an input directory changed for good."""
    return RS.run_time_shifts(_latest_runs(spark, data_dir), configuration_id=1)


def cheap_reliable_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configurations that no other one of their scenario beats on run time, failure rate and number of runs together."""
    return RS.cheap_reliable_configs(_latest_runs(spark, data_dir))


def config_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that each configuration's successful runs processed per second."""
    return RS.config_throughput(_latest_runs(spark, data_dir), txt_files_only(load(spark, data_dir, "access_lines")))


def speedup_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configuration's speed-up over its study's default, with a 95% range."""
    return ranges(clean_samples(load(spark, data_dir, "timing_samples")))


# DuckDB statements that restate what the queries above return, over the
# input tables registered as views under their names. Tests compare each query
# with its statement.

RUNS_IN_PROGRESS_SQL = TRACKED_RUNS_CTE + """
, changes AS (
    SELECT moment, sum(change) AS change FROM (
        SELECT begin_ts AS moment, 1 AS change FROM runs WHERE end_ts > begin_ts
        UNION ALL SELECT end_ts, -1 FROM runs WHERE end_ts > begin_ts)
    GROUP BY moment HAVING sum(change) <> 0
)
SELECT * FROM (
    SELECT moment AS period_start, lead(moment) OVER (ORDER BY moment) AS period_end, CAST(sum(change) OVER (ORDER BY moment) AS BIGINT) AS running
    FROM changes)
WHERE running > 0
"""

RUN_TIME_SHIFTS_SQL = TRACKED_RUNS_CTE + """
, series AS (
    SELECT scenario, instance, begin_ts, cost,
           row_number() OVER w AS i, count(*) OVER (PARTITION BY scenario, instance) AS n
    FROM runs WHERE execution_status AND configuration_id = 1
    WINDOW w AS (PARTITION BY scenario, instance ORDER BY begin_ts, campaign, instance_id)
), splits AS (
    SELECT b.scenario, b.instance, b.begin_ts AS split_at, b.i, b.n,
           avg(a.cost) FILTER (a.i < b.i) AS mean_before, avg(a.cost) FILTER (a.i >= b.i) AS mean_after,
           var_pop(a.cost) FILTER (a.i < b.i) * (b.i - 1) + var_pop(a.cost) FILTER (a.i >= b.i) * (b.n - b.i + 1) AS w,
           var_pop(a.cost) * b.n AS t
    FROM series b JOIN series a ON a.scenario = b.scenario AND a.instance IS NOT DISTINCT FROM b.instance
    WHERE b.i > 5 AND b.n - b.i + 1 >= 5
    GROUP BY b.scenario, b.instance, b.begin_ts, b.i, b.n
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario, instance ORDER BY round(w, 6), i) AS pick FROM splits)
    WHERE pick = 1
)
SELECT s.scenario, s.instance, CAST(s.n AS BIGINT) AS runs, split_at, mean_before, mean_after,
       t > w AND (b.n - 2) * (t - w) >= 16 * w AS shifted
FROM (SELECT DISTINCT scenario, instance, n FROM series) s
LEFT JOIN best b ON b.scenario = s.scenario AND b.instance IS NOT DISTINCT FROM s.instance
"""

CHEAP_RELIABLE_CONFIGS_SQL = TRACKED_RUNS_CTE + """
, configs AS (
    SELECT scenario, campaign, configuration_id, CAST(count(*) AS BIGINT) AS runs, avg(CASE WHEN ok THEN 0 ELSE 1 END) AS failure_rate,
           round(avg(seconds) FILTER (ok), 6) AS mean_seconds
    FROM runs GROUP BY scenario, campaign, configuration_id HAVING bool_or(ok)
)
SELECT * FROM configs c WHERE NOT EXISTS (
    SELECT 1 FROM configs o WHERE o.scenario = c.scenario
        AND o.mean_seconds <= c.mean_seconds AND o.failure_rate <= c.failure_rate AND o.runs >= c.runs
        AND (o.mean_seconds < c.mean_seconds OR o.failure_rate < c.failure_rate OR o.runs > c.runs))
"""

CONFIG_THROUGHPUT_SQL = TRACKED_RUNS_CTE + """
, sizes AS (SELECT instance, count(*) AS lines FROM access_lines WHERE ends_with(file_name, '.txt') GROUP BY instance)
SELECT campaign, configuration_id, CAST(count(*) AS BIGINT) AS runs, CAST(sum(lines) AS BIGINT) AS lines_read, sum(cost) AS seconds,
       CASE WHEN sum(cost) > 0 THEN sum(lines) / sum(cost) END AS lines_per_second
FROM runs JOIN sizes USING (instance) WHERE execution_status GROUP BY campaign, configuration_id
"""
