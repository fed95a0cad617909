"""Run-history jobs and reports over ``run_log``, ``param_domains`` and ``run_instances``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions import runlog as RL
from sparktally.operators import runs as RN
from sparktally.operators.runs import quarantined_lines
from sparktally.plans.common import load, output_path, workspace
from sparktally.sources.tables import read_table, table_append, table_overwrite

INGESTED_RUN_COLUMNS = [
    "id", "campaign", "scenario", "instance", "instance_id", "configuration_id", "parameters",
    "begin_timestamp", "end_timestamp", "total_time_seconds", "execution_status",
]

QUARANTINE_COLUMNS = ["campaign", "file_name", "line_no", "reason", "line"]


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RN.runs(load(spark, data_dir, "run_log"))


def _stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``_runs`` written once, for models that pass over them many times."""
    table = f"{workspace(spark, None)}.latest_runs"
    table_overwrite(_runs(spark, data_dir), table)
    return read_table(spark, table)


def _params(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "param_domains")


def run_log_ingest_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Parse the run log into typed runs with fresh ids, appended by run day.

    Invalid lines go to ``run_log_quarantine``; runs go to ``runs``, a table
    partitioned by ``run_date`` (begin on a clock set three hours back).
    Returns the stored runs.
    """
    db = workspace(spark, database)
    run_log = load(spark, data_dir, "run_log")
    table_append(quarantined_lines(run_log), f"{db}.run_log_quarantine")
    typed = RN.run_records(run_log).withColumn("run_date", RL.run_date("begin_timestamp"))
    table_append(typed, f"{db}.runs", partition_by=["run_date"])
    return spark.table(f"{db}.runs").select(*INGESTED_RUN_COLUMNS)


def daily_export_records(run_log: DataFrame) -> DataFrame:
    """Distinct records valid for the daily export, with their ``run_date``.

    Valid: one JSON object with parseable begin and end and a non-null
    instance id.
    """
    distinct = run_log.dropDuplicates(["campaign", "scenario", "line"])
    p = RN.parse_run_lines(distinct)
    ok = F.col("is_object") & F.col("begin_ts").isNotNull() & F.col("end_ts").isNotNull() & F.col(
        "instance_id_text"
    ).isNotNull()
    return p.where(ok).select("campaign", RL.run_date("begin_ts").alias("run_date"), "line")


def run_log_daily_export(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Write valid records back as JSON Lines, one folder per campaign and run day.

    Each record is written as its original JSON object, so keys and values
    stay exactly as logged. Returns the records per folder, read back from
    the written output.
    """
    db = workspace(spark, database)
    path = output_path(spark, db, "run_log_daily")
    records = daily_export_records(load(spark, data_dir, "run_log"))
    records = records.hint("rebalance", "campaign", "run_date")
    records.write.partitionBy("campaign", "run_date").mode("append").text(path)
    written = spark.read.schema("value string, campaign string, run_date date").text(path)
    return written.groupBy("campaign", "run_date").agg(F.count(F.lit(1)).alias("records"))


def quarantined_run_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log lines the ingest job sets aside, where they sit and why."""
    return quarantined_lines(load(spark, data_dir, "run_log"))


def run_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked run's cost: elapsed seconds for a success, the failure penalty otherwise."""
    return RN.run_costs(_runs(spark, data_dir))


def tracked_runs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked run with its day on a clock set three hours back."""
    return RN.tracked_runs_by_day(_runs(spark, data_dir))


def normalized_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's recorded settings as flag and value rows, bookkeeping entries and nulls left out."""
    return RN.normalize_run_params(_runs(spark, data_dir))


def effective_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's value for every tunable setting: recorded, or else the default."""
    return RN.effective_settings(_runs(spark, data_dir), _params(spark, data_dir))


def audit_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded settings that are unknown, of the wrong type or outside their domain."""
    return RN.audit_run_params(_runs(spark, data_dir), _params(spark, data_dir))


def top_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cheapest configurations of each campaign (mean over instances of the mean cost per instance)."""
    return RN.top_configs(_runs(spark, data_dir), 5)


def settings_of_top_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full effective settings of each campaign's five best configurations, ready to rerun."""
    return RN.settings_of_top_configs(_runs(spark, data_dir), _params(spark, data_dir), 5)


def config_instance_cost_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and mean cost of each configuration on each instance: the table a race compares."""
    return RN.config_instance_costs(_runs(spark, data_dir))


def config_instance_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances each configuration ran on and won (lowest mean cost), per campaign."""
    return RN.config_instance_wins(_runs(spark, data_dir))


def config_mean_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rank of each configuration over the instances it ran on, ties sharing their average position."""
    return RN.config_mean_ranks(_runs(spark, data_dir))


def best_config_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best configuration of each campaign as known at the end of each run day."""
    return RN.best_config_over_time(_runs(spark, data_dir))


def failure_rate_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, failures and failure share of each configuration per campaign."""
    return RN.failure_rate_by_config(_runs(spark, data_dir))


def runs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, failures and busy seconds per scenario and run day."""
    return RN.runs_per_day(_runs(spark, data_dir))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of vital figures per campaign: configurations, instances, runs, failures and time span."""
    return RN.campaign_summary(_runs(spark, data_dir))


def instance_split_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cost of each configuration on training versus test instances."""
    return RN.instance_split_costs(_runs(spark, data_dir), load(spark, data_dir, "run_instances"))


def cost_by_setting_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, failures and mean successful seconds per scenario, setting and effective value."""
    return RN.cost_by_setting_value(_runs(spark, data_dir), _params(spark, data_dir))


def run_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run's recorded total agrees with its timestamps and status."""
    return RN.run_total_check(_runs(spark, data_dir))


def tuning_gain_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much cheaper each campaign's best configuration is than its all-defaults configuration."""
    return RN.tuning_gain(_runs(spark, data_dir))


def approx_run_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful run seconds per scenario."""
    return RN.approx_run_time_quantiles(_runs(spark, data_dir))


# DuckDB statements that restate what the queries above return, over the
# input tables registered as views under their names. Tests compare each query
# with its statement.

TRACKED_RUNS_CTE = r"""
WITH objects AS (
    SELECT campaign, scenario, line,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
    FROM run_log
), fields AS (
    SELECT campaign, scenario, line,
           json_extract_string(obj, '$.instance') AS instance,
           json_extract_string(obj, '$.instance_id') AS iid,
           json_extract_string(obj, '$.configuration_id') AS cid,
           json_extract(obj, '$.parameters') AS params,
           json_extract_string(obj, '$.begin') AS b,
           json_extract_string(obj, '$.end') AS e,
           json_extract_string(obj, '$.total') AS t,
           TRY_CAST(json_extract_string(obj, '$.execution_status') AS BOOLEAN) AS execution_status
    FROM objects WHERE obj IS NOT NULL
), typed AS (
    SELECT campaign, scenario, line, instance, params, execution_status,
           CASE WHEN regexp_full_match(iid, '-?[0-9]+') THEN TRY_CAST(iid AS BIGINT) END AS instance_id,
           CASE WHEN regexp_full_match(cid, '-?[0-9]+') THEN TRY_CAST(cid AS BIGINT) END AS configuration_id,
           CASE WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(b AS TIMESTAMP) END AS begin_ts,
           CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(e AS TIMESTAMP) END AS end_ts,
           CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(t AS DOUBLE) END AS total
    FROM fields
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY campaign, instance_id, configuration_id
                                 ORDER BY end_ts DESC, line DESC) AS pick
    FROM typed
    WHERE instance_id IS NOT NULL AND configuration_id IS NOT NULL
      AND begin_ts IS NOT NULL AND end_ts IS NOT NULL AND total IS NOT NULL
), runs AS (
    SELECT *,
           CAST(epoch_us(end_ts) - epoch_us(begin_ts) AS DOUBLE) / 1000000.0 AS seconds,
           CASE WHEN execution_status THEN CAST(epoch_us(end_ts) - epoch_us(begin_ts) AS DOUBLE) / 1000000.0
                ELSE 100000000.0 END AS cost,
           CAST(begin_ts - INTERVAL 3 HOUR AS DATE) AS run_date,
           coalesce(execution_status, false) AS ok
    FROM ranked WHERE pick = 1
)
"""

_ENTRIES = """
, entries AS (
    SELECT campaign, instance_id, configuration_id, k AS flag,
           json_extract_string(params, '$."' || k || '"') AS value
    FROM (SELECT *, unnest(json_keys(params)) AS k FROM runs WHERE params IS NOT NULL)
), settings AS (
    SELECT campaign, instance_id, configuration_id, flag, value FROM entries
    WHERE value IS NOT NULL AND flag NOT IN ('instanceId', 'instance', 'configId', 'seed')
)
"""

_EFFECTIVE = """
, effective AS (
    SELECT r.campaign, r.instance_id, r.configuration_id, d.setting, d.flag,
           coalesce(json_extract_string(r.params, '$."' || d.flag || '"'), d.default_value) AS value,
           json_extract_string(r.params, '$."' || d.flag || '"') IS NULL AS is_default
    FROM runs r CROSS JOIN param_domains d
)
"""

_CONFIG_MEANS = """
, per_instance AS (
    SELECT campaign, configuration_id, instance, avg(cost) AS c, count(*) AS n, max(scenario) AS scenario
    FROM runs GROUP BY campaign, configuration_id, instance
), config_means AS (
    SELECT campaign, configuration_id, max(scenario) AS scenario, avg(c) AS mean_cost,
           CAST(sum(n) AS BIGINT) AS n_runs, CAST(count(*) AS BIGINT) AS n_instances
    FROM per_instance GROUP BY campaign, configuration_id
), ranked_configs AS (
    SELECT *, row_number() OVER (PARTITION BY campaign ORDER BY mean_cost, configuration_id) AS rank
    FROM config_means
)
"""

RUN_COSTS_SQL = TRACKED_RUNS_CTE + """
SELECT campaign, instance_id, configuration_id, scenario, instance, execution_status, cost FROM runs
"""

TRACKED_RUNS_BY_DAY_SQL = TRACKED_RUNS_CTE + """
SELECT campaign, instance_id, configuration_id, begin_ts AS begin_timestamp, run_date FROM runs
"""

NORMALIZED_RUN_PARAMS_SQL = TRACKED_RUNS_CTE + _ENTRIES + """
SELECT campaign, instance_id, configuration_id, flag,
       CASE WHEN flag = 'executorMemory' THEN regexp_replace(value, 'G*$', '') || 'G' ELSE value END AS value
FROM settings
"""

EFFECTIVE_SETTINGS_SQL = TRACKED_RUNS_CTE + _EFFECTIVE + "SELECT * FROM effective"

AUDIT_RUN_PARAMS_SQL = TRACKED_RUNS_CTE + _ENTRIES + r"""
, checked AS (
    SELECT s.*, d.kind, d.lo, d.hi, d.choices,
           CASE WHEN d.unit IS NOT NULL AND ends_with(s.value, d.unit)
                THEN left(s.value, length(s.value) - length(d.unit)) ELSE s.value END AS bare
    FROM settings s LEFT JOIN param_domains d USING (flag)
), classified_rows AS (
    SELECT campaign, instance_id, configuration_id, flag, value,
           CASE WHEN kind IS NULL THEN 'unknown'
                WHEN kind = 'integer' AND NOT regexp_full_match(bare, '-?[0-9]+') THEN 'bad_type'
                WHEN kind = 'integer' AND NOT (CAST(bare AS DOUBLE) BETWEEN lo AND hi) THEN 'out_of_domain'
                WHEN kind = 'real' AND NOT regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_type'
                WHEN kind = 'real' AND NOT (CAST(value AS DOUBLE) BETWEEN lo AND hi) THEN 'out_of_domain'
                WHEN kind = 'choice' AND NOT coalesce(list_contains(choices, value), false) THEN 'out_of_domain'
           END AS problem
    FROM checked
)
SELECT * FROM classified_rows WHERE problem IS NOT NULL
"""

TOP_CONFIGS_SQL = TRACKED_RUNS_CTE + _CONFIG_MEANS + """
SELECT campaign, scenario, configuration_id, mean_cost, n_runs, n_instances, CAST(rank AS INTEGER) AS rank
FROM ranked_configs WHERE rank <= 5
"""

SETTINGS_OF_TOP_CONFIGS_SQL = TRACKED_RUNS_CTE + _CONFIG_MEANS + """
, first_runs AS (
    SELECT campaign, configuration_id, arg_min(params, instance_id) AS params
    FROM runs GROUP BY campaign, configuration_id
)
SELECT t.campaign, t.configuration_id, CAST(t.rank AS INTEGER) AS rank, d.setting,
       coalesce(json_extract_string(f.params, '$."' || d.flag || '"'), d.default_value) AS value,
       json_extract_string(f.params, '$."' || d.flag || '"') IS NULL AS is_default
FROM ranked_configs t JOIN first_runs f USING (campaign, configuration_id) CROSS JOIN param_domains d
WHERE t.rank <= 5
"""

CONFIG_INSTANCE_COSTS_SQL = TRACKED_RUNS_CTE + """
SELECT campaign, configuration_id, instance, CAST(count(*) AS BIGINT) AS runs, avg(cost) AS mean_cost
FROM runs GROUP BY campaign, configuration_id, instance
"""

CONFIG_MEAN_RANKS_SQL = TRACKED_RUNS_CTE + """
, per_instance AS (
    SELECT campaign, instance, configuration_id, avg(cost) AS c FROM runs
    GROUP BY campaign, instance, configuration_id
), positions AS (
    -- A tie group spans positions lowest..highest; its members share the middle.
    SELECT campaign, configuration_id,
           (rank() OVER (PARTITION BY campaign, instance ORDER BY c)
            + count(*) OVER (PARTITION BY campaign, instance) + 1
            - rank() OVER (PARTITION BY campaign, instance ORDER BY c DESC)) / 2.0 AS position
    FROM per_instance
)
SELECT campaign, configuration_id, CAST(count(*) AS BIGINT) AS n_instances, avg(position) AS mean_rank
FROM positions GROUP BY campaign, configuration_id
"""

BEST_CONFIG_OVER_TIME_SQL = TRACKED_RUNS_CTE + """
, days AS (SELECT DISTINCT campaign, run_date AS day FROM runs
), upto AS (
    SELECT d.campaign, d.day, r.configuration_id, r.instance, r.cost
    FROM days d JOIN runs r ON r.campaign = d.campaign AND r.run_date <= d.day
), per_instance AS (
    SELECT campaign, day, configuration_id, instance, avg(cost) AS c FROM upto
    GROUP BY campaign, day, configuration_id, instance
), means AS (
    SELECT campaign, day, configuration_id, avg(c) AS mean_cost FROM per_instance
    GROUP BY campaign, day, configuration_id
)
SELECT campaign, day AS run_date, configuration_id, mean_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign, day ORDER BY mean_cost, configuration_id) AS k FROM means)
WHERE k = 1
"""

FAILURE_RATE_SQL = TRACKED_RUNS_CTE + """
SELECT campaign, configuration_id, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failures,
       count(*) FILTER (WHERE NOT ok) / count(*) AS failure_rate
FROM runs GROUP BY campaign, configuration_id
"""

RUNS_PER_DAY_SQL = TRACKED_RUNS_CTE + """
SELECT scenario, run_date, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failures, sum(seconds) AS busy_seconds
FROM runs GROUP BY scenario, run_date
"""

CAMPAIGN_SUMMARY_SQL = TRACKED_RUNS_CTE + """
SELECT campaign, max(scenario) AS scenario, CAST(count(DISTINCT configuration_id) AS BIGINT) AS configurations,
       CAST(count(DISTINCT instance) AS BIGINT) AS instances, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failures,
       min(begin_ts) AS first_begin, max(end_ts) AS last_end, sum(seconds) AS busy_seconds
FROM runs GROUP BY campaign
"""

INSTANCE_SPLIT_COSTS_SQL = TRACKED_RUNS_CTE + """
SELECT r.campaign, r.configuration_id, i.split, CAST(count(*) AS BIGINT) AS runs, avg(r.cost) AS mean_cost
FROM runs r JOIN run_instances i ON i.instance = r.instance
GROUP BY r.campaign, r.configuration_id, i.split
"""

COST_BY_SETTING_VALUE_SQL = TRACKED_RUNS_CTE + _EFFECTIVE + """
SELECT r.scenario, e.setting, e.value, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE NOT r.ok) AS BIGINT) AS failures,
       avg(CASE WHEN r.ok THEN r.seconds END) AS mean_seconds
FROM effective e JOIN runs r USING (campaign, instance_id, configuration_id)
GROUP BY r.scenario, e.setting, e.value
"""

RUN_TOTAL_CHECK_SQL = TRACKED_RUNS_CTE + """
SELECT campaign, instance_id, configuration_id, total, seconds AS elapsed,
       coalesce(CASE WHEN ok THEN abs(total - seconds) <= 0.000001 ELSE total = 100000000 END, false) AS consistent
FROM runs
"""

TUNING_GAIN_SQL = TRACKED_RUNS_CTE + _CONFIG_MEANS + """
, best AS (SELECT campaign, configuration_id, mean_cost FROM ranked_configs WHERE rank = 1
), defaults AS (SELECT campaign, mean_cost FROM config_means WHERE configuration_id = 1)
SELECT b.campaign, c.scenario, d.mean_cost AS default_cost, b.configuration_id AS best_configuration_id,
       b.mean_cost AS best_cost, d.mean_cost / b.mean_cost AS speedup
FROM best b JOIN (SELECT campaign, max(scenario) AS scenario FROM config_means GROUP BY campaign) c USING (campaign)
LEFT JOIN defaults d USING (campaign)
"""

DAILY_EXPORT_COUNTS_SQL = r"""
WITH distinct_rows AS (SELECT DISTINCT campaign, scenario, line FROM run_log
), objects AS (
    SELECT campaign, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
    FROM distinct_rows
), valid AS (
    SELECT campaign, TRY_CAST(json_extract_string(obj, '$.begin') AS TIMESTAMP) AS b
    FROM objects
    WHERE obj IS NOT NULL
      AND json_extract_string(obj, '$.instance_id') IS NOT NULL
      AND regexp_full_match(json_extract_string(obj, '$.begin'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      AND regexp_full_match(json_extract_string(obj, '$.end'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      AND TRY_CAST(json_extract_string(obj, '$.end') AS TIMESTAMP) IS NOT NULL
)
SELECT campaign, CAST(b - INTERVAL 3 HOUR AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS records
FROM valid WHERE b IS NOT NULL GROUP BY 1, 2
"""


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out successful runs with actual and predicted seconds."""
    from sparktally.operators import models
    return models.run_time_model(_stored_runs(spark, data_dir), _params(spark, data_dir))


def run_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out runs with whether they failed and the predicted failure probability."""
    from sparktally.operators import models
    return models.run_failure_model(_stored_runs(spark, data_dir), _params(spark, data_dir))


def setting_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings ranked by how much they explain run duration, per scenario."""
    from sparktally.operators import models
    return models.setting_importance(_stored_runs(spark, data_dir), _params(spark, data_dir))


QUARANTINED_LINES_SQL = r"""
WITH objects AS (
    SELECT campaign, file_name, line_no, line,
           CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
    FROM run_log
), fields AS (
    SELECT *, json_extract_string(obj, '$.instance_id') AS iid, json_extract_string(obj, '$.configuration_id') AS cid,
           json_extract_string(obj, '$.begin') AS b, json_extract_string(obj, '$.end') AS e,
           json_extract_string(obj, '$.total') AS t
    FROM objects
), classified_rows AS (
    SELECT campaign, file_name, line_no, line,
           CASE WHEN trim(line) = '' THEN 'empty'
                WHEN obj IS NULL THEN 'not_a_json_object'
                WHEN NOT coalesce(regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                                  AND TRY_CAST(b AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_begin'
                WHEN NOT coalesce(regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                                  AND TRY_CAST(e AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_end'
                WHEN NOT coalesce(regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_total'
                WHEN iid IS NOT NULL AND NOT (regexp_full_match(iid, '-?[0-9]+') AND TRY_CAST(iid AS BIGINT) IS NOT NULL) THEN 'bad_instance_id'
                WHEN cid IS NOT NULL AND NOT (regexp_full_match(cid, '-?[0-9]+') AND TRY_CAST(cid AS BIGINT) IS NOT NULL) THEN 'bad_configuration_id'
           END AS reason
    FROM fields
)
SELECT campaign, file_name, line_no, reason, line FROM classified_rows WHERE reason IS NOT NULL
"""

CONFIG_INSTANCE_WINS_SQL = TRACKED_RUNS_CTE + """
, per_instance AS (
    SELECT campaign, configuration_id, instance, avg(cost) AS c FROM runs
    GROUP BY campaign, configuration_id, instance
), winners AS (
    SELECT campaign, instance, configuration_id FROM (
        SELECT *, row_number() OVER (PARTITION BY campaign, instance ORDER BY c, configuration_id) AS k
        FROM per_instance)
    WHERE k = 1
)
SELECT p.campaign, p.configuration_id, CAST(count(*) AS BIGINT) AS instances_run,
       CAST(count(w.instance) AS BIGINT) AS instances_won
FROM per_instance p LEFT JOIN winners w
  ON w.campaign = p.campaign AND w.instance = p.instance AND w.configuration_id = p.configuration_id
GROUP BY p.campaign, p.configuration_id
"""
