"""Run history of a settings tuner: parsing, deduplication, costs and settings.

A *run* is a run-log line that is one JSON object with integer ids, parseable
begin and end times and a numeric total. Its key is ``(campaign, instance_id,
configuration_id)``; when several records share a key, the one with the latest
end (then the greatest line text) wins. Deduplication is a ``max_by``
aggregation, which pre-aggregates in every task, so a key repeated many times
never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions import runlog as RL
from sparktally.functions.numbers import DECIMAL_PATTERN
from sparktally.operators.once import evaluated_once

RUN_KEY = ["campaign", "instance_id", "configuration_id"]

# Setting values that carry a unit suffix in the log, by flag.
UNIT_SUFFIXES = {"executorMemory": "G"}


def parse_run_lines(run_log: DataFrame) -> DataFrame:
    """Typed view of every run-log line, with validity flags.

    Output columns: ``campaign, scenario, file_name, line_no, line, is_object,
    instance, instance_id_text, configuration_id_text, instance_id,
    configuration_id, parameters, begin_ts, end_ts, total, execution_status``.
    """
    rec = RL.parse_run_record("line")
    keep = ["campaign", "scenario", "file_name", "line_no", "line"]
    parsed = run_log.select(*keep, rec.alias("r"))
    is_object = F.col("r").isNotNull()
    # Typed in a generator, so the filters callers apply do not re-parse the JSON.
    return evaluated_once(
        parsed, keep,
        is_object=F.coalesce(is_object, F.lit(False)),
        instance=F.col("r.instance"),
        instance_id_text=F.col("r.instance_id"),
        configuration_id_text=F.col("r.configuration_id"),
        instance_id=RL.run_id_value("r.instance_id"),
        configuration_id=RL.run_id_value("r.configuration_id"),
        parameters=F.col("r.parameters"),
        begin_ts=RL.run_time("r.begin"),
        end_ts=RL.run_time("r.end"),
        total=RL.total_value("r.total"),
        execution_status=F.col("r.execution_status"),
    )


def _id_ok(text: str, value: str) -> Column:
    return F.col(text).isNull() | F.col(value).isNotNull()


def run_line_problem() -> Column:
    """Why a parsed line cannot be stored as a run record, or null when it can.

    Null ids are allowed here (such runs are stored but not tracked).
    """
    return (
        F.when(F.trim(F.col("line")) == "", F.lit("empty"))
        .when(~F.col("is_object"), F.lit("not_a_json_object"))
        .when(F.col("begin_ts").isNull(), F.lit("bad_begin"))
        .when(F.col("end_ts").isNull(), F.lit("bad_end"))
        .when(F.col("total").isNull(), F.lit("bad_total"))
        .when(~_id_ok("instance_id_text", "instance_id"), F.lit("bad_instance_id"))
        .when(~_id_ok("configuration_id_text", "configuration_id"), F.lit("bad_configuration_id"))
    )


def classify_run_lines(run_log: DataFrame) -> DataFrame:
    """Distinct ``(campaign, scenario, line)`` rows, parsed, with a ``problem`` column (null when valid)."""
    distinct = run_log.dropDuplicates(["campaign", "scenario", "line"])
    return parse_run_lines(distinct).withColumn("problem", run_line_problem())


def typed_run_records(classified: DataFrame) -> DataFrame:
    """Valid classified lines as typed run records (without an id).

    ``parameters`` is the parameters object's own JSON text, numbers unquoted.
    """
    ok = classified.where(F.col("problem").isNull())
    return ok.select(
        "campaign", "scenario", "instance", "instance_id", "configuration_id",
        F.get_json_object("line", "$.parameters").alias("parameters"),
        F.col("begin_ts").alias("begin_timestamp"),
        F.col("end_ts").alias("end_timestamp"),
        F.col("total").alias("total_time_seconds"),
        "execution_status",
    )


def run_records(run_log: DataFrame) -> DataFrame:
    """Typed run records of the valid lines, each with a fresh random UUID ``id``.

    Identical ``(campaign, scenario, line)`` rows are one run. The id is drawn
    when the rows are computed, so store the result before relying on it.
    """
    typed = typed_run_records(classify_run_lines(run_log))
    return typed.select(F.expr("uuid()").alias("id"), "*")


def quarantined_lines(run_log: DataFrame) -> DataFrame:
    """Every invalid line where it sits in the log, with the reason it was set aside."""
    parsed = parse_run_lines(run_log).withColumn("problem", run_line_problem())
    bad = parsed.where(F.col("problem").isNotNull())
    return bad.select("campaign", "file_name", "line_no", F.col("problem").alias("reason"), "line")


def tracked_run_records(run_log: DataFrame) -> DataFrame:
    """Parsed lines that qualify as tracked runs (both ids present), duplicates kept."""
    p = parse_run_lines(run_log)
    ok = (
        F.col("is_object") & F.col("instance_id").isNotNull() & F.col("configuration_id").isNotNull()
        & F.col("begin_ts").isNotNull() & F.col("end_ts").isNotNull() & F.col("total").isNotNull()
    )
    return p.where(ok)


RUN_COLUMNS = [
    "campaign", "instance_id", "configuration_id", "scenario", "instance",
    "begin_ts", "end_ts", "total", "execution_status", "line",
]


def latest_per_key(records: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One record per run key: the latest end, then the greatest line text.

    The winning record is carried as a struct of scalar fields through a
    partial-plus-final aggregation; the parameter map is not carried but
    re-parsed from the winning line afterwards.
    """
    key = key or RUN_KEY
    rest = [c for c in RUN_COLUMNS if c not in key]
    win = F.max_by(F.struct(*rest), F.struct("end_ts", "line")).alias("__w")
    return records.groupBy(*key).agg(win).select(*key, *[F.col(f"__w.{c}").alias(c) for c in rest])


def with_parameters(runs_df: DataFrame) -> DataFrame:
    """Add the ``parameters`` map parsed from each run's line."""
    return runs_df.withColumn("parameters", RL.parse_run_record("line").getField("parameters"))


def runs(run_log: DataFrame) -> DataFrame:
    """Deduplicated tracked runs, one row per ``(campaign, instance_id, configuration_id)``."""
    return with_parameters(latest_per_key(tracked_run_records(run_log)))


def with_cost(runs_df: DataFrame, penalty: float = RL.FAILED_RUN_COST) -> DataFrame:
    """Add ``seconds`` (end minus begin) and ``cost`` (seconds, or ``penalty`` unless successful)."""
    return runs_df.withColumns({
        "seconds": RL.elapsed_seconds("begin_ts", "end_ts"),
        "cost": F.when(F.col("execution_status"), RL.elapsed_seconds("begin_ts", "end_ts"))
        .otherwise(F.lit(penalty)),
    })


def failed(c: str = "execution_status") -> Column:
    """A run counts as failed unless its status is true."""
    return ~F.coalesce(F.col(c), F.lit(False))


def run_costs(runs_df: DataFrame) -> DataFrame:
    """Cost per run: elapsed seconds for a success, the fixed penalty otherwise."""
    return with_cost(runs_df).select(
        "campaign", "instance_id", "configuration_id", "scenario", "instance", "execution_status", "cost"
    )


def tracked_runs_by_day(runs_df: DataFrame, offset_hours: int = RL.RUN_DAY_OFFSET_HOURS) -> DataFrame:
    """Each tracked run with its day on a clock set ``offset_hours`` back."""
    return runs_df.where(F.col("instance_id").isNotNull()).select(
        "campaign", "instance_id", "configuration_id",
        F.col("begin_ts").alias("begin_timestamp"),
        RL.run_date("begin_ts", offset_hours).alias("run_date"),
    )


def _setting_entries(runs_df: DataFrame) -> DataFrame:
    """``(campaign, instance_id, configuration_id, flag, value)`` per non-null, non-bookkeeping entry."""
    entries = runs_df.select(*RUN_KEY, F.explode("parameters").alias("flag", "value"))
    return entries.where(F.col("value").isNotNull() & ~F.col("flag").isin(RL.BOOKKEEPING_PARAMS))


def normalize_run_params(runs_df: DataFrame, unit_suffixes: dict[str, str] | None = None) -> DataFrame:
    """Recorded settings as ``(campaign, instance_id, configuration_id, flag, value)`` rows.

    Values of flags with a unit end in exactly one unit suffix.
    """
    unit_suffixes = UNIT_SUFFIXES if unit_suffixes is None else unit_suffixes
    entries = _setting_entries(runs_df)
    value = F.col("value")
    for flag, unit in unit_suffixes.items():
        stripped = F.regexp_replace(value, f"({unit})*\\z", "")
        value = F.when(F.col("flag") == flag, F.concat(stripped, F.lit(unit))).otherwise(value)
    return entries.select(*RUN_KEY, "flag", value.alias("value"))


def _domain_array(params: DataFrame) -> Column:
    """All settings of the parameter table as one array, attached to every row.

    The table has a row per setting. It is evaluated once as a scalar
    subquery, so each run expands into its settings without a join.
    """
    fields = F.struct("setting", "flag", "default_value")
    return params.agg(F.collect_list(fields).alias("a")).scalar()


def effective_settings(runs_df: DataFrame, params: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every run's value for every setting: the recorded non-null value, else the default.

    Output: ``(campaign, instance_id, configuration_id, setting, flag, value,
    is_default)`` plus any ``carry`` columns of the run; exactly one row per
    run and parameter-table row.
    """
    carry = carry or []
    expanded = runs_df.select(*RUN_KEY, *carry, "parameters", F.explode(_domain_array(params)).alias("d"))
    recorded = F.try_element_at(F.col("parameters"), F.col("d.flag"))
    return expanded.select(
        *RUN_KEY,
        F.col("d.setting").alias("setting"),
        F.col("d.flag").alias("flag"),
        F.coalesce(recorded, F.col("d.default_value")).alias("value"),
        recorded.isNull().alias("is_default"),
        *carry,
    )


def audit_run_params(runs_df: DataFrame, params: DataFrame) -> DataFrame:
    """Recorded settings that are ``unknown``, ``bad_type`` or ``out_of_domain``."""
    entries = _setting_entries(runs_df)
    domains = params.select("flag", "kind", "lo", "hi", "choices", "unit")
    joined = entries.join(domains, "flag", "left")
    unit = F.coalesce(F.col("unit"), F.lit(""))
    has_unit = (unit != "") & F.col("value").endswith(unit)
    bare = F.when(has_unit, F.expr("substring(value, 1, length(value) - length(coalesce(unit, '')))")).otherwise(
        F.col("value")
    )
    as_int = F.when(bare.rlike(r"\A-?[0-9]+\z"), bare.try_cast("double"))
    as_real = F.when(F.col("value").rlike(DECIMAL_PATTERN), F.col("value").try_cast("double"))
    problem = (
        F.when(F.col("kind").isNull(), F.lit("unknown"))
        .when((F.col("kind") == "integer") & as_int.isNull(), F.lit("bad_type"))
        .when((F.col("kind") == "integer") & ~_in_range(as_int), F.lit("out_of_domain"))
        .when((F.col("kind") == "real") & as_real.isNull(), F.lit("bad_type"))
        .when((F.col("kind") == "real") & ~_in_range(as_real), F.lit("out_of_domain"))
        .when(
            (F.col("kind") == "choice") & ~F.coalesce(F.array_contains("choices", F.col("value")), F.lit(False)),
            F.lit("out_of_domain"),
        )
    )
    return joined.select(*RUN_KEY, "flag", "value", problem.alias("problem")).where(F.col("problem").isNotNull())


def _in_range(v: Column) -> Column:
    return (v >= F.col("lo")) & (v <= F.col("hi"))


def config_instance_costs(runs_df: DataFrame) -> DataFrame:
    """``(campaign, configuration_id, instance, runs, mean_cost)``: the table a race compares."""
    return with_cost(runs_df).groupBy("campaign", "configuration_id", "instance").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("cost").alias("mean_cost")
    )


def config_instance_wins(runs_df: DataFrame) -> DataFrame:
    """Per campaign and configuration: instances it ran on and instances where it was cheapest.

    The winner of an instance has the lowest mean cost there, ties to the
    lower configuration id. One aggregation per instance picks the winner;
    no configurations are paired. Output ``(campaign, configuration_id,
    instances_run, instances_won)``.
    """
    per_instance = config_instance_costs(runs_df)
    ran = per_instance.groupBy("campaign", "configuration_id").agg(F.count(F.lit(1)).alias("instances_run"))
    winners = per_instance.groupBy("campaign", "instance").agg(
        F.min(F.struct("mean_cost", "configuration_id")).alias("__w")
    )
    won = winners.groupBy("campaign", F.col("__w.configuration_id").alias("configuration_id")).agg(
        F.count(F.lit(1)).alias("instances_won")
    )
    return ran.join(won, ["campaign", "configuration_id"], "left").select(
        "campaign", "configuration_id", "instances_run",
        F.coalesce(F.col("instances_won"), F.lit(0)).alias("instances_won"),
    )


def config_means(runs_df: DataFrame) -> DataFrame:
    """Per configuration: mean over instances of the mean cost per instance.

    Output: ``(campaign, scenario, configuration_id, mean_cost, n_runs, n_instances)``.
    """
    per_instance = with_cost(runs_df).groupBy("campaign", "configuration_id", "instance").agg(
        F.avg("cost").alias("c"), F.count(F.lit(1)).alias("n"), F.max("scenario").alias("scenario")
    )
    return per_instance.groupBy("campaign", "configuration_id").agg(
        F.max("scenario").alias("scenario"),
        F.avg("c").alias("mean_cost"),
        F.sum("n").cast("bigint").alias("n_runs"),
        F.count(F.lit(1)).alias("n_instances"),
    )


def top_configs(runs_df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cheapest configurations of each campaign, ties to the lower id.

    The ranking rule is ours: average the cost per instance, then across
    instances; it does not replay the race.
    """
    means = config_means(runs_df)
    w = Window.partitionBy("campaign").orderBy(F.col("mean_cost").asc(), F.col("configuration_id").asc())
    ranked = means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("campaign", "scenario", "configuration_id", "mean_cost", "n_runs", "n_instances", "rank")


def settings_of_top_configs(runs_df: DataFrame, params: DataFrame, k: int = 5) -> DataFrame:
    """Full effective settings of each campaign's ``k`` best configurations.

    Settings come from the configuration's run with the smallest instance id.
    """
    top = top_configs(runs_df, k).select("campaign", "configuration_id", "rank")
    first_run = runs_df.groupBy("campaign", "configuration_id").agg(
        F.min_by(F.struct("instance_id", "parameters"), "instance_id").alias("__r")
    ).select("campaign", "configuration_id", "__r.instance_id", "__r.parameters")
    chosen = first_run.join(top, ["campaign", "configuration_id"])
    settings = effective_settings(chosen, params, carry=["rank"])
    return settings.select("campaign", "configuration_id", "rank", "setting", "value", "is_default")


def config_mean_ranks(runs_df: DataFrame) -> DataFrame:
    """Mean rank of each configuration over the instances it ran on; ties share the average position."""
    per_instance = with_cost(runs_df).groupBy("campaign", "instance", "configuration_id").agg(
        F.avg("cost").alias("c")
    )
    order = Window.partitionBy("campaign", "instance").orderBy("c")
    ties = Window.partitionBy("campaign", "instance", "c")
    ranked = per_instance.withColumn(
        "r", F.rank().over(order) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    )
    return ranked.groupBy("campaign", "configuration_id").agg(
        F.count(F.lit(1)).alias("n_instances"), F.avg("r").alias("mean_rank")
    )


def failure_rate_by_config(runs_df: DataFrame) -> DataFrame:
    """Runs, failures and failure share per configuration of each campaign."""
    agg = runs_df.groupBy("campaign", "configuration_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(failed()).alias("failures")
    )
    return agg.withColumn("failure_rate", F.col("failures") / F.col("runs"))


def runs_per_day(runs_df: DataFrame) -> DataFrame:
    """Runs, failures and busy seconds per scenario and run day."""
    day = RL.run_date("begin_ts").alias("run_date")
    return runs_df.groupBy("scenario", day).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed()).alias("failures"),
        F.sum(RL.elapsed_seconds("begin_ts", "end_ts")).alias("busy_seconds"),
    )


def campaign_summary(runs_df: DataFrame) -> DataFrame:
    """Vital figures per campaign: configurations, instances, runs, failures and time span."""
    return runs_df.groupBy("campaign").agg(
        F.max("scenario").alias("scenario"),
        F.count_distinct("configuration_id").alias("configurations"),
        F.count_distinct("instance").alias("instances"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed()).alias("failures"),
        F.min("begin_ts").alias("first_begin"),
        F.max("end_ts").alias("last_end"),
        F.sum(RL.elapsed_seconds("begin_ts", "end_ts")).alias("busy_seconds"),
    )


def instance_split_costs(runs_df: DataFrame, run_instances: DataFrame) -> DataFrame:
    """Mean cost of each configuration on training versus test instances."""
    splits = run_instances.select("instance", "split")
    return with_cost(runs_df).join(splits, "instance").groupBy("campaign", "configuration_id", "split").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("cost").alias("mean_cost")
    )


def cost_by_setting_value(runs_df: DataFrame, params: DataFrame) -> DataFrame:
    """Runs, failures and mean successful seconds per scenario, setting and value.

    Each run's outcome is carried through its expansion into settings, so no
    join back to the runs is needed.
    """
    outcome = with_cost(runs_df)
    settings = effective_settings(outcome, params, carry=["scenario", "execution_status", "seconds"])
    ok = F.coalesce(F.col("execution_status"), F.lit(False))
    return settings.groupBy("scenario", "setting", "value").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed()).alias("failures"),
        F.avg(F.when(ok, F.col("seconds"))).alias("mean_seconds"),
    )


def run_total_check(runs_df: DataFrame) -> DataFrame:
    """Whether each run's recorded total agrees with its timestamps and status."""
    elapsed = RL.elapsed_seconds("begin_ts", "end_ts")
    ok = F.coalesce(F.col("execution_status"), F.lit(False))
    consistent = F.when(ok, F.abs(F.col("total") - F.col("elapsed")) <= 1e-6).otherwise(
        F.col("total") == F.lit(RL.FAILED_RUN_COST)
    )
    return runs_df.select(*RUN_KEY, "total", elapsed.alias("elapsed"), "execution_status").select(
        *RUN_KEY, "total", "elapsed", F.coalesce(consistent, F.lit(False)).alias("consistent")
    )


def tuning_gain(runs_df: DataFrame, default_configuration: int = 1) -> DataFrame:
    """How much cheaper each campaign's best configuration is than its all-defaults one."""
    means = config_means(runs_df)
    per_campaign = means.groupBy("campaign").agg(
        F.max("scenario").alias("scenario"),
        F.max(F.when(F.col("configuration_id") == default_configuration, F.col("mean_cost"))).alias("default_cost"),
        F.min(F.struct("mean_cost", "configuration_id")).alias("__best"),
    )
    return per_campaign.select(
        "campaign", "scenario", "default_cost",
        F.col("__best.configuration_id").alias("best_configuration_id"),
        F.col("__best.mean_cost").alias("best_cost"),
        (F.col("default_cost") / F.col("__best.mean_cost")).alias("speedup"),
    )


def best_config_over_time(runs_df: DataFrame) -> DataFrame:
    """The best configuration of each campaign as known at the end of each run day.

    Costs are summed per (configuration, instance, day) and accumulated over
    the days on which the configuration ran. Its mean then holds until it runs
    again, so each day sees all runs up to and including it.
    """
    costed = with_cost(runs_df).withColumn("run_date", RL.run_date("begin_ts"))
    daily = costed.groupBy("campaign", "configuration_id", "instance", "run_date").agg(
        F.sum("cost").alias("s"), F.count(F.lit(1)).alias("n")
    )
    days = daily.select("campaign", "configuration_id", F.col("run_date").alias("day")).distinct()
    starts = daily.groupBy("campaign", "configuration_id", "instance").agg(F.min("run_date").alias("first_day"))
    grid = starts.join(days, ["campaign", "configuration_id"]).where(F.col("day") >= F.col("first_day")).drop("first_day")
    filled = grid.join(
        daily.withColumnRenamed("run_date", "day"), ["campaign", "configuration_id", "instance", "day"], "left"
    )
    w = Window.partitionBy("campaign", "configuration_id", "instance").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = filled.select(
        "campaign", "configuration_id", "instance", "day",
        (F.sum(F.coalesce("s", F.lit(0.0))).over(w) / F.sum(F.coalesce("n", F.lit(0))).over(w)).alias("c"),
    )
    means = cum.groupBy("campaign", "day", "configuration_id").agg(F.avg("c").alias("mean_cost"))
    runs_of_config = Window.partitionBy("campaign", "configuration_id").orderBy("day")
    held = means.withColumn("until", F.lead("day").over(runs_of_config))
    campaign_days = days.select("campaign", F.col("day").alias("run_date")).distinct()
    known = held.join(campaign_days, "campaign").where(
        (F.col("run_date") >= F.col("day")) & (F.col("until").isNull() | (F.col("run_date") < F.col("until")))
    )
    best = known.groupBy("campaign", "run_date").agg(F.min(F.struct("mean_cost", "configuration_id")).alias("b"))
    return best.select(
        "campaign", "run_date",
        F.col("b.configuration_id").alias("configuration_id"), F.col("b.mean_cost").alias("mean_cost"),
    )


def approx_run_time_quantiles(runs_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of successful run seconds per scenario."""
    ok = with_cost(runs_df).where(F.coalesce(F.col("execution_status"), F.lit(False)))
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    agg = ok.groupBy("scenario").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
    return agg.select(
        "scenario", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
