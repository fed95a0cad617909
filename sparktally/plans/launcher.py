"""Runs of the log job as a settings tuner launches them, each recorded in the run log.

A run counts the addresses of one input directory under the tuner's settings.
Its record is one JSON line, filed under the run's day, and is what the
run-history reports read.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.runlog import FAILED_RUN_COST, RUN_DAY_OFFSET_HOURS
from sparktally.operators import logs as LG
from sparktally.operators.runs import UNIT_SUFFIXES
from sparktally.plans.common import hit_table, load, output_path, workspace
from sparktally.plans.logs import apply_settings, restore_settings, upsert_hits
from sparktally.sources.tables import append_run_log

RECORD_SCHEMA = (
    "instance string, instance_id string, configuration_id string, parameters map<string, string>, "
    "begin string, end string, total string, execution_status boolean, run_date date"
)


def recorded_parameters(instance: str, instance_id: int, configuration_id: int | None,
                        settings: dict[str, str] | None) -> dict[str, str]:
    """The run's ids and settings as its record holds them: as text, with units and without nulls."""
    values = {"instance": instance, "instanceId": instance_id, "configId": configuration_id, **(settings or {})}
    texts = {flag: str(value) for flag, value in values.items() if value is not None}
    return {flag: text.removesuffix(unit) + unit if (unit := UNIT_SUFFIXES.get(flag)) else text
            for flag, text in texts.items()}


def launch_run(spark: SparkSession, data_dir: str, database: str, instance: str, instance_id: int | None = None,
               configuration_id: int | None = None, settings: dict[str, str] | None = None) -> tuple[float, str]:
    """Run the log job for one input directory; returns the run's cost in seconds and its begin.

    A directory without ``*.txt`` lines fails the run. A failed run costs the
    failure penalty, and its error is logged. The run is recorded in the
    database's ``run_log`` folder if it has an ``instance_id``.
    """
    table = hit_table(spark, data_dir, database)
    previous = apply_settings(spark, settings)
    begin, started = dt.datetime.now(), time.monotonic()
    try:
        lines = load(spark, data_dir, "access_lines").where(F.col("instance") == instance)
        if LG.txt_files_only(lines).isEmpty():
            raise FileNotFoundError(f"no *.txt log lines for {instance}")
        upsert_hits(LG.ip_hit_counts(lines), table, output_path(spark, database, f"ip_info_{instance}"),
                    f"{database}.ip_hits_batch")
        succeeded = True
    except Exception:
        logging.getLogger(__name__).exception("the log job failed for %s", instance)
        succeeded = False
    finally:
        restore_settings(spark, previous)
    elapsed = dt.timedelta(seconds=time.monotonic() - started)
    cost = elapsed.total_seconds() if succeeded else FAILED_RUN_COST
    if instance_id is not None:
        record = (
            instance, str(instance_id), None if configuration_id is None else str(configuration_id),
            recorded_parameters(instance, instance_id, configuration_id, settings),
            str(begin), str(begin + elapsed), f"{cost:.6f}", succeeded,
            (begin - dt.timedelta(hours=RUN_DAY_OFFSET_HOURS)).date(),
        )
        append_run_log(spark.createDataFrame([record], RECORD_SCHEMA).coalesce(1), output_path(spark, database, "run_log"))
    return cost, str(begin)


def launched_runs(spark: SparkSession, database: str) -> DataFrame:
    """Typed records of every run launched into ``database``; ``parameters`` is JSON text."""
    fields = ["instance", "instance_id", "configuration_id", "parameters", "begin", "end", "total"]
    schema = ", ".join(f"{name} string" for name in fields) + ", execution_status boolean"
    records = spark.read.schema(schema).json(output_path(spark, database, "run_log"))
    return records.select(
        "instance", F.col("instance_id").cast("bigint").alias("instance_id"),
        F.col("configuration_id").cast("bigint").alias("configuration_id"), "parameters",
        F.col("begin").cast("timestamp_ntz").alias("begin"), F.col("end").cast("timestamp_ntz").alias("end"),
        F.col("total").cast("double").alias("total"), "execution_status",
    )


def evaluate_config_job(spark: SparkSession, data_dir: str, database: str | None = None, configuration_id: int = 1,
                        settings: dict[str, str] | None = None) -> DataFrame:
    """Run the log job with one configuration on every test instance; returns the new run records.

    Runs follow each other by instance name, since each is timed. A failed run
    is recorded too, and the later instances still run.
    """
    db = workspace(spark, database)
    tests = load(spark, data_dir, "run_instances").where("split = 'test' and instance is not null")
    begins = []
    for position, row in enumerate(tests.select("instance").distinct().orderBy("instance").collect(), 1):
        _, begin = launch_run(spark, data_dir, db, row["instance"], position, configuration_id, settings)
        begins.append(dt.datetime.fromisoformat(begin))
    if not begins:
        return spark.createDataFrame(
            [], "instance string, instance_id bigint, configuration_id bigint, parameters string, "
            "begin timestamp_ntz, end timestamp_ntz, total double, execution_status boolean")
    first = F.lit(str(min(begins))).cast("timestamp_ntz")
    return launched_runs(spark, db).where(F.col("begin") >= first)
