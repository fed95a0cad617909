"""Run one job or report from the command line.

    python -m sparktally corpus_word_count_job s3://bucket/tables --database analytics \\
        --output s3://bucket/out/word_counts

Under ``spark-submit``, pass this file as the application (with the package
zipped into ``--py-files``) followed by the same arguments. Without
``--output`` the first rows are printed.

A settings tuner launches one run of the log job and reads its cost from the
last line printed; the run is recorded if it has an instance id:

    python -m sparktally log_ip_hits_for_instance s3://bucket/tables --database tuning \\
        --instance test_02 --instance-id 2 --configuration-id 7 --setting sqlShufflePartitions=64
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from sparktally.plans import launcher, logs, runs, text, timings
from sparktally.plans.common import workspace
from sparktally.streaming import jobs as streams

MODULES = [text, logs, launcher, runs, timings, streams]


def available_jobs() -> dict:
    """Every public ``(spark, data_dir, ...)`` function of the plan and stream modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns_frame = inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and returns_frame
                    and params[:2] == ["spark", "data_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="sparktally", description="Run one sparktally job or report.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--database", help="catalog database for stored tables (jobs that store results)")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--instance", help="input directory of one log-job run (log_ip_hits_for_instance only)")
    parser.add_argument("--instance-id", type=int, help="the tuner's id of the instance; without it the run is not recorded")
    parser.add_argument("--configuration-id", type=int, help="the tuner's id of the configuration")
    parser.add_argument("--setting", action="append", default=[], metavar="FLAG=VALUE", help="a setting of the run; repeatable")
    args = parser.parse_args(argv)
    if args.instance and args.job != "log_ip_hits_for_instance":
        parser.error("--instance goes with log_ip_hits_for_instance")
    if any("=" not in setting for setting in args.setting):
        parser.error("--setting takes FLAG=VALUE")

    spark = SparkSession.builder.appName(f"sparktally-{args.job}").getOrCreate()
    if args.instance:
        settings = dict(setting.split("=", 1) for setting in args.setting)
        cost, _ = launcher.launch_run(spark, args.data_dir, workspace(spark, args.database), args.instance,
                                      args.instance_id, args.configuration_id, settings)
        print(cost)
        return
    fn = jobs[args.job]
    kwargs = {"database": args.database} if args.database and "database" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
