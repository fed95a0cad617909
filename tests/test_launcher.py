"""Runs of the log job are timed, recorded and kept apart from each other."""

import json

from sparktally.plans.common import workspace
from sparktally.plans.launcher import evaluate_config_job, launch_run, launched_runs, recorded_parameters
from sparktally.sources.tables import read_table


def _tables(spark, folder):
    """Made-up log lines of one working instance; ``test_b`` has none that counts."""
    lines = [(1, "test_a", "x.txt", 1, "10.0.0.1 GET"), (2, "test_b", "x.csv", 1, "10.0.0.2 GET")]
    instances = [("test_b", "test", "b", "s"), ("test_a", "test", "a", "s"), ("train_a", "training", "a", "s")]
    schemas = {
        "access_lines": (lines, "line_id bigint, instance string, file_name string, line_no bigint, line string"),
        "run_instances": (instances, "instance string, split string, input_dir string, size_class string"),
        "stored_ip_counts": ([("10.0.0.9", 4)], "word string, count bigint"),
    }
    for name, (rows, schema) in schemas.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_test_instance_is_recorded_even_if_it_fails(spark, tmp_path):
    data_dir, db = _tables(spark, tmp_path), workspace(spark, None)
    first = {r.instance: r for r in evaluate_config_job(spark, data_dir, db, settings={"executorMemory": "2"}).collect()}
    good, bad = first["test_a"], first["test_b"]
    assert (good.instance_id, good.configuration_id, good.execution_status) == (1, 1, True)
    assert abs(good.total - (good.end - good.begin).total_seconds()) < 1e-6
    assert (bad.instance_id, bad.total, bad.execution_status) == (2, 100_000_000.0, False)
    assert json.loads(good.parameters) == {"instance": "test_a", "instanceId": "1", "configId": "1", "executorMemory": "2G"}
    assert {tuple(r) for r in read_table(spark, f"{db}.stored_ip_counts").collect()} == {("10.0.0.9", 4), ("10.0.0.1", 1)}
    # A second call adds its own records; a run without an instance id adds none.
    assert evaluate_config_job(spark, data_dir, db).count() == 2
    launch_run(spark, data_dir, db, "test_a")
    assert launched_runs(spark, db).count() == 4


def test_recorded_parameters_leave_out_nulls_and_repeat_no_unit():
    assert recorded_parameters("a", 1, None, {"executorMemory": "3G", "cores": None}) == {
        "instance": "a", "instanceId": "1", "executorMemory": "3G"}
