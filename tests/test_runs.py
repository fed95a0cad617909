"""Run parsing, deduplication, costs and settings on built run logs."""


from sparktally.functions import runlog as RL
from sparktally.operators import runs as RN

# Made-up run records for the test.
RUN_1 = ('{"instance": "training_1", "instance_id": "1", "configuration_id": "7", "parameters": {"seed": 11, '
         '"executorMemory": "4G", "driverCores": 2}, "begin": "2024-01-02 02:59:00", '
         '"end": "2024-01-02 03:01:56.500000", "total": "176.5", "execution_status": true}')
RUN_2 = ('{"instance": "training_2", "instance_id": "2", "configuration_id": "7", "parameters": {"driverCores": 9, '
         '"memoryFraction": "lots", "colour": "red"}, "begin": "2024-01-02 03:00:00", "end": "2024-01-02 03:00:01", '
         '"total": "100000000", "execution_status": false}')
TORN = '{"instance": "training_3", "instance_id": "3", "configuration_id": "7", "parame'
NO_ID = RUN_1.replace('"instance_id": "1"', '"instance_id": null')
LATER = RUN_1.replace('03:01:56.500000', '03:02:00').replace('"176.5"', '"180"')


def _log(spark, lines):
    return spark.createDataFrame([("c", "all", "runlog-2024-01-02.txt", i + 1, s) for i, s in enumerate(lines)],
                                 "campaign string, scenario string, file_name string, line_no long, line string")


def _params(spark):
    rows = [
        ("spark.executor.memory", "executorMemory", "integer", 1.0, 28.0, None, "G", "1G", ["all"]),
        ("spark.executor.cores", "driverCores", "integer", 1.0, 8.0, None, None, "1", ["all"]),
        ("spark.storage.memoryFraction", "memoryFraction", "real", 0.0, 0.9, None, None, "0.6", ["all"]),
        ("spark.shuffle.compress", "shuffleCompress", "choice", None, None, ["true", "false"], None, "true", ["all"]),
    ]
    return spark.createDataFrame(rows, "setting string, flag string, kind string, lo double, hi double, "
                                       "choices array<string>, unit string, default_value string, scenarios array<string>")


def test_costs_and_days(spark):
    runs = RN.runs(_log(spark, [RUN_1, RUN_2, TORN, NO_ID, "", RUN_1]))
    costs = {r.instance_id: r.cost for r in RN.run_costs(runs).collect()}
    assert costs == {1: 176.5, 2: 100000000.0}
    days = {r.instance_id: str(r.run_date) for r in RN.tracked_runs_by_day(runs).collect()}
    assert days == {1: "2024-01-01", 2: "2024-01-02"}


def test_latest_end_wins_within_a_key(spark):
    runs = RN.runs(_log(spark, [RUN_1, LATER, RUN_1]))
    rows = RN.run_costs(runs).collect()
    assert [(r.instance_id, r.cost) for r in rows] == [(1, 180.0)]


def test_audit_findings(spark):
    found = {(r.instance_id, r.flag): (r.value, r.problem) for r in RN.audit_run_params(
        RN.runs(_log(spark, [RUN_1, RUN_2])), _params(spark)).collect()}
    assert found == {
        (2, "driverCores"): ("9", "out_of_domain"),
        (2, "memoryFraction"): ("lots", "bad_type"),
        (2, "colour"): ("red", "unknown"),
    }


def test_effective_settings_one_row_per_setting(spark):
    eff = RN.effective_settings(RN.runs(_log(spark, [RUN_1, RUN_2])), _params(spark)).collect()
    got = {(r.instance_id, r.flag): (r.value, r.is_default) for r in eff}
    assert len(eff) == 8
    assert got[(1, "executorMemory")] == ("4G", False)
    assert got[(1, "memoryFraction")] == ("0.6", True)
    assert got[(2, "driverCores")] == ("9", False)


def test_normalized_params_drop_bookkeeping_and_add_the_unit(spark):
    line = RUN_1.replace('"executorMemory": "4G"', '"executorMemory": 4, "seed2": null')
    rows = RN.normalize_run_params(RN.runs(_log(spark, [line]))).collect()
    assert sorted((r.flag, r.value) for r in rows) == [("driverCores", "2"), ("executorMemory", "4G")]


def test_problems_of_invalid_lines(spark):
    from sparktally.operators.runs import classify_run_lines
    bad_total = RUN_1.replace('"176.5"', '"abc"')
    bad_begin = RUN_1.replace('2024-01-02 02:59:00', '2024-01-02T02:59:00')
    df = classify_run_lines(_log(spark, [RUN_1, TORN, "", bad_total, bad_begin, NO_ID]))
    problems = sorted((r.problem or "ok") for r in df.collect())
    assert problems == sorted(["ok", "not_a_json_object", "empty", "bad_total", "bad_begin", "ok"])


def test_best_config_over_time_uses_runs_up_to_each_day(spark):
    def run(cfg, inst, day, secs):
        return (f'{{"instance": "i{inst}", "instance_id": "{inst}", "configuration_id": "{cfg}", "parameters": {{}}, '
                f'"begin": "2024-01-0{day} 12:00:00", "end": "2024-01-0{day} 12:00:{secs:02d}", "total": "{secs}", '
                f'"execution_status": true}}')
    lines = [run(1, 1, 1, 10), run(2, 1, 1, 20), run(2, 2, 2, 1), run(1, 3, 3, 50)]
    best = {str(r.run_date): (r.configuration_id, r.mean_cost) for r in RN.best_config_over_time(RN.runs(_log(spark, lines))).collect()}
    assert best == {"2024-01-01": (1, 10.0), "2024-01-02": (1, 10.0), "2024-01-03": (2, 10.5)}


def test_failures_count_missing_status(spark):
    line = RUN_1.replace(', "execution_status": true', "")
    rows = RN.failure_rate_by_config(RN.runs(_log(spark, [line, RUN_2]))).collect()
    assert [(r.runs, r.failures, r.failure_rate) for r in rows] == [(2, 2, 1.0)]
    assert RN.run_costs(RN.runs(_log(spark, [line]))).collect()[0].execution_status is None


def test_ingested_parameters_keep_their_json_types(spark):
    from sparktally.operators.runs import classify_run_lines, typed_run_records
    rows = typed_run_records(classify_run_lines(_log(spark, [RUN_1, RUN_1]))).collect()
    assert len(rows) == 1
    assert rows[0].parameters == '{"seed":11,"executorMemory":"4G","driverCores":2}'


def test_instance_wins_break_ties_by_configuration(spark):
    def run(cfg, inst, secs):
        return (f'{{"instance": "i{inst}", "instance_id": "{inst}{cfg}", "configuration_id": "{cfg}", '
                f'"parameters": {{}}, "begin": "2024-01-01 12:00:00", "end": "2024-01-01 12:00:{secs:02d}", '
                f'"total": "{secs}", "execution_status": true}}')
    lines = [run(1, 1, 10), run(2, 1, 10), run(2, 2, 5), run(1, 2, 9), run(3, 3, 1)]
    got = {r.configuration_id: (r.instances_run, r.instances_won)
           for r in RN.config_instance_wins(RN.runs(_log(spark, lines))).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (1, 1)}


def test_a_run_line_must_be_one_json_object(spark):
    # Made up for the test.
    good = '{"instance_id": "1", "configuration_id": "2", "execution_status": true}'
    texts = [good, good + good, good + " x", good.replace('"', "'"), good[:-5], "", "[1]", "null", good.replace("true", '"true"')]
    lines = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "line_no int, line string")
    rows = lines.select("line_no", RL.parse_run_record("line").alias("r")).orderBy("line_no").collect()
    assert [row.r is not None for row in rows] == [True] + [False] * 7 + [True]
    assert rows[0].r.execution_status is True and rows[8].r.execution_status is True


def test_a_run_line_is_one_object_with_quoted_ids(spark):
    torn = [RUN_1 + ',"x":1', RUN_1 + "," + RUN_1, RUN_1 + RUN_1, f"[{RUN_1}]", "{}", "7", '"text"', "null"]
    unquoted = [RUN_1.replace('"instance_id": "1"', '"instance_id": 1'), RUN_1.replace('"configuration_id": "7"', '"configuration_id": 7')]
    assert RN.runs(_log(spark, torn + unquoted)).count() == 0
    reasons = {r.line: r.reason for r in RN.quarantined_lines(_log(spark, [*torn, *unquoted, RUN_1, NO_ID])).collect()}
    assert [reasons[line] for line in torn[:4]] == ["not_a_json_object"] * 4
    assert [reasons[line] for line in unquoted] == ["bad_instance_id", "bad_configuration_id"]
    assert RUN_1 not in reasons and NO_ID not in reasons
