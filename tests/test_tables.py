"""Catalog tables, keyed appends and file readers and writers."""

import os

import pytest

from sparktally.sources import readers as R
from sparktally.sources import tables as TB


def _hits(spark, rows):
    return spark.createDataFrame(rows, "word string, count bigint")


def _content(spark, table):
    return sorted(tuple(r) for r in TB.read_table(spark, table).collect())


@pytest.fixture()
def db(spark):
    return TB.new_workspace(spark, "test")


def test_overwrite_replaces(spark, db):
    TB.table_overwrite(_hits(spark, [("a", 1), ("b", 2)]), f"{db}.t")
    TB.table_overwrite(_hits(spark, [("b", 5), ("c", 1)]), f"{db}.t")
    assert _content(spark, f"{db}.t") == [("b", 5), ("c", 1)]


def test_keyed_append_is_an_idempotent_upsert(spark, db):
    TB.table_overwrite(_hits(spark, [("a", 1), ("b", 2)]), f"{db}.t")
    for _ in range(2):
        TB.table_append(_hits(spark, [("b", 5), ("c", 1)]), f"{db}.t", keys=["word"])
        assert _content(spark, f"{db}.t") == [("a", 1), ("b", 5), ("c", 1)]


def test_plain_append_keeps_repeats(spark, db):
    TB.table_overwrite(_hits(spark, [("a", 1), ("b", 2)]), f"{db}.t")
    TB.table_append(_hits(spark, [("b", 5), ("c", 1)]), f"{db}.t")
    assert _content(spark, f"{db}.t") == [("a", 1), ("b", 2), ("b", 5), ("c", 1)]


def test_truncate_keeps_schema_and_is_idempotent(spark, db):
    TB.table_overwrite(_hits(spark, [("a", 1)]), f"{db}.t")
    for _ in range(2):
        TB.table_truncate(spark, f"{db}.t")
        df = TB.read_table(spark, f"{db}.t")
        assert df.count() == 0 and [(f.name, f.dataType.simpleString()) for f in df.schema] == [
            ("word", "string"), ("count", "bigint")]


@pytest.mark.parametrize("batch", [[("b", 5), ("b", 6)], [(None, 1)]])
def test_upsert_rejects_null_or_repeated_keys(spark, db, batch):
    TB.table_overwrite(_hits(spark, [("a", 1)]), f"{db}.t")
    with pytest.raises(TB.DuplicateKeyError):
        TB.table_upsert(_hits(spark, batch), f"{db}.t", ["word"])
    assert _content(spark, f"{db}.t") == [("a", 1)]


def test_upsert_may_read_the_table_it_replaces(spark, db):
    TB.table_overwrite(_hits(spark, [("a", 1), ("b", 2)]), f"{db}.t")
    doubled = TB.read_table(spark, f"{db}.t").selectExpr("word", "count * 2 AS count")
    TB.table_upsert(doubled, f"{db}.t", ["word"])
    assert _content(spark, f"{db}.t") == [("a", 2), ("b", 4)]


def test_partitioned_upsert_leaves_other_partitions_alone(spark, db):
    def rows(values):
        return spark.createDataFrame(values, "word string, count bigint, bucket int")

    def files(bucket):
        return set(TB.read_table(spark, f"{db}.p").where(f"bucket = {bucket}").inputFiles())

    TB.table_upsert_by_partition(rows([]), f"{db}.p", ["word"], "bucket")
    assert TB.read_table(spark, f"{db}.p").count() == 0
    TB.table_upsert_by_partition(rows([("a", 1, 1), ("b", 2, 1), ("c", 3, 2)]), f"{db}.p", ["word"], "bucket")
    first, second = files(1), files(2)
    for _ in range(2):
        assert TB.table_upsert_by_partition(rows([("b", 5, 1), ("d", 4, 1)]), f"{db}.p", ["word"], "bucket") == [1]
        assert _content(spark, f"{db}.p") == [("a", 1, 1), ("b", 5, 1), ("c", 3, 2), ("d", 4, 1)]
    assert files(2) == second and not files(1) & first
    with pytest.raises(TB.DuplicateKeyError):
        TB.table_upsert_by_partition(rows([("b", 5, 1), ("b", 6, 1)]), f"{db}.p", ["word"], "bucket")


def test_multi_key_upsert_keeps_column_order(spark, db):
    df = spark.createDataFrame([("w", 1, "s")], "word string, count bigint, source string")
    TB.table_overwrite(df, f"{db}.t")
    TB.table_upsert(spark.createDataFrame([("w", 3, "s")], df.schema), f"{db}.t", ["source", "word"])
    assert TB.read_table(spark, f"{db}.t").columns == ["word", "count", "source"]


def test_text_sources_keep_literal_file_names(spark, tmp_path):
    folder = tmp_path / "corpus"
    folder.mkdir()
    # Made-up files for the test.
    (folder / "My Book.txt").write_text("The whale\nsea\n")
    (folder / "b+c.txt").write_text("whale café\n")
    (folder / "empty.txt").write_text("")
    (folder / "notes.md").write_text("not text\n")
    got = sorted(tuple(r) for r in R.scan_text_with_source(spark, str(folder), glob="*.txt").collect())
    assert got == [("My Book.txt", "The whale"), ("My Book.txt", "sea"), ("b+c.txt", "whale café")]
    lines = sorted(r.line for r in R.scan_text_glob(spark, str(folder)).collect())
    assert lines == ["The whale", "sea", "whale café"]


def test_timing_tables_take_the_scenario_from_the_file_name(spark, tmp_path):
    folder = tmp_path / "timings"
    folder.mkdir()
    (folder / "spark.csv").write_text("config;tempo\nDefault;527,5\n1;198.51\n")
    got = sorted(tuple(r) for r in R.scan_timings(spark, str(folder)).collect())
    assert got == [("spark", "1", "198.51"), ("spark", "Default", "527,5")]


def test_run_log_json_round_trip(spark, tmp_path):
    from sparktally.operators import runs as RN
    # Made-up run records for the test.
    lines = [
        '{"instance": "training_1", "instance_id": "1", "configuration_id": "7", "parameters": {"seed": 11, '
        '"executorMemory": "4G", "driverCores": 2}, "begin": "2024-01-02 02:59:00", "end": "2024-01-02 03:01:56.500000", '
        '"total": "176.5", "execution_status": true}',
        '{"instance": "training_2", "instance_id": "2", "configuration_id": "7", "parameters": {"driverCores": 9}, '
        '"begin": "2024-01-02 03:00:00", "end": "2024-01-02 03:00:01", "total": "100000000", "execution_status": false}',
    ]
    folder = tmp_path / "log"
    folder.mkdir()
    (folder / "runlog-2024-01-02.txt").write_text("\n".join(lines) + "\n")
    read = R.scan_run_log_files(spark, str(folder))
    parsed = read.select("instance_id", "total", "_corrupt_record").collect()
    assert [(r.instance_id, r.total, r._corrupt_record) for r in parsed] == [("1", "176.5", None), ("2", "100000000", None)]
    table = spark.createDataFrame([("c", "all", "f", i + 1, s) for i, s in enumerate(lines)],
                                  "campaign string, scenario string, file_name string, line_no long, line string")
    runs = RN.tracked_runs_by_day(RN.runs(table)).orderBy("instance_id").collect()
    out = str(tmp_path / "daily")
    TB.append_run_log(RN.tracked_runs_by_day(RN.runs(table)), out)
    days = sorted(d for d in os.listdir(out) if d.startswith("run_date="))
    assert days == ["run_date=2024-01-01", "run_date=2024-01-02"]
    back = spark.read.schema("campaign string, instance_id long, configuration_id long, "
                             "begin_timestamp timestamp_ntz, run_date date").json(out)
    assert back.count() == 2
    assert [str(r.run_date) for r in runs] == ["2024-01-01", "2024-01-02"]
