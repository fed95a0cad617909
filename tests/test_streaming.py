"""Streams stopped and restarted over files that arrive in several parts end
with the same result as the batch jobs over the whole table."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from sparktally.operators import logs as LG
from sparktally.operators import runs as RN
from sparktally.operators import text as TX
from sparktally.plans.common import load, output_path, workspace
from sparktally.sources.tables import read_table, table_upsert_by_partition
from sparktally.streaming import jobs as S
from tests.compare import assert_same_rows


def _land_in_parts(df, folder, name, parts):
    """Write ``df`` as ``parts`` separate arrivals of ``<name>.parquet`` part files."""
    chunks = df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        chunk = chunks.where(F.col("__part") == i).drop("__part").coalesce(1)
        chunk.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _run_twice(spark, start, landing, name, source_df):
    """Deliver half the files, run to completion, stop; deliver the rest and restart."""
    first, second = source_df.randomSplit([0.5, 0.5], seed=7)
    _land_in_parts(first, landing, name, 2)
    start(S.table_stream(spark, landing, name, max_files_per_trigger=1)).awaitTermination()
    _land_in_parts(second, landing, name, 3)
    start(S.table_stream(spark, landing, name, max_files_per_trigger=1)).awaitTermination()


def test_ip_hit_counts_survive_restart(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    landing = tempfile.mkdtemp(prefix="run-")
    db = workspace(spark, None)
    seed = S.bucketed(load(spark, data_dir, "stored_ip_counts"), "word")
    table_upsert_by_partition(seed, f"{db}.stored_ip_counts", ["word"], "bucket")
    ckpt = output_path(spark, db, "_checkpoints/hits")
    access = load(spark, data_dir, "access_lines")

    def start(stream):
        return S.start_ip_hit_counts(stream, f"{db}.hits", f"{db}.stored_ip_counts", ckpt, available_now=True)

    _run_twice(spark, start, landing, "access_lines", access)
    expected = LG.ip_hit_counts(access)
    assert _rows(read_table(spark, f"{db}.hits").drop("bucket")) == _rows(expected)
    stored = load(spark, data_dir, "stored_ip_counts")
    overlay = stored.join(expected, "word", "left_anti").unionByName(expected)
    assert _rows(read_table(spark, f"{db}.stored_ip_counts").drop("bucket")) == _rows(overlay)


def test_word_counts_survive_restart(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    landing = tempfile.mkdtemp(prefix="run-")
    db = workspace(spark, None)
    ckpt = output_path(spark, db, "_checkpoints/words")
    lines, stops = load(spark, data_dir, "book_lines"), load(spark, data_dir, "stop_words")

    def start(stream):
        return S.start_word_counts_by_source(stream, stops, f"{db}.words", ckpt, available_now=True)

    _run_twice(spark, start, landing, "book_lines", lines)
    live = S.word_counts_from_live_table(read_table(spark, f"{db}.words"))
    assert _rows(live) == _rows(TX.word_count_by_source(lines, stops))


def test_requests_per_hour_survive_restart(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    landing = tempfile.mkdtemp(prefix="run-")
    db = workspace(spark, None)
    ckpt = output_path(spark, db, "_checkpoints/hours")
    access = load(spark, data_dir, "access_lines")

    def start(stream):
        return S.start_requests_per_ip_hour(stream, f"{db}.hours", ckpt, available_now=True)

    _run_twice(spark, start, landing, "access_lines", access)
    got = read_table(spark, f"{db}.hours").select("ip", "hour", "requests")
    assert _rows(got) == _rows(LG.requests_per_ip_hour(access))


def test_replayed_hourly_batch_adds_nothing_twice(spark):
    from sparktally.sources.tables import StreamChangedError, table_add_by_partition
    db = workspace(spark, None)
    rows = [("1.1.1.1", "2026-03-05 10:00:00", 2), ("1.1.1.1", "2026-03-06 11:00:00", 1)]
    delta = spark.createDataFrame(rows, "ip string, hour string, requests long").select(
        "ip", F.col("hour").cast("timestamp_ntz").alias("hour"), "requests").withColumn("day", F.to_date("hour"))
    for batch_id in (0, 0, 1, 1):
        table_add_by_partition(delta, f"{db}.h", ["ip", "hour"], "requests", "day", batch_id, "stream 1")
    got = sorted((str(r.hour), r.requests) for r in read_table(spark, f"{db}.h").collect())
    assert got == [("2026-03-05 10:00:00", 4), ("2026-03-06 11:00:00", 2)]
    # A stream with a new checkpoint counts its batches anew; its counts must not vanish silently.
    with pytest.raises(StreamChangedError):
        table_add_by_partition(delta, f"{db}.h", ["ip", "hour"], "requests", "day", 0, "stream 2")


def test_run_costs_survive_restart_and_repeats(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    landing = tempfile.mkdtemp(prefix="run-")
    db = workspace(spark, None)
    ckpt = output_path(spark, db, "_checkpoints/costs")
    run_log = load(spark, data_dir, "run_log")

    def start(stream):
        return S.start_run_costs_by_config(stream, f"{db}.runs", f"{db}.summary", ckpt, available_now=True)

    # Every record arrives twice, in different deliveries.
    _run_twice(spark, start, landing, "run_log", run_log.unionByName(run_log))
    assert_same_rows(read_table(spark, f"{db}.summary").drop("bucket"), data_dir, S.RUN_COSTS_BY_CONFIG_SQL)
    batch = RN.failure_rate_by_config(RN.runs(run_log)).select("campaign", "configuration_id", "runs", "failures")
    assert _rows(read_table(spark, f"{db}.summary").drop("mean_cost", "bucket")) == _rows(batch)


def test_restartable_ingest_stores_each_valid_line_once(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    landing = tempfile.mkdtemp(prefix="run-")
    db = workspace(spark, None)
    runs_path, bad_path = output_path(spark, db, "runs"), output_path(spark, db, "bad")
    ckpt = output_path(spark, db, "_checkpoints/ingest")
    run_log = load(spark, data_dir, "run_log")

    def start(stream):
        queries = S.start_restartable_run_ingest(stream, runs_path, bad_path, ckpt, available_now=True)
        for q in queries[1:]:
            q.awaitTermination()
        return queries[0]

    _run_twice(spark, start, landing, "run_log", run_log.unionByName(run_log))
    stored = spark.read.schema(S.restartable_run_schema()).parquet(runs_path)
    assert_same_rows(stored, data_dir, S.RESTARTABLE_RUNS_SQL)


def test_hourly_stream_query_equals_the_batch_report(spark, data_root):
    from sparktally.plans import logs
    data_dir = os.path.join(data_root, "sf0.01")
    assert _rows(S.stream_requests_per_ip_hour(spark, data_dir)) == _rows(logs.requests_per_ip_hour(spark, data_dir))
