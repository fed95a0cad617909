"""Plan shapes and invariants: what runs where, and how often data moves."""

import os

import pytest

from sparktally.operators import logs as LG
from sparktally.operators import text as TX
from sparktally.plans import runs, text
from sparktally.plans.common import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_word_counts_scan_once_and_shuffle_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = load(spark, data_dir, "book_lines").select("source", "line")
    plan = _plan(TX.word_count_by_source(lines, ["the", "a"]))
    assert plan.count("FileScan parquet") == 1
    assert _exchanges(plan) == 1
    assert "partial_count" in plan


def test_hit_counts_push_the_file_filter_and_prune_columns(spark, data_root):
    plan = _plan(LG.ip_hit_counts(load(spark, os.path.join(data_root, "sf0.001"), "access_lines")))
    assert plan.count("FileScan parquet") == 1 and _exchanges(plan) == 1
    assert "StringEndsWith(file_name,.txt)" in plan
    assert "ReadSchema: struct<file_name:string,line:string>" in plan
    assert plan.count("regexp_extract") == 1


def test_log_fields_are_parsed_once(spark, data_root):
    plan = _plan(LG.daily_distinct_ips(load(spark, os.path.join(data_root, "sf0.001"), "access_lines")))
    assert plan.count("from_csv(") == 1


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_per_source_counts_sum_to_totals(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    per_source = text.corpus_word_count_job(spark, data_dir)
    summed = {r.word: r.total for r in per_source.groupBy("word").agg({"count": "sum"})
              .withColumnRenamed("sum(count)", "total").collect()}
    totals = {r.word: r["count"] for r in text.word_count_total(spark, data_dir).collect()}
    assert summed == totals


def test_hits_sum_to_matching_lines(spark, data_root):
    access = load(spark, os.path.join(data_root, "sf0.01"), "access_lines")
    total = LG.ip_hit_counts(access).agg({"count": "sum"}).collect()[0][0]
    matching = LG.hits(access).count()
    assert total == matching
