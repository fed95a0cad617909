"""Order in blocks, fronts, shifts and speed-up ranges on built rows."""

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sparktally.operators import phrases as PH
from sparktally.operators import run_series as RS
from sparktally.operators.in_order import in_order
from sparktally.operators.speedups import speedup_ranges


def test_totals_and_next_values_run_over_blocks(spark):
    rows = [("a", i, i * i) for i in [*range(0, 40, 3), 77, 95]] + [("b", 12, 5)]
    frame = spark.createDataFrame(rows, "name string, at int, value int").withColumn("block", F.floor(F.col("at") / 10))
    found = in_order(frame, ["name"], "block", ["at"], before={"sum": F.col("value")}, following={"next": F.col("at")}).collect()
    for name, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group)
        want = [(at, sum(v for _, _, v in group[:i]), group[i + 1][1] if i + 1 < len(group) else None) for i, (_, at, _) in enumerate(group)]
        assert sorted((row.at, row.sum, row.next) for row in found if row.name == name) == want


def test_phrases_run_over_lines_and_blocks_but_not_sources(spark, monkeypatch):
    monkeypatch.setattr(PH, "BLOCK_LINES", 2)
    lines = [(1, "A", 1, "The end,"), (2, "A", 2, " \r"), (3, "A", 7, "of the"), (4, "A", 8, "the end"), (5, "a", 1, "of"), (6, "A", 8, "of THE end")]
    index = PH.word_positions(spark.createDataFrame(lines, "line_id long, source string, line_no long, line string"))
    asked = ["end of the", "the the", "The", "...", "end of the", "of", "the end of the end"]
    found = {phrase: set() for phrase in asked}
    for row in PH.find_phrases(index, asked).collect():
        found[row.phrase].add((row.line_id, row.position))
    assert found == {"end of the": {(1, 2), (4, 2)}, "the the": {(3, 2)}, "The": {(1, 1), (3, 2), (4, 1), (6, 2)}, "...": set(),
                     "of": {(3, 1), (5, 1), (6, 1)}, "the end of the end": {(4, 1)}}


def test_front_equals_comparing_all_pairs():
    draw = random.Random(1)
    rows = [("s", "c", i, draw.randrange(1, 5), draw.randrange(4) / 4, float(draw.randrange(9))) for i in range(200)]
    frame = pd.DataFrame(rows, columns=["scenario", "campaign", "configuration_id", "runs", "failure_rate", "mean_seconds"])
    beaten = {
        a[2] for a, b in itertools.product(rows, rows)
        if b[5] <= a[5] and b[4] <= a[4] and b[3] >= a[3] and (b[5], b[4], b[3]) != (a[5], a[4], a[3])
    }
    assert set(RS.not_beaten(frame)["configuration_id"]) == {row[2] for row in rows} - beaten


def test_touching_runs_and_shifts(spark):
    start = dt.datetime(2026, 3, 5, 23, 50)

    def at(minutes):
        return start + dt.timedelta(minutes=minutes)

    runs = [(0, 10), (10, 20), (5, 15), (15, 16), (300, 310), (301, 301), (305, 302)]
    frame = spark.createDataFrame([(at(a), at(b)) for a, b in runs], "begin_ts timestamp_ntz, end_ts timestamp_ntz")
    found = sorted((row.period_start, row.period_end, row.running) for row in RS.runs_in_progress(frame).collect())
    assert found == [(at(0), at(5), 1), (at(5), at(16), 2), (at(16), at(20), 1), (at(300), at(310), 1)]

    # Made-up series: a planted shift at the eighth run, none, all equal, and one too short.
    draw = random.Random(3)
    series = {"shift": [100 + draw.random() for _ in range(7)] + [130 + draw.random() for _ in range(9)],
              "flat": [100 + draw.random() for _ in range(30)], "same": [12.1] * 12, None: [1.0] * 9}
    rows = [("all", name, 1, "c", i, at(600 * i), at(600 * i) + dt.timedelta(seconds=cost), True) for name, costs in series.items() for i, cost in enumerate(costs)]
    rows += [("all", "flat", 1, "c", 99, at(9), at(9999), False), ("all", "flat", 2, "c", 99, at(9), at(9999), True)]
    schema = "scenario string, instance string, configuration_id long, campaign string, instance_id long, begin_ts timestamp_ntz, end_ts timestamp_ntz, execution_status boolean"
    found = {row.instance: row for row in RS.run_time_shifts(spark.createDataFrame(rows, schema)).collect()}
    assert (found["shift"].split_at, found["shift"].shifted) == (at(4200), True) and found["shift"].mean_after > 129
    assert found["flat"].runs == 30 and not found["flat"].shifted
    assert (found["same"].split_at, found["same"].shifted) == (at(3000), False)
    assert found[None].runs == 9 and found[None].split_at is None and found[None].shifted is None


def test_speedup_ranges_match_draws_of_the_samples(spark, monkeypatch):
    draw = np.random.default_rng(9)
    groups = {"Default": draw.normal(500, 30, 12), "1": draw.normal(200, 20, 6), "2": draw.normal(480, 90, 40), "3": draw.normal(5, 1, 5), "4": np.array([0.0] + [9.0] * 8)}
    rows = [("s", "all", name, float(x)) for name, values in groups.items() for x in values] + [("no default", "all", "1", 1.0)]
    frame = spark.createDataFrame(rows, "study string, scenario string, config string, seconds double")
    found = {row.config: row for row in speedup_ranges(frame).collect()}
    assert set(found) == {"1", "2", "3", "4"}
    for name in ("1", "2"):
        means = [draw.choice(groups[group], (200_000, len(groups[group]))).mean(axis=1) for group in ("Default", name)]
        edges = np.quantile(means[0] / means[1], [0.005, 0.05, 0.95, 0.995])
        assert edges[0] <= found[name].low <= edges[1] and edges[2] <= found[name].high <= edges[3]
    assert found["3"].speedup > 1 and found["3"].low is None
    assert found["4"].speedup is None and found["4"].high is None
    # The same in blocks of few values, and again with the rows in another order.
    from sparktally.operators import speedups
    monkeypatch.setattr(speedups, "BLOCK_VALUES", 10)
    blocks = {row.config: row for row in speedup_ranges(frame).collect()}
    assert abs(blocks["2"].low / found["2"].low - 1) < 0.02 and abs(blocks["2"].high / found["2"].high - 1) < 0.02
    again = speedup_ranges(spark.createDataFrame(rows[::-1], frame.schema)).collect()
    assert {row.config: (row.low, row.high) for row in again} == {name: (row.low, row.high) for name, row in blocks.items()}


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_lists_of_frequent_words_stay_spread(spark):
    lines = spark.createDataFrame([("a", 1, 1, "of the of the"), ("a", 2, 2, "end")], "source string, line_no long, line_id long, line string")
    plan = _plan(PH.find_phrases(PH.word_positions(lines), ["of the"]))
    assert "hashpartitioning(word" not in plan and "SortAggregate" not in plan.split("BroadcastHashJoin")[0]
