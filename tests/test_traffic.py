"""Visits, busy networks and page traffic, checked by brute force."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from sparktally.operators import logs as LG
from sparktally.operators import traffic as TR
from sparktally.operators.templates import line_templates
from sparktally.plans import logs, traffic

DAY = dt.datetime(2026, 3, 5, 23, 0)


def expected_visits(requests, gap=1800):
    """Walk through each address's requests in order."""
    times = defaultdict(list)
    for ip, ts in requests:
        times[ip].append(ts)
    found = []
    for ip, moments in times.items():
        for ts in sorted(moments):
            if found and found[-1][0] == ip and (ts - found[-1][2]).total_seconds() <= gap:
                found[-1][2], found[-1][3] = ts, found[-1][3] + 1
            else:
                found.append([ip, ts, ts, 1])
    return sorted(map(tuple, found))


def test_visits_equal_a_walk_through_the_requests(spark):
    draw = random.Random(2)
    # Exactly the gap apart and a second more; past midnight; a visit of two days; repeated and single requests.
    steps = {"a": [0, 1800, 3601, 3601, 5402], "b": range(0, 172_800, 1800), "c": [5], "d": [draw.randrange(400_000) for _ in range(400)], "e": [-3_000_000_000, 7]}
    requests = [(ip, DAY + dt.timedelta(seconds=s)) for ip, seconds in steps.items() for s in seconds]
    draw.shuffle(requests)
    frame = spark.createDataFrame(requests, "ip string, ts timestamp_ntz")
    assert sorted(map(tuple, TR.client_visits(frame).collect())) == expected_visits(requests)
    assert sorted(map(tuple, TR.client_visits(frame, 60).collect())) == expected_visits(requests, 60)
    assert TR.client_visits(frame.where("false")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_visits_hold_every_request_of_the_log(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = traffic.client_visits(spark, folder).collect()
    assert sum(row.requests for row in found) == sum(row.requests for row in logs.daily_distinct_ips(spark, folder).collect())
    requests = LG.timed_records(logs.load(spark, folder, "access_lines")).where(traffic.is_valid_ipv4("ip")).collect()
    assert sorted(map(tuple, found)) == expected_visits(map(tuple, requests))


def expected_networks(hits, least, widest=8):
    """Settle every network of every length, from single addresses on."""
    numbers = {sum(int(part) << shift for part, shift in zip(ip.split("."), (24, 16, 8, 0), strict=True)): n for ip, n in hits.items()}
    free, found = dict(numbers), []
    for length in range(32, widest - 1, -1):
        own, everything = Counter(), Counter()
        for number, n in numbers.items():
            everything[number >> (32 - length)] += n
            own[number >> (32 - length)] += n if number in free else 0
        for network, n in own.items():
            if n and n >= least:
                address = network << (32 - length)
                found.append((".".join(str(address >> s & 255) for s in (24, 16, 8, 0)) + f"/{length}", length, everything[network], n))
                free = {number: k for number, k in free.items() if number >> (32 - length) != network}
    return sorted(found)


def test_busy_networks_equal_settling_every_network(spark):
    draw = random.Random(6)
    for widest, share in [(8, "0.01"), (20, "0.05"), (16, "0.3")]:
        hits = {f"{draw.choice([10, 11, 44, 255])}.{draw.choice([0, 1, 200])}.{draw.randrange(4)}.{draw.randrange(256)}": draw.choice([1, 1, 2, 30]) for _ in range(700)}
        hits["9.9.9.9"] = 0
        hits["9.9.9.9"] = (100 - sum(hits.values())) % 100 + 100  # a round total, so that some network may have exactly the share
        frame = spark.createDataFrame(list(hits.items()), "ip string, hits bigint")
        found = TR.busy_networks(frame, share, widest).collect()
        assert sorted(map(tuple, found)) == expected_networks(hits, float(share) * sum(hits.values()), widest)
    exact = spark.createDataFrame([("1.2.3.4", 1), ("200.0.0.1", 99)], "ip string, hits bigint")
    assert {row.network for row in TR.busy_networks(exact).collect()} == {"1.2.3.4/32", "200.0.0.1/32"}
    assert TR.busy_networks(exact.where("false")).collect() == []


def test_busy_networks_of_the_log(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    hits = {row.ip: row.hits for row in logs.enriched_ip_hits(spark, folder).where("is_valid").collect()}
    found = sorted(map(tuple, traffic.busy_networks(spark, folder).collect()))
    assert found == expected_networks(hits, sum(hits.values()) / 100)


def test_page_traffic(spark, tmp_path):
    # Made-up log lines.
    line = 's GET {} - {} "{}" {} {} "agent"'
    day, late = "2026-03-05T10:00:00", "2026-03-01T23:59:59"
    fields = [("1.1.1.1\tu", day, "/a?x=1", 200, 10), ("1.1.1.1\tu", day, "/a", 404, 5), ("bad", day, "/a", "5x", "12345678901234"), ("", day, "/a", 500, "-"),
              ("1.1.1.1", late, "/a", 503, 7), ("2.2.2.2", "soon", "/a", 200, 1), ("2.2.2.2", day, "?x", 200, 1), ("2.2.2.2", day, "", 200, 1)]
    rows = [(i, line.format(*values)) for i, values in enumerate(fields)] + [(20, "   "), (21, "torn")]
    records = TR.page_records(spark.createDataFrame(rows, "line_id long, line string"))
    assert {(str(r.day), *r[1:]) for r in TR.page_traffic(records).collect()} == {("2026-03-05", "/a", 4, 2, 2, 15), ("2026-03-01", "/a", 1, 1, 1, 7)}
    assert {(r.line_id, r.reason) for r in records.where("reason is not null").collect()} == {(5, "no_readable_time"), (6, "no_page"), (7, "no_page"), (21, "no_readable_time")}


def test_page_traffic_is_stored_by_day(spark, data_root):
    from sparktally.plans.common import workspace
    folder, database = os.path.join(data_root, "sf0.001"), workspace(spark, None)
    for _ in range(2):
        report = traffic.page_traffic_job(spark, folder, database)
    rejects = spark.table(f"{database}.page_traffic_rejects").count()
    assert sum(row.requests for row in report.collect()) + rejects == logs.project_log_fields(spark, folder).count()
    assert spark.sql(f"SHOW PARTITIONS {database}.page_traffic").count() == report.select("day").distinct().count()


def test_templates_do_not_depend_on_partitions(spark):
    draw = random.Random(5)
    # Made-up log lines.
    lines = [f"{draw.choice('xy')} GET /{draw.choice('abcdefghijklmnopq')} {draw.choice(['ok', 'bad'])} {draw.random()}" for _ in range(300)]
    lines += [f"start {draw.choice('abcdefghijklmnopq')} {draw.choice('ab')}{draw.randrange(3)}\r" for _ in range(200)] + ["", "start", "torn line", "a <*> b c"]
    frame = spark.createDataFrame([*enumerate(lines), (999, None)], "line_id long, line string")
    found = [sorted(map(tuple, line_templates(frame.repartition(n, "line")).collect())) for n in (1, 7)]
    assert found[0] == found[1]
    counts = {template: n for template, n, _ in found[0]}
    assert sum(counts.values()) == len(lines)
    assert counts["start"] == counts[""] == counts["torn line"] == 1
    assert sum(n for template, n in counts.items() if template.startswith("start <*> ")) == 200
    assert {template for template in counts if "GET" in template} == {f"{a} GET <*> {b} #.#" for a in "xy" for b in ("ok", "bad")}
    assert all(lines[first].split(" ")[0] in (template.split(" ")[0], "") for template, _, first in found[0])
