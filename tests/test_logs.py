"""Hit counting, repeats, replays and heavy hitters on built log lines."""

from sparktally.operators import logs as LG


def _access(spark, rows):
    return spark.createDataFrame(
        [(i + 1, inst, f, n, line) for i, (inst, f, n, line) in enumerate(rows)],
        "line_id long, instance string, file_name string, line_no long, line string")


def test_only_txt_files_are_counted(spark):
    # Made-up log lines for the test.
    rows = [("t1", "a.txt", 1, "x 1.2.3.4 y"), ("t1", "a.TXT", 1, "x 1.2.3.4 y"), ("t1", "a.log", 1, "1.2.3.4"),
            ("t1", "a.txt.gz", 1, "1.2.3.4"), ("t1", "a.txt", 2, "x 1.2.3.4 y"), ("t1", "a.txt", 3, "no address")]
    assert [tuple(r) for r in LG.ip_hit_counts(_access(spark, rows)).collect()] == [("1.2.3.4", 2)]


def test_repeated_lines_need_the_previous_line_and_text(spark):
    rows = [("t", "f", 1, "a"), ("t", "f", 2, "a"), ("t", "f", 3, "A"), ("t", "f", 4, "  "), ("t", "f", 5, "  "),
            ("t", "g", 1, "A"), ("u", "f", 1, "A")]
    got = sorted(r.line_no for r in LG.repeated_log_lines(_access(spark, rows)).collect())
    assert got == [2]


def test_repeats_across_blocks_and_gaps(spark):
    rows = [("t", "f", n, text) for n, text in
            [(1, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "c"), (9, "c"), (10, "d"), (25, "d"), (26, " ")]]
    for block in (1, 2, 4, 100):
        got = sorted(r.line_no for r in LG.repeated_log_lines(_access(spark, rows), block).collect())
        assert got == [3, 5, 9, 25], block


def test_replay_applies_training_then_test_in_name_order(spark):
    rows = [("test_01", "x.txt", 1, "1.1.1.1"), ("train_02", "x.txt", 1, "1.1.1.1"), ("train_02", "x.txt", 2, "1.1.1.1"),
            ("train_01", "x.txt", 1, "2.2.2.2"), ("other", "x.txt", 1, "3.3.3.3")]
    stored = spark.createDataFrame([("1.1.1.1", 7), ("9.9.9.9", 1)], "word string, count bigint")
    instances = spark.createDataFrame([("train_01", "training"), ("train_02", "training"), ("test_01", "test")],
                                      "instance string, split string")
    order = LG.instance_order(instances)
    final = {r.word: (r["count"], r.last_instance) for r in LG.replay_hit_upserts(
        LG.ip_hits_per_instance(_access(spark, rows)), stored, order).collect()}
    assert final == {"1.1.1.1": (1, "test_01"), "2.2.2.2": (1, "train_01"), "9.9.9.9": (1, None)}


def test_heavy_hitters_use_the_share_of_all_hits(spark):
    rows = [("t", "a.txt", i, "44.231.17.204") for i in range(30)] + \
           [("t", "a.txt", 100 + i, f"10.0.{i}.1") for i in range(200)]
    got = [tuple(r) for r in LG.heavy_hitter_ips(_access(spark, rows), 0.01).collect()]
    assert got == [("44.231.17.204", 30.0)]


def test_changes_against_the_stored_table(spark):
    rows = [("t", "a.txt", 1, "1.1.1.1"), ("t", "a.txt", 2, "2.2.2.2"), ("t", "a.txt", 3, "3.3.3.3")]
    stored = spark.createDataFrame([("1.1.1.1", 1), ("2.2.2.2", 5), ("4.4.4.4", 1)], "word string, count bigint")
    got = {r.word: r.change for r in LG.hit_count_changes(LG.ip_hit_counts(_access(spark, rows)), stored).collect()}
    assert got == {"1.1.1.1": "unchanged", "2.2.2.2": "changed", "3.3.3.3": "new"}


def test_prefix_count_counts_addresses_not_hits(spark):
    stored = spark.createDataFrame([("44.1.1.1", 90), ("144.44.1.2", 1), ("4.44.4.4", 1), ("44.2.2.2", 1)],
                                   "word string, count bigint")
    assert LG.prefix_count(stored, "44.").collect()[0].total == 2


def test_null_address_group_counts_zero(spark):
    logs = spark.createDataFrame([("1.2.3.4", "t"), (None, None), ("1.2.3.4", "u")], "ip string, time string")
    assert sorted((r.ip or "", r["count"]) for r in LG.requests_per_ip(logs).collect()) == [("", 0), ("1.2.3.4", 2)]


def test_instance_run_applies_and_restores_settings(spark, data_root):
    import os
    from sparktally.plans import logs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    table, cost = logs.log_ip_hits_for_instance_run(
        spark, os.path.join(data_root, "sf0.001"), "test_01",
        settings={"sqlShufflePartitions": "3", "executorMemory": "4G", "shuffleCompress": "true"})
    assert 0 < cost < 100000000
    assert table.count() > 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_busiest_address_per_day_matches_brute_force(spark):
    import collections
    # Made-up log lines for the test.
    lines = [f"w GET {ip}\tu - 2026-03-0{d}T10:00:00 \"/\" 200 1 \"-\"" for d, ip in
             [(1, "1.1.1.1"), (1, "1.1.1.1"), (1, "2.2.2.2"), (2, "3.3.3.3"), (2, "2.2.2.2"), (2, "bad"), (3, "9.9.9.9")]]
    lines += ["w GET 4.4.4.4\tu - not-a-time", "   "]
    rows = [("t", "a.txt", i + 1, line) for i, line in enumerate(lines)]
    got = {str(r.day): (r.requests, r.top_ip, r.top_requests, r.top_share)
           for r in LG.busiest_address_per_day(_access(spark, rows)).collect()}
    per_day = collections.defaultdict(collections.Counter)
    for d, ip in [(1, "1.1.1.1"), (1, "1.1.1.1"), (1, "2.2.2.2"), (2, "3.3.3.3"), (2, "2.2.2.2"), (2, "bad"), (3, "9.9.9.9")]:
        per_day[f"2026-03-0{d}"][ip] += 1
    want = {}
    for day, counts in per_day.items():
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        total = sum(counts.values())
        want[day] = (total, top[0], top[1], top[1] / total)
    assert got == want


def test_status_counts_per_instance(spark):
    # Made-up log lines.
    line = 's GET 10.0.0.1 - 2026-03-05T10:00:00 "/a b" {} 17 "agent"'
    rows = [("x", line.format(200)), ("x", line.format(204) + "\r"), ("x", line.format("20")), ("x", ""), ("x", "torn"), ("y", line.format(503))]
    counts = LG.status_counts_per_instance(spark.createDataFrame(rows, "instance string, line string"))
    assert {tuple(row) for row in counts.collect()} == {("x", "2xx", 2), ("x", None, 2), ("y", "5xx", 1)}


def test_lines_of_spaces_and_control_characters_are_no_records(spark):
    rows = [("x", "a.txt", i, line) for i, line in enumerate(["", " ", "\t \x01\r", "   \r", " ", "a b 1.2.3.4\tu"])]
    lines = _access(spark, rows)
    assert [tuple(row) for row in LG.project_log_fields(lines).collect()] == [(None, None), ("1.2.3.4", None)]
    assert [tuple(row) for row in LG.status_counts_per_instance(lines).collect()] == [("x", None, 2)]
