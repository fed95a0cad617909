"""The jobs read directories of text files as well as tables, with the same results."""

import os

from sparktally.operators import logs as LG
from sparktally.operators import text as TX
from sparktally.plans import logs, text
from sparktally.plans.common import load, output_path, workspace
from sparktally.sources.tables import read_table, table_overwrite


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_files(base, rows):
    """rows: (relative path, line) in order; one text file per path."""
    files = {}
    for path, line in rows:
        files.setdefault(path, []).append(line)
    for path, lines in files.items():
        full = os.path.join(base, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as out:
            out.write("\n".join(lines) + "\n")


def test_corpus_over_files_equals_corpus_over_table(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    books = load(spark, data_dir, "book_lines").orderBy("source", "line_no")
    rows = [(r.source, r.line.removesuffix("\r")) for r in books.collect()]
    _write_files(str(tmp_path / "corpus"), rows)
    stops = load(spark, data_dir, "stop_words")
    db = workspace(spark, None)
    from_files = text.corpus_word_count_over_files(spark, str(tmp_path / "corpus"), stops, db)
    assert _rows(from_files) == _rows(TX.word_count_by_source(books.select("source", "line"), stops))


def test_log_hits_over_files_equal_hits_over_table(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    access = load(spark, data_dir, "access_lines").orderBy("instance", "file_name", "line_no")
    # Compressed names are left out of the files: the reader would try to decompress them.
    plain = [(f"{r.instance}/{r.file_name}", r.line.removesuffix("\r")) for r in access.collect()
             if not r.file_name.endswith(".gz")]
    _write_files(str(tmp_path / "files"), plain)
    db = workspace(spark, None)
    table_overwrite(load(spark, data_dir, "stored_ip_counts"), f"{db}.stored_ip_counts")
    batch = logs.log_ip_hits_over_files(spark, str(tmp_path / "files" / "*"), f"{db}.stored_ip_counts",
                                        output_path(spark, db, "ip_info"), f"{db}.batch")
    assert _rows(batch) == _rows(LG.ip_hit_counts(access))
    stored = read_table(spark, f"{db}.stored_ip_counts")
    assert stored.count() == stored.select("word").distinct().count()


def test_log_records_over_files_skip_empty_and_whitespace_lines(spark, tmp_path):
    # Made-up log lines for the test.
    lines = ["a b 1.2.3.4\tx - t1 \"GET / x\"", "   ", "", "\"a b\" c 9.9.9.9 - t2", "short"]
    _write_files(str(tmp_path / "logs"), [("d/x.txt", line) for line in lines])
    db = workspace(spark, None)
    got = logs.log_records_ingest_over_files(spark, str(tmp_path / "logs" / "d"), f"{db}.logs")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(
        [("1.2.3.4", "t1"), ("9.9.9.9", "t2"), (None, None)], key=repr)


def test_numbered_lines_follow_file_order_across_splits(spark, tmp_path):
    from sparktally.sources.readers import scan_numbered_lines
    folder = tmp_path / "sheets"
    texts = {f"s{i}.txt": [f"line {i}-{n} " + "x" * (n % 7) for n in range(1, 400 + 50 * i)] for i in range(3)}
    texts["empty.txt"] = []
    for name, lines in texts.items():
        _write_files(str(folder), [(name, line) for line in lines] or [])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = scan_numbered_lines(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file), {})[r.line_no] = r.line
    for name, lines in texts.items():
        if lines:
            assert by_file[name] == {n: line for n, line in enumerate(lines, start=1)}


def test_run_log_over_files_equals_run_log_table(spark, data_root, tmp_path):
    from sparktally.operators import runs as RN
    from sparktally.sources.readers import scan_run_log_lines
    data_dir = os.path.join(data_root, "odd")
    table = load(spark, data_dir, "run_log")
    campaign, scenario = table.select("campaign", "scenario").orderBy("campaign").first()
    rows = table.where(f"campaign = '{campaign}'").orderBy("file_name", "line_no").collect()
    _write_files(str(tmp_path / campaign), [(r.file_name, r.line) for r in rows])
    from_files = scan_run_log_lines(spark, str(tmp_path / campaign), campaign, scenario)
    # The table repeats whole day files, so positions in the written files are the line numbers.
    positions, expected = {}, []
    for r in rows:
        positions[r.file_name] = positions.get(r.file_name, 0) + 1
        expected.append((campaign, scenario, r.file_name, positions[r.file_name], r.line))
    assert _rows(from_files) == sorted(expected)
    assert _rows(RN.run_costs(RN.runs(from_files))) == _rows(RN.run_costs(RN.runs(
        table.where(f"campaign = '{campaign}'"))))


def test_numbered_lines_decode_file_names(spark, tmp_path):
    from sparktally.sources.readers import scan_numbered_lines
    _write_files(str(tmp_path / "d"), [("My Book+1.txt", "a"), ("My Book+1.txt", "b")])
    got = sorted((os.path.basename(r.file), r.line_no, r.line) for r in scan_numbered_lines(spark, str(tmp_path / "d")).collect())
    assert got == [("My Book+1.txt", 1, "a"), ("My Book+1.txt", 2, "b")]
