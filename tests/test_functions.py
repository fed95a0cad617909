"""Expression-level rules checked against Python's own definitions."""

import ipaddress
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparktally.functions import address as A
from sparktally.functions import text as T
from sparktally.functions.numbers import comma_decimal_value


def _python_valid(ip: str) -> bool:
    try:
        ipaddress.IPv4Address(ip)
        return True
    except ValueError:
        return False


octet_text = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["00", "01", "010", "099", "255", "256", "999"]))
dotted = st.tuples(octet_text, octet_text, octet_text, octet_text).map(".".join)


@settings(max_examples=40, deadline=None)
@given(st.lists(dotted, min_size=1, max_size=60))
def test_validity_and_privacy_follow_ipaddress(spark, ips):
    rows = spark.createDataFrame([(ip,) for ip in ips], "ip string").select(
        "ip", A.is_valid_ipv4("ip").alias("valid"), A.is_private_ipv4("ip").alias("private")
    ).collect()
    for r in rows:
        expected_valid = _python_valid(r.ip)
        assert r.valid == expected_valid, r.ip
        expected_private = ipaddress.IPv4Address(r.ip).is_private if expected_valid else None
        assert r.private == expected_private, r.ip


def test_range_edges_match_ipaddress(spark):
    edges = []
    for lo, hi in A.PRIVATE_RANGES:
        for ip in (lo, hi):
            v = int(ipaddress.IPv4Address(ip))
            edges += [str(ipaddress.IPv4Address(max(v - 1, 0))), ip, str(ipaddress.IPv4Address(min(v + 1, 2**32 - 1)))]
    edges += ["100.64.0.1", "224.0.0.1", "192.0.0.9", "192.0.0.10", "192.0.0.8", "192.0.0.11"]
    rows = spark.createDataFrame([(ip,) for ip in edges], "ip string").select(
        "ip", A.is_private_ipv4("ip").alias("p")
    ).collect()
    for r in rows:
        assert r.p == ipaddress.IPv4Address(r.ip).is_private, r.ip


LOOSE = re.compile(r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})")

line_text = st.text(alphabet=st.sampled_from(list("0123456789.. abc:/-\t١")), max_size=40)


@settings(max_examples=30, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=50))
def test_first_address_is_pythons_leftmost_match(spark, lines):
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string").select(
        "i", A.first_ipv4("line").alias("ip")
    ).collect()
    for r in rows:
        m = LOOSE.search(lines[r.i])
        assert r.ip == (m.group(1) if m else None)


def test_documented_extraction_cases(spark):
    cases = {
        "44.1.2.3 GET /a": "44.1.2.3",
        "from 44.1.2.3 via 10.0.0.1": "44.1.2.3",
        "client=172.31.255.255:80": "172.31.255.255",
        "Chrome/120.0.0.0 8.8.8.8": "120.0.0.0",
        "1234.5.6.7890": "234.5.6.789",
        "no address here": None,
        "::1 ipv6 only": None,
    }
    rows = spark.createDataFrame(list(cases), "string").select("value", A.first_ipv4("value").alias("ip")).collect()
    assert {r.value: r.ip for r in rows} == cases


def test_invalid_reasons(spark):
    cases = {"999.12.3.4": "out_of_range", "010.1.1.1": "leading_zero", "1.2.3.4": None, "0.0.0.0": None,
             "256.01.1.1": "out_of_range"}
    rows = spark.createDataFrame(list(cases), "string").select("value", A.invalid_reason("value").alias("r")).collect()
    assert {r.value: r.r for r in rows} == cases


def _python_clean_tokens(line: str) -> list[str]:
    cleaned = re.sub(r"[^a-zA-Z0-9\s]", "", line).lower()
    return [t for t in re.split(r"[ \r\n]", cleaned) if t]


text_chars = st.sampled_from(list("aZ9 -'!,.\t\r\n\xa0\u2003\u200b\u3000\u0085\x1c\xe9\u2019\u0130\u2014") + ["ab", "Cd"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(text_chars, max_size=25).map("".join), min_size=1, max_size=30))
def test_clean_tokens_follow_python_whitespace(spark, lines):
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string").select(
        "i", T.clean_tokens("line").alias("t")
    ).collect()
    for r in rows:
        assert list(r.t) == _python_clean_tokens(lines[r.i]), repr(lines[r.i])


def test_documented_cleaning_cases(spark):
    # Made-up lines for the test.
    lines = ["The whale, the WHALE!\r", "Don't  stop; it's well-known", "whale café 42", "sea\tfoam ---"]
    rows = spark.createDataFrame([(s,) for s in lines], "line string").select(T.clean_tokens("line").alias("t")).collect()
    assert [list(r.t) for r in rows] == [
        ["the", "whale", "the", "whale"], ["dont", "stop", "its", "wellknown"], ["whale", "caf", "42"], ["sea\tfoam"],
    ]


def test_raw_tokens_keep_punctuation(spark):
    rows = spark.createDataFrame([("The whale, the WHALE!\r\nsea\tfoam",)], "line string").select(
        T.raw_tokens("line").alias("t")).collect()
    assert list(rows[0].t) == ["the", "whale,", "the", "whale!", "sea\tfoam"]


def test_source_key(spark):
    names = ["My Book.txt", "Été à X.txt", "a  b.TXT", "b+c.txt"]
    rows = spark.createDataFrame([(n,) for n in names], "s string").select(T.source_key("s").alias("k")).collect()
    assert [r.k for r in rows] == [n.replace(" ", "_").lower() for n in names]


def test_comma_decimal(spark):
    cases = {" 175,5 ": 175.5, "176.596202": 176.596202, "1,2,3": None, "1.5,2": None, "abc": None, "": None,
             "-3": -3.0, "1e3": 1000.0, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    rows = df.select("t", comma_decimal_value("t").alias("v")).collect()
    assert {r.t: r.v for r in rows} == cases


def test_log_fields_match_sparks_csv_reader(spark, tmp_path):
    from sparktally.operators.logs import project_log_fields
    from sparktally.sources.readers import scan_delimited_log
    from sparktally.operators.logs import records_from_fields
    # Made-up log lines for the test.
    lines = ['a b 1.2.3.4\tx - 10:00 "GET / x"', '"a b" c 9.9.9.9 - 10:02', "a  b 5.6.7.8\tx - 10:01", "short",
             "  lead x 1.1.1.1 - t+00:00", 'a b "c d', "x y z w v u t s", 'a b c\\"d e f', "p q r s t\r"]
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "part.txt").write_text("\n".join(lines) + "\n")
    from_reader = records_from_fields(scan_delimited_log(spark, str(folder))).collect()
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    from_column = project_log_fields(df).collect()
    assert [tuple(r) for r in from_column] == [tuple(r) for r in from_reader]
    assert all(r.ip is None or "\t" not in r.ip for r in from_column)


def test_empty_lines_give_no_record_but_blank_ones_do(spark):
    from sparktally.operators.logs import project_log_fields
    df = spark.createDataFrame([("",), ("\r",), ("   ",), ("a b c d e",)], "line string")
    rows = project_log_fields(df).collect()
    assert [tuple(r) for r in rows] == [("c", "e")]


def test_log_time_parsing(spark):
    from sparktally.functions.records import parse_log_time
    cases = ["2026-03-05T10:00:00", "2026-03-05T10:00:00+00:00", "2026-03-05 10:00:00", "2026-13-05T10:00:00",
             "2026-03-05T10:00:00+01:00", "-"]
    rows = spark.createDataFrame([(c,) for c in cases], "t string").select(parse_log_time("t").alias("ts")).collect()
    got = [None if r.ts is None else r.ts.isoformat() for r in rows]
    assert got == ["2026-03-05T10:00:00", "2026-03-05T10:00:00", None, None, None, None]


def test_ip_info_on_invalid_modes(spark):
    from sparktally.operators.logs import ip_info
    df = spark.createDataFrame([("1.2.3.4",), ("999.1.1.1",)], "word string")
    kept = {r.ip: r.network for r in ip_info(df, on_invalid="null").collect()}
    assert kept == {"1.2.3.4": "1.2.3.4/32", "999.1.1.1": None}
    assert [r.ip for r in ip_info(df, on_invalid="drop").collect()] == ["1.2.3.4"]
    try:
        ip_info(df, on_invalid="error").collect()
        raised = False
    except Exception:
        raised = True
    assert raised


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(text_chars, max_size=25).map("".join), min_size=1, max_size=30))
def test_token_positions_follow_python(spark, lines):
    from sparktally.operators.text import token_rows
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")
    got = sorted((r.line_id, r.position, r.word) for r in token_rows(df).collect())
    want = sorted((i, p, w) for i, s in enumerate(lines) for p, w in enumerate(_python_clean_tokens(s), start=1))
    assert got == want


def test_patterns_do_not_end_before_a_trailing_line_separator(spark):
    from sparktally.functions.numbers import decimal_value
    from sparktally.functions.records import parse_log_time, strip_trailing_cr
    from sparktally.functions.runlog import run_time
    # Java's "$" would also match before a final U+0085, U+2028 or \r\n; these must all fail.
    row = spark.range(1).select(
        A.is_valid_ipv4(F.lit("1.2.3.4\u2028")).alias("ip"),
        decimal_value(F.lit("176.5\x85")).alias("number"),
        run_time(F.lit("2026-03-05 10:00:00\n")).alias("begin"),
        parse_log_time(F.lit("2026-03-05T10:00:00\x85")).alias("time"),
        strip_trailing_cr(F.lit("a\r\x85")).alias("line"),
    ).collect()[0]
    assert (row.ip, row.number, row.begin, row.time, row.line) == (False, None, None, None, "a\r\x85")


def test_clock_hour_ignores_the_session_time_zone(spark):
    from sparktally.functions.records import clock_hour
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # This hour does not exist on New York's clocks.
        hours = spark.sql("select timestamp_ntz'2026-03-08 02:30:05.25' as ts").select(clock_hour("ts").alias("hour"))
        assert hours.schema["hour"].dataType.simpleString() == "timestamp_ntz"
        assert str(hours.first().hour) == "2026-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
