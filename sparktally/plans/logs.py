"""Access-log jobs and reports over ``access_lines`` and the stored hit table."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.runlog import FAILED_RUN_COST
from sparktally.operators import logs as LG
from sparktally.plans.common import hit_table, load, output_path, workspace
from sparktally.sources.readers import scan_delimited_log, scan_text_glob
from sparktally.sources.tables import (
    export_csv,
    read_table,
    table_append,
    table_overwrite,
    table_truncate,
    table_upsert,
)

# Settings the log job can change on a running session, by tuner flag.
SESSION_SETTINGS = {
    "sqlShufflePartitions": "spark.sql.shuffle.partitions",
    "partitionOverwriteMode": "spark.sql.sources.partitionOverwriteMode",
}


def _access(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "access_lines")


def upsert_hits(batch: DataFrame, table: str, attributes_path: str, batch_table: str) -> DataFrame:
    """Store the batch, export its address attributes as CSV, then upsert its counts by word.

    The batch is written once as ``batch_table``, which cuts its lineage, and
    both outputs read it from there. An invalid address keeps its count and
    gets null attributes; it never fails the job. Returns the stored batch.
    """
    spark = batch.sparkSession
    table_overwrite(batch, batch_table)
    stored = read_table(spark, batch_table)
    export_csv(LG.ip_info(stored, "word", on_invalid="null"), attributes_path)
    table_upsert(stored, table, ["word"])
    return stored


def log_ip_hits_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Count lines per first address in ``*.txt`` logs, export attributes, upsert the counts.

    Returns the batch of counts ``(word, count)``.
    """
    db = workspace(spark, database)
    table = hit_table(spark, data_dir, db)
    batch = LG.ip_hit_counts(_access(spark, data_dir))
    return upsert_hits(batch, table, output_path(spark, db, "ip_info"), f"{db}.ip_hits_batch")


def log_ip_hits_over_files(spark: SparkSession, input_dir: str, hit_table_name: str, attributes_path: str,
                           batch_table: str) -> DataFrame:
    """``log_ip_hits_job`` over a directory of log files: every ``*.txt`` file is read.

    ``input_dir`` may be a glob over several input directories. Returns the
    stored batch of counts.
    """
    lines = scan_text_glob(spark, input_dir, "*.txt")
    hits = LG.extract_first_ip(lines)
    batch = hits.groupBy(F.col("ip").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    return upsert_hits(batch, hit_table_name, attributes_path, batch_table)


def log_records_ingest_over_files(spark: SparkSession, input_dir: str, logs_table: str) -> DataFrame:
    """Append the positional ``(ip, time)`` records of every log file in ``input_dir`` to ``logs_table``.

    The files are read by Spark's CSV reader with a space separator and
    double-quote quoting; like that reader, it skips lines holding only
    whitespace.
    """
    table_append(LG.records_from_fields(scan_delimited_log(spark, input_dir)), logs_table)
    return read_table(spark, logs_table)


def apply_settings(spark: SparkSession, settings: dict[str, str] | None) -> dict[str, str | None]:
    """Set the tuner's settings that a running session accepts.

    Returns the previous values, for ``restore_settings``. Executor sizing,
    shuffle compression and connector settings need a new application and
    are left to whoever launches it.
    """
    previous = {}
    for flag, value in (settings or {}).items():
        key = SESSION_SETTINGS.get(flag)
        if key is not None and value is not None:
            previous[key] = spark.conf.get(key, None)
            spark.conf.set(key, str(value))
    return previous


def restore_settings(spark: SparkSession, previous: dict[str, str | None]) -> None:
    """Put back the values ``apply_settings`` replaced (unset those that had none)."""
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def log_ip_hits_for_instance_run(spark: SparkSession, data_dir: str, instance: str = "test_01",
                                 settings: dict[str, str] | None = None,
                                 database: str | None = None) -> tuple[DataFrame, float]:
    """One run of the log job for one input directory, as the tuner launches it.

    Returns the stored hit table afterwards and the run's cost in seconds. A
    run that fails costs the failure penalty, and its error is logged.
    """
    db = workspace(spark, database)
    table = hit_table(spark, data_dir, db)
    previous = apply_settings(spark, settings)
    started = time.monotonic()
    try:
        batch = LG.hit_counts_for_instance(_access(spark, data_dir), instance)
        upsert_hits(batch, table, output_path(spark, db, f"ip_info_{instance}"), f"{db}.ip_hits_batch")
        cost = time.monotonic() - started
    except Exception:
        logging.getLogger(__name__).exception("the log job failed for %s", instance)
        cost = FAILED_RUN_COST
    finally:
        restore_settings(spark, previous)
    return read_table(spark, table), cost


def status_counts_per_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per HTTP status class in each input directory."""
    return LG.status_counts_per_instance(_access(spark, data_dir))


def log_ip_hits_for_instance(spark: SparkSession, data_dir: str, instance: str = "test_01") -> DataFrame:
    """The stored hit table after one log-job run for ``instance``; raises if the run fails."""
    table, cost = log_ip_hits_for_instance_run(spark, data_dir, instance)
    if cost == FAILED_RUN_COST:
        raise RuntimeError(f"the log job failed for {instance}; its error is in the log")
    return table


def ip_prefix_count_job(spark: SparkSession, data_dir: str, prefix: str = "44.",
                        database: str | None = None) -> DataFrame:
    """Stored addresses starting with ``prefix`` after the log job's upsert: ``(total)``."""
    db = workspace(spark, database)
    log_ip_hits_job(spark, data_dir, db)
    return LG.prefix_count(spark.table(f"{db}.stored_ip_counts"), prefix)


def log_records_ingest_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Parse positional ``(ip, time)`` records from every line and append them to ``logs``."""
    db = workspace(spark, database)
    table_append(LG.project_log_fields(_access(spark, data_dir)), f"{db}.logs")
    return spark.table(f"{db}.logs")


def log_requests_agg_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Count stored log records per address into ``logs_agg`` (overwrite).

    Without a database, the ``logs`` table is first filled by the ingest job.
    """
    db = database
    if db is None:
        db = workspace(spark, None)
        log_records_ingest_job(spark, data_dir, db)
    table_overwrite(LG.requests_per_ip(spark.table(f"{db}.logs")), f"{db}.logs_agg")
    return spark.table(f"{db}.logs_agg")


def scan_log_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of ``*.txt`` log files."""
    return LG.scan_txt_lines(_access(spark, data_dir))


def extract_first_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, ip)``: the first address on every line that has one."""
    return LG.extract_first_ip(_access(spark, data_dir).select("line_id", "line"))


def project_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, ip, time)`` by position from every non-empty line."""
    return LG.project_log_fields(_access(spark, data_dir), keep=["line_id"])


def ip_address_attributes(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Attribute table of every address counted from ``*.txt`` logs, exported as CSV."""
    db = workspace(spark, database)
    path = output_path(spark, db, "ip_info")
    export_csv(LG.ip_info(LG.ip_hit_counts(_access(spark, data_dir)), "word"), path)
    schema = "ip string, network string, version string, is_private string, broadcast string, " \
             "network_address string, subnet_mask string"
    return spark.read.schema(schema).option("header", True).csv(path)


def ip_attribute_columns(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The stored hit table's addresses with one column per attribute, exported as CSV."""
    db = workspace(spark, database)
    path = output_path(spark, db, "ip_info_columns")
    export_csv(LG.add_ip_columns(load(spark, data_dir, "stored_ip_counts"), "word"), path)
    schema = "word string, network string, version string, is_private string, broadcast string, " \
             "net_address string, netmask string"
    return spark.read.schema(schema).option("header", True).csv(path)


def ip_hit_counts_upsert(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The stored hit table after upserting the log job's batch by word.

    The batch is stored first, so that the key check and the merge read it instead of the log.
    """
    db = workspace(spark, database)
    table = hit_table(spark, data_dir, db)
    table_overwrite(LG.ip_hit_counts(_access(spark, data_dir)), f"{db}.ip_hits_batch")
    table_upsert(read_table(spark, f"{db}.ip_hits_batch"), table, ["word"])
    return spark.table(table)


def truncate_ip_counts(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The stored hit table after truncation: no rows, same schema."""
    db = workspace(spark, database)
    table = hit_table(spark, data_dir, db)
    table_truncate(spark, table)
    return spark.table(table)


def enriched_ip_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per first address of ``*.txt`` log lines, with whether it is valid and private."""
    return LG.enriched_ip_hits(_access(spark, data_dir))


def private_public_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and hits per class: invalid, private or public."""
    return LG.private_public_hits(_access(spark, data_dir))


def hits_by_first_octet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses and hits per leading number of the address text (a generalised prefix count)."""
    return LG.hits_by_first_octet(_access(spark, data_dir))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten addresses with the most ``*.txt`` log lines, ties broken by address text."""
    return LG.top_ips(_access(spark, data_dir), 10)


def invalid_address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched addresses that fail validation, with their hits and why (out of range or leading zero)."""
    return LG.invalid_address_report(_access(spark, data_dir))


def lines_without_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per log file, and how many of them hold no dotted quad."""
    return LG.lines_without_address(_access(spark, data_dir))


def repeated_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat the line right before them in the same file, such as client retries."""
    return LG.repeated_log_lines(_access(spark, data_dir))


def requests_per_ip_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional records per client address and the clock hour their time names."""
    return LG.requests_per_ip_hour(_access(spark, data_dir))


def daily_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct valid client addresses per day."""
    return LG.daily_distinct_ips(_access(spark, data_dir))


def crawler_share_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's busiest client address and its share of the day's records, to watch a crawler's weight."""
    return LG.busiest_address_per_day(_access(spark, data_dir))


def approx_distinct_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and an estimate of its distinct valid client addresses (about 1% error)."""
    return LG.approx_distinct_ips_per_day(_access(spark, data_dir))


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses sending at least one percent of all ``*.txt`` log lines, with their hits."""
    return LG.heavy_hitter_ips(_access(spark, data_dir), 0.01)


def ip_hits_per_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per first address within each input directory: the batch one log-job run produces."""
    return LG.ip_hits_per_instance(_access(spark, data_dir))


def hit_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the log job's upsert would change in the stored hit table."""
    batch = LG.ip_hit_counts(_access(spark, data_dir))
    return LG.hit_count_changes(batch, load(spark, data_dir, "stored_ip_counts"))


def replay_instance_hit_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final stored hit table after one log-job upsert per listed instance, in order."""
    order = LG.instance_order(load(spark, data_dir, "run_instances"))
    per_instance = LG.ip_hits_per_instance(_access(spark, data_dir))
    return LG.replay_hit_upserts(per_instance, load(spark, data_dir, "stored_ip_counts"), order)


# DuckDB statements that restate what the queries above return, over the
# input tables registered as views under their names. Tests compare each query
# with its statement.

_HITS = r"""
WITH hit_lines AS (
    SELECT instance, file_name,
           regexp_extract(line, '([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})', 1) AS ip
    FROM access_lines WHERE ends_with(file_name, '.txt')
), hits AS (SELECT instance, file_name, ip FROM hit_lines WHERE ip <> ''
), batch AS (SELECT ip AS word, CAST(count(*) AS BIGINT) AS count FROM hits GROUP BY ip)
"""

# Valid dotted quad, its numeric value and Python's private ranges.
_ADDRESS_MACROS = r"""
WITH octets AS (
    SELECT ip,
           regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}') AS is_valid,
           CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
             + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) AS v
    FROM addresses
), classified AS (
    SELECT ip, is_valid,
           CASE WHEN is_valid THEN
             v BETWEEN 0 AND 16777215                       -- 0.0.0.0/8
             OR v BETWEEN 167772160 AND 184549375           -- 10.0.0.0/8
             OR v BETWEEN 2130706432 AND 2147483647         -- 127.0.0.0/8
             OR v BETWEEN 2851995648 AND 2852061183         -- 169.254.0.0/16
             OR v BETWEEN 2886729728 AND 2887778303         -- 172.16.0.0/12
             OR (v BETWEEN 3221225472 AND 3221225727 AND v NOT IN (3221225481, 3221225482))  -- 192.0.0.0/24 but .9 and .10
             OR v BETWEEN 3221225984 AND 3221226239         -- 192.0.2.0/24
             OR v BETWEEN 3232235520 AND 3232301055         -- 192.168.0.0/16
             OR v BETWEEN 3323068416 AND 3323199487         -- 198.18.0.0/15
             OR v BETWEEN 3325256704 AND 3325256959         -- 198.51.100.0/24
             OR v BETWEEN 3405803776 AND 3405804031         -- 203.0.113.0/24
             OR v >= 4026531840                             -- 240.0.0.0/4
           END AS is_private
    FROM octets
)
"""

IP_HIT_COUNTS_SQL = _HITS + "SELECT word, count FROM batch"

IP_HITS_PER_INSTANCE_SQL = _HITS + """
SELECT instance, ip AS word, CAST(count(*) AS BIGINT) AS count FROM hits GROUP BY instance, ip
"""

HIT_TABLE_AFTER_UPSERT_SQL = _HITS + """
SELECT word, count FROM stored_ip_counts WHERE word NOT IN (SELECT word FROM batch)
UNION ALL SELECT word, count FROM batch
"""

HIT_TABLE_AFTER_INSTANCE_RUN_SQL = _HITS.replace(
    "WHERE ends_with(file_name, '.txt')", "WHERE ends_with(file_name, '.txt') AND instance = 'test_01'"
) + """
SELECT word, count FROM stored_ip_counts WHERE word NOT IN (SELECT word FROM batch)
UNION ALL SELECT word, count FROM batch
"""

PREFIX_COUNT_AFTER_UPSERT_SQL = _HITS + """
, merged AS (
    SELECT word FROM stored_ip_counts WHERE word NOT IN (SELECT word FROM batch)
    UNION ALL SELECT word FROM batch)
SELECT CAST(count(*) AS BIGINT) AS total FROM merged WHERE starts_with(word, '44.')
"""

HIT_COUNT_CHANGES_SQL = _HITS + """
SELECT b.word, s.count AS stored_count, b.count AS new_count,
       CASE WHEN s.word IS NULL THEN 'new' WHEN s.count <> b.count THEN 'changed' ELSE 'unchanged' END AS change
FROM batch b LEFT JOIN stored_ip_counts s ON s.word = b.word
"""

REPLAY_HIT_UPSERTS_SQL = _HITS + """
, ordered AS (
    SELECT instance, row_number() OVER (ORDER BY CASE split WHEN 'training' THEN 0 ELSE 1 END, instance) AS step
    FROM run_instances WHERE split IN ('training', 'test')
), per_instance AS (
    SELECT h.instance, h.ip AS word, CAST(count(*) AS BIGINT) AS count, o.step
    FROM hits h JOIN ordered o ON o.instance = h.instance GROUP BY h.instance, h.ip, o.step
), last_batch AS (
    SELECT word, arg_max(count, step) AS count, arg_max(instance, step) AS last_instance
    FROM per_instance GROUP BY word
)
SELECT coalesce(l.word, s.word) AS word, coalesce(l.count, s.count) AS count, l.last_instance
FROM last_batch l FULL OUTER JOIN stored_ip_counts s ON s.word = l.word
"""

ENRICHED_IP_HITS_SQL = _HITS + """
, addresses AS (SELECT ip, CAST(count(*) AS BIGINT) AS hits FROM hits GROUP BY ip)
""" + _ADDRESS_MACROS.replace("WITH octets", ", octets") + """
SELECT a.ip, a.hits, c.is_valid, c.is_private FROM addresses a JOIN classified c USING (ip)
"""

PRIVATE_PUBLIC_HITS_SQL = ENRICHED_IP_HITS_SQL.replace(
    "SELECT a.ip, a.hits, c.is_valid, c.is_private FROM addresses a JOIN classified c USING (ip)",
    """SELECT CASE WHEN NOT c.is_valid THEN 'invalid' WHEN c.is_private THEN 'private' ELSE 'public' END AS class,
       CAST(count(*) AS BIGINT) AS addresses, CAST(sum(a.hits) AS BIGINT) AS hits
FROM addresses a JOIN classified c USING (ip) GROUP BY 1""",
)

ADDRESS_ATTRIBUTES_SQL = _HITS + """
, addresses AS (SELECT DISTINCT ip FROM hits)
""" + _ADDRESS_MACROS.replace("WITH octets", ", octets") + """
SELECT ip,
       CASE WHEN is_valid THEN ip || '/32' END AS network,
       CASE WHEN is_valid THEN '4' END AS version,
       CASE WHEN is_valid THEN CASE WHEN is_private THEN 'True' ELSE 'False' END END AS is_private,
       CASE WHEN is_valid THEN ip END AS broadcast,
       CASE WHEN is_valid THEN ip END AS network_address,
       CASE WHEN is_valid THEN '255.255.255.255' END AS subnet_mask
FROM classified
"""

ATTRIBUTE_COLUMNS_SQL = (
    "WITH addresses AS (SELECT word AS ip FROM stored_ip_counts)\n"
    + _ADDRESS_MACROS.replace("WITH octets", ", octets")
    + """
SELECT ip AS word,
       CASE WHEN is_valid THEN ip || '/32' END AS network,
       CASE WHEN is_valid THEN '4' END AS version,
       CASE WHEN is_valid THEN CASE WHEN is_private THEN 'True' ELSE 'False' END END AS is_private,
       CASE WHEN is_valid THEN ip END AS broadcast,
       CASE WHEN is_valid THEN ip END AS net_address,
       CASE WHEN is_valid THEN '255.255.255.255' END AS netmask
FROM classified
"""
)

HITS_BY_FIRST_OCTET_SQL = _HITS + """
, addresses AS (SELECT ip, count(*) AS hits FROM hits GROUP BY ip)
SELECT split_part(ip, '.', 1) AS first_octet, CAST(count(*) AS BIGINT) AS addresses,
       CAST(sum(hits) AS BIGINT) AS hits
FROM addresses GROUP BY 1
"""

TOP_IPS_SQL = _HITS + """
, addresses AS (SELECT ip, CAST(count(*) AS BIGINT) AS hits FROM hits GROUP BY ip)
SELECT ip, hits, CAST(rank AS INTEGER) AS rank FROM (
    SELECT ip, hits, row_number() OVER (ORDER BY hits DESC, ip ASC) AS rank FROM addresses)
WHERE rank <= 10
"""

INVALID_ADDRESS_REPORT_SQL = _HITS + r"""
, addresses AS (SELECT ip, CAST(count(*) AS BIGINT) AS hits FROM hits GROUP BY ip)
SELECT ip, hits,
       CASE WHEN list_bool_or(list_transform(string_split(ip, '.'), lambda p: CAST(p AS INTEGER) > 255)) THEN 'out_of_range'
            ELSE 'leading_zero' END AS reason
FROM addresses
WHERE NOT regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
"""

LINES_WITHOUT_ADDRESS_SQL = r"""
SELECT instance, file_name, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE NOT regexp_matches(line, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')) AS BIGINT) AS n_without
FROM access_lines GROUP BY instance, file_name
"""

REPEATED_LOG_LINES_SQL = r"""
SELECT line_id, instance, file_name, line_no FROM (
    SELECT line_id, instance, file_name, line_no, line,
           lag(line) OVER (PARTITION BY instance, file_name ORDER BY line_no) AS previous
    FROM access_lines)
WHERE line = previous AND NOT regexp_full_match(line, '[ \t\n\r\x0b\x0c]*')
"""

SCAN_TXT_LINES_SQL = r"""
SELECT line_id, instance, file_name, regexp_replace(line, '\r$', '') AS line
FROM access_lines WHERE ends_with(file_name, '.txt')
"""

FIRST_IP_PER_LINE_SQL = r"""
SELECT line_id, ip FROM (
    SELECT line_id, regexp_extract(line, '([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})', 1) AS ip
    FROM access_lines)
WHERE ip <> ''
"""
