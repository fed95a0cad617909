"""Jobs on who sends the traffic of ``access_lines``, and which pages it reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.address import is_valid_ipv4
from sparktally.operators import logs as LG
from sparktally.operators import traffic as TR
from sparktally.operators.templates import line_templates
from sparktally.plans.common import load, workspace
from sparktally.sources.tables import read_table, table_overwrite


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client address's visits, parted by more than 30 minutes of silence."""
    requests = LG.timed_records(load(spark, data_dir, "access_lines")).where(is_valid_ipv4("ip"))
    return TR.client_visits(requests)


def busy_networks(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Networks that send at least one percent of all hits, not counting busy smaller ones inside them.

    Hits per address are stored as ``address_hits`` first, so that the log is read once.
    """
    table = f"{workspace(spark, database)}.address_hits"
    table_overwrite(LG.enriched_ip_hits(load(spark, data_dir, "access_lines")).where("is_valid").select("ip", "hits"), table)
    return TR.busy_networks(read_table(spark, table))


def page_traffic_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Write every page's traffic per day to ``page_traffic``, and records without a day or page to ``page_traffic_rejects``.

    Both tables are overwritten; the first is partitioned by day. Returns the report as stored.
    """
    db = workspace(spark, database)
    records = TR.page_records(load(spark, data_dir, "access_lines"))
    table_overwrite(records.where("reason is not null").select("line_id", "reason"), f"{db}.page_traffic_rejects")
    table_overwrite(TR.page_traffic(records), f"{db}.page_traffic", partition_by=["day"])
    columns = ["day", "page", "requests", "clients", "errors", "bytes"]
    return read_table(spark, f"{db}.page_traffic").select(*map(F.col, columns))


def log_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layouts that log lines share, with their number of lines and an example; those with few lines are unusual."""
    return line_templates(load(spark, data_dir, "access_lines").select("line_id", "line"))
