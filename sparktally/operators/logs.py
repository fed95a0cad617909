"""Access-log analytics: first-address hit counts, address attributes and
positional log records.

Hit counting extracts the first address with a JVM regular expression and
aggregates with a partial count before the shuffle, so a crawler address that
sends a large share of all lines is pre-aggregated in every task rather than
gathered in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions import address as A
from sparktally.functions import records as R
from sparktally.operators.once import with_non_null

ATTRIBUTE_COLUMNS = ["network", "version", "is_private", "broadcast", "network_address", "subnet_mask"]

# Column names of the per-attribute variant, in the same order.
ATTRIBUTE_COLUMN_ALIASES = {"network_address": "net_address", "subnet_mask": "netmask"}


def txt_files_only(lines: DataFrame, col: str = "file_name", suffix: str = ".txt") -> DataFrame:
    """Rows of files whose name ends in ``suffix``, compared case-sensitively."""
    return lines.where(F.col(col).endswith(suffix))


def scan_txt_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``*.txt`` files with one trailing carriage return removed."""
    return txt_files_only(lines).select(
        "line_id", "instance", "file_name", R.strip_trailing_cr("line").alias("line")
    )


def extract_first_ip(lines: DataFrame, col: str = "line", out: str = "ip") -> DataFrame:
    """Replace ``col`` by its first loose IPv4 match ``out``; drop lines with none.

    The regular expression runs once per line.
    """
    keep = [c for c in lines.columns if c != col]
    return with_non_null(lines, keep, **{out: A.first_ipv4(col)})


def hits(lines: DataFrame) -> DataFrame:
    """``(instance, file_name, ip)`` per line of a ``*.txt`` file that holds an address."""
    txt = txt_files_only(lines).select("instance", "file_name", "line")
    return extract_first_ip(txt)


def ip_hit_counts(lines: DataFrame) -> DataFrame:
    """Lines per first address in ``*.txt`` files: ``(word, count)``."""
    return hits(lines).groupBy(F.col("ip").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def ip_hits_per_instance(lines: DataFrame) -> DataFrame:
    """Lines per first address within each input directory: ``(instance, word, count)``."""
    return hits(lines).groupBy("instance", F.col("ip").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def hit_counts_for_instance(lines: DataFrame, instance: str) -> DataFrame:
    """The hit counts one run of the log job produces for one input directory."""
    return ip_hit_counts(lines.where(F.col("instance") == instance))


def ip_info(df: DataFrame, col: str = "word", on_invalid: str = "null") -> DataFrame:
    """Address attribute table: ``(ip, network, version, is_private, broadcast,
    network_address, subnet_mask)``, one row per input row.

    ``on_invalid``: ``"null"`` keeps an invalid address with null attributes,
    ``"drop"`` removes it, ``"error"`` fails the job on the first one.
    """
    attrs = A.address_attributes(col)
    info = F.struct(*[attrs[c].alias(c) for c in ATTRIBUTE_COLUMNS])
    out = df.select(F.col(col).alias("ip"), info.alias("__info"))
    if on_invalid == "drop":
        out = out.where(A.is_valid_ipv4("ip"))
    elif on_invalid == "error":
        out = out.withColumn(
            "__info",
            F.when(A.is_valid_ipv4("ip"), F.col("__info")).otherwise(
                F.raise_error(F.concat(F.lit("invalid IPv4 address: "), F.col("ip")))
            ),
        )
    elif on_invalid != "null":
        raise ValueError(f"on_invalid must be 'null', 'drop' or 'error', not {on_invalid!r}")
    return out.select("ip", "__info.*")


def add_ip_columns(df: DataFrame, col: str = "word") -> DataFrame:
    """Each address attribute as its own column beside the key ``col``."""
    attrs = A.address_attributes(col)
    cols = [attrs[c].alias(ATTRIBUTE_COLUMN_ALIASES.get(c, c)) for c in ATTRIBUTE_COLUMNS]
    return df.select(F.col(col), *cols)


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` starts with the literal ``prefix`` (pushed into Parquet scans)."""
    return df.where(F.col(col).startswith(prefix))


def prefix_count(table: DataFrame, prefix: str = "44.", col: str = "word") -> DataFrame:
    """Number of rows (addresses, not hits) whose ``col`` starts with ``prefix``: ``(total)``."""
    return filter_prefix(table, col, prefix).agg(F.count(F.lit(1)).alias("total"))


def project_log_fields(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Client address and time by position from space-separated log lines.

    A trailing carriage return ends the line; lines that hold only spaces and
    control characters give no record.
    Output: ``keep`` columns, ``ip`` (third field up to its first tab) and
    ``time`` (fifth field, unparsed).
    """
    keep = keep or []
    body = R.strip_trailing_cr("line")
    parsed = lines.where(R.holds_record("line")).select(*keep, body.alias("__line"))
    fields = parsed.select(*keep, R.log_fields("__line").alias("__f"))
    return fields.select(*keep, R.client_address("__f._c2").alias("ip"), F.col("__f._c4").alias("time"))


def records_from_fields(records: DataFrame) -> DataFrame:
    """``(ip, time)`` from five positional string fields ``_c0.._c4``."""
    return records.select(R.client_address("_c2").alias("ip"), F.col("_c4").alias("time"))


def requests_per_ip(logs: DataFrame) -> DataFrame:
    """Stored records per address: ``(ip, count)``; the null-address group counts 0."""
    return logs.groupBy("ip").agg(F.count("ip").alias("count"))


def timed_records(lines: DataFrame) -> DataFrame:
    """``(ip, ts)`` records with a client address and a parseable time.

    Each line is split once: the address and time are taken from the parsed
    fields inside a generator, so the null checks do not parse again.
    """
    body = R.strip_trailing_cr("line")
    parsed = lines.where(R.holds_record("line")).select(body.alias("__line"))
    fields = parsed.select(R.log_fields("__line").alias("__f"))
    return with_non_null(
        fields, [], ip=R.client_address("__f._c2"), ts=R.parse_log_time("__f._c4")
    )


def requests_per_ip_hour(lines: DataFrame) -> DataFrame:
    """Records per client address and clock hour the record names."""
    recs = timed_records(lines).select("ip", R.clock_hour("ts").alias("hour"))
    return recs.groupBy("ip", "hour").agg(F.count(F.lit(1)).alias("requests"))


def status_counts_per_instance(lines: DataFrame) -> DataFrame:
    """Records per input directory and HTTP status class: ``(instance, status_class, requests)``.

    The class is ``1xx`` to ``5xx``, or null where the status field is missing or holds anything else.
    """
    records = lines.where(R.holds_record("line")).select("instance", R.strip_trailing_cr("line").alias("line"))
    status = records.select("instance", R.status_field("line").alias("status"))
    return status.groupBy("instance", R.status_class("status").alias("status_class")).agg(F.count(F.lit(1)).alias("requests"))


def valid_daily_records(lines: DataFrame) -> DataFrame:
    """``(day, ip)`` of records whose client address is a valid IPv4 address."""
    recs = timed_records(lines).where(A.is_valid_ipv4("ip"))
    return recs.select(F.to_date("ts").alias("day"), "ip")


def daily_distinct_ips(lines: DataFrame) -> DataFrame:
    """Requests and distinct valid client addresses per day.

    Distinct addresses come from a first aggregation on ``(day, ip)``, so each
    pair travels once however many requests it made.
    """
    per_pair = valid_daily_records(lines).groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("distinct_ips"),
    )


def busiest_address_per_day(lines: DataFrame) -> DataFrame:
    """Each day's busiest client address and its share of the day's records.

    Output ``(day, requests, top_ip, top_requests, top_share)`` over records
    with an address and a parseable time; ties go to the lower address text.
    Counts per (day, address) are pre-aggregated before the per-day pick.
    """
    recs = timed_records(lines).select(F.to_date("ts").alias("day"), "ip")
    per_pair = recs.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n"))
    best = per_pair.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("ip"))).alias("__top"),
    )
    return best.select(
        "day", "requests", F.col("__top.ip").alias("top_ip"), (-F.col("__top.neg")).alias("top_requests"),
        (-F.col("__top.neg") / F.col("requests")).alias("top_share"),
    )


def approx_distinct_ips_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Requests (exact) and a HyperLogLog++ estimate of distinct valid addresses per day."""
    return valid_daily_records(lines).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_ips"),
    )


def enriched_ip_hits(lines: DataFrame) -> DataFrame:
    """Hits per address with its validity and privacy."""
    counts = hits(lines).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    return counts.select(
        "ip", "hits", A.is_valid_ipv4("ip").alias("is_valid"), A.is_private_ipv4("ip").alias("is_private")
    )


def private_public_hits(lines: DataFrame) -> DataFrame:
    """Addresses and hits per class: ``invalid``, ``private`` or ``public``."""
    enriched = enriched_ip_hits(lines)
    klass = (
        F.when(~F.col("is_valid"), F.lit("invalid"))
        .when(F.col("is_private"), F.lit("private"))
        .otherwise(F.lit("public"))
    )
    return enriched.groupBy(klass.alias("class")).agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("hits").cast("bigint").alias("hits")
    )


def hits_by_first_octet(lines: DataFrame) -> DataFrame:
    """Distinct addresses and hits per address text before its first dot."""
    counts = hits(lines).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    octet = F.substring_index("ip", ".", 1)
    return counts.groupBy(octet.alias("first_octet")).agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("hits").cast("bigint").alias("hits")
    )


def top_ips(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most hits, ties by address text: ``(ip, hits, rank)``.

    ``orderBy().limit()`` plans as a per-partition top-k merged on the driver,
    so only ``k`` rows per partition move.
    """
    counts = hits(lines).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    top = counts.orderBy(F.col("hits").desc(), F.col("ip").asc()).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("hits").desc(), F.col("ip").asc())
    return top.withColumn("rank", F.row_number().over(w)).select("ip", "hits", "rank")


def heavy_hitter_ips(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Addresses with at least ``share`` of all hits: ``(ip, est_hits)``.

    Hits are pre-aggregated per address in every task, so the crawler's share
    never gathers in one task; the threshold compares each total with the
    grand total, evaluated once as a scalar subquery.
    """
    counts = hits(lines).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    total = counts.agg(F.sum("hits")).scalar()
    return counts.where(F.col("hits") >= total * F.lit(share)).select(
        "ip", F.col("hits").cast("double").alias("est_hits")
    )


def invalid_address_report(lines: DataFrame) -> DataFrame:
    """Matched addresses that fail validation, with hits and the reason."""
    counts = hits(lines).groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    return counts.where(~A.is_valid_ipv4("ip")).select("ip", "hits", A.invalid_reason("ip").alias("reason"))


def lines_without_address(lines: DataFrame) -> DataFrame:
    """Per file: lines, and lines with no extractable address."""
    return lines.groupBy("instance", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~A.has_ipv4("line")).alias("n_without"),
    )


# Files are ordered in blocks of this many line numbers; a block is the
# largest group any single task orders.
REPEAT_BLOCK_LINES = 100_000


def repeated_log_lines(lines: DataFrame, block: int = REPEAT_BLOCK_LINES) -> DataFrame:
    """Lines equal to the line right before them (next lower ``line_no``) in the same file.

    Lines are compared with their predecessor by ``lag`` inside blocks of
    ``block`` line numbers, so a very large file is spread over many tasks
    and the lines are shuffled once. The first line of a block takes the last
    line of the nearest earlier non-empty block from a small per-block table,
    which is aggregated before its own shuffle. Blank lines never qualify.
    """
    file_keys = ["instance", "file_name"]
    rows = lines.select(
        "line_id", *file_keys, "line_no", "line", F.floor(F.col("line_no") / block).alias("__block")
    )
    in_block = Window.partitionBy(*file_keys, "__block").orderBy("line_no")
    with_prev = rows.select("*", F.lag("line").over(in_block).alias("__prev"))
    block_last = rows.groupBy(*file_keys, "__block").agg(F.max_by("line", "line_no").alias("__last"))
    earlier = Window.partitionBy(*file_keys).orderBy("__block")
    carried = block_last.select(*file_keys, "__block", F.lag("__last").over(earlier).alias("__carry"))
    joined = with_prev.join(carried, [*file_keys, "__block"], "left")
    previous = F.coalesce(F.col("__prev"), F.col("__carry"))
    blank = F.trim(F.col("line"), F.lit(" \t\n\r\x0b\x0c")) == ""
    return joined.where(~blank & (F.col("line") == previous)).select("line_id", *file_keys, "line_no")


def hit_count_changes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """What upserting ``batch`` (word, count) into ``stored`` would change, per batch word."""
    s = stored.select("word", F.col("count").alias("stored_count"))
    joined = batch.select("word", F.col("count").alias("new_count")).join(s, "word", "left")
    change = (
        F.when(F.col("stored_count").isNull(), F.lit("new"))
        .when(F.col("stored_count") != F.col("new_count"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select("word", "stored_count", "new_count", change.alias("change"))


def replay_hit_upserts(per_instance: DataFrame, stored: DataFrame, order: DataFrame) -> DataFrame:
    """Final hit table after upserting each instance's batch in ``order``.

    ``per_instance``: ``(instance, word, count)``; ``order``: ``(instance,
    step)``. A word takes its count from the last batch that held it, else
    keeps the stored count; the sequence of upserts collapses into one
    ``max_by`` aggregation, with no per-batch loop.
    """
    ordered = per_instance.join(order, "instance")
    last = ordered.groupBy("word").agg(
        F.max_by(F.struct("count", "instance"), "step").alias("__last")
    )
    merged = stored.select("word", F.col("count").alias("__stored")).join(last, "word", "full_outer")
    return merged.select(
        "word",
        F.coalesce(F.col("__last.count"), F.col("__stored")).alias("count"),
        F.col("__last.instance").alias("last_instance"),
    )


def instance_order(run_instances: DataFrame) -> DataFrame:
    """``(instance, step)``: training instances by name, then test instances by name."""
    split_rank = F.when(F.col("split") == "training", 0).when(F.col("split") == "test", 1)
    listed = run_instances.where(split_rank.isNotNull())
    return listed.select("instance", F.struct(split_rank.alias("split_rank"), "instance").alias("step"))
