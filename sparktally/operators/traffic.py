"""Who sends the traffic: visits of clients, and the networks that busy addresses belong to."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions import address as A
from sparktally.functions import records as R
from sparktally.operators.once import evaluated_once

VISIT_GAP_SECONDS = 1800
BUSY_SHARE = "0.01"


def client_visits(requests: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits ``(ip, visit_start, visit_end, requests)`` from requests ``(ip, ts)``.

    A request more than the gap after the one before it starts a new visit;
    visits have no greatest length. Requests of one address within one stretch
    of the clock as long as the gap always belong together, so each stretch is
    first summed up, in part before any shuffle. Only these sums are put in
    order, which keeps an address that sends a large share of all requests
    small: it has at most 48 stretches a day with the usual gap.
    """
    gap = gap_seconds * 1_000_000
    clock = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    stretches = requests.groupBy("ip", (clock - F.pmod(clock, F.lit(gap))).alias("stretch")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")
    )
    by_time = Window.partitionBy("ip").orderBy("stretch")
    silence = F.timestamp_diff("MICROSECOND", F.lag("last").over(by_time), F.col("first"))
    parted = stretches.withColumn("fresh", F.when(silence > gap, 1).otherwise(0))
    numbered = parted.withColumn("visit", F.sum("fresh").over(by_time))
    return numbered.groupBy("ip", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("n").alias("requests")
    ).drop("visit")


def network_hits(addresses: DataFrame, total: int, share: Fraction, widest: int) -> DataFrame:
    """``(prefix_length, network, hits)`` of all networks that hold the share of all hits.

    Sums per /16 come first. They give all wider networks, and only addresses
    in a /16 that holds the share can lie in such a smaller network.
    """
    def summed(rows: DataFrame, lengths: range) -> DataFrame:
        sizes = F.array(*[F.struct(F.lit(p).alias("prefix_length"), F.lit(1 << (32 - p)).cast("bigint").alias("size")) for p in lengths])
        nets = rows.select("address", "hits", F.inline(sizes))
        nets = nets.groupBy("prefix_length", (F.col("address") - F.col("address") % F.col("size")).alias("network"))
        return nets.agg(F.sum("hits").alias("hits")).where(F.col("hits") * share.denominator >= total * share.numerator)

    half = F.col("address") - F.col("address") % 65536
    halves = addresses.groupBy(half.alias("address")).agg(F.sum("hits").alias("hits"))
    found = [summed(halves, range(widest, 17))] if widest <= 16 else []
    busy = halves.where(F.col("hits") * share.denominator >= total * share.numerator).select(F.col("address").alias("half"))
    inside = addresses.join(busy, half == F.col("half"), "left_semi")
    found.append(summed(inside, range(max(widest, 17), 33)))
    return found[0] if len(found) == 1 else found[0].union(found[1])


def busy_networks(address_hits: DataFrame, share: str = BUSY_SHARE, widest: int = 8) -> DataFrame:
    """Networks whose own hits are at least ``share`` of all: ``(network, prefix_length, hits, own_hits)``.

    ``address_hits`` holds ``(ip, hits)`` of valid addresses. From single
    addresses (/32) up to ``/widest``, a network's own hits are those of its
    addresses that lie in no busy network inside it. Networks that could be
    busy number at most 25 / ``share``, and are settled together.
    """
    part = Fraction(share)
    addresses = address_hits.select(A.ipv4_to_long("ip").alias("address"), "hits")
    total = addresses.agg(F.sum("hits")).first()[0] or 0

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        found = pd.concat(parts).sort_values("prefix_length", ascending=False)
        taken, rows = defaultdict(int), []
        for length, network, hits in found.itertuples(index=False):
            inside = taken[length, network]
            if (hits - inside) * part.denominator >= total * part.numerator:
                name = ".".join(str(network >> shift & 255) for shift in (24, 16, 8, 0))
                rows.append((f"{name}/{length}", length, hits, hits - inside))
                inside = hits
            wider = 1 << (33 - length)
            taken[length - 1, network - network % wider] += inside
        yield pd.DataFrame(rows, columns=["network", "prefix_length", "hits", "own_hits"])

    candidates = network_hits(addresses, total, part, widest).repartition(1)
    return candidates.mapInPandas(settle, "network string, prefix_length int, hits bigint, own_hits bigint")


def page_records(lines: DataFrame) -> DataFrame:
    """``(line_id, ip, ts, page, status, size, reason)`` of every log record.

    ``reason`` says why a record names no day or page, else it is null: its
    time is missing or unreadable, or its page is missing or empty. The page is
    the requested path up to its first question mark.
    """
    fields = lines.where(R.holds_record("line")).select("line_id", R.log_fields(R.strip_trailing_cr("line"), 8).alias("f"))
    records = evaluated_once(
        fields, ["line_id"], ip=R.client_address("f._c2"), ts=R.parse_log_time("f._c4"),
        page=F.substring_index("f._c5", "?", 1), status=F.col("f._c6"), size=F.col("f._c7"),
    )
    no_page = F.coalesce(F.col("page"), F.lit("")) == ""
    reason = F.when(F.col("ts").isNull(), F.lit("no_readable_time")).when(no_page, F.lit("no_page"))
    return records.withColumn("reason", reason)


def page_traffic(records: DataFrame) -> DataFrame:
    """Per day and page: requests, distinct clients, errors (status 4xx or 5xx) and bytes.

    Records are first summed per client, so that a page's clients are counted
    without gathering its requests.
    """
    size = F.when(F.col("size").rlike(r"\A[0-9]{1,12}\z"), F.col("size").cast("bigint")).otherwise(0)
    error = F.coalesce(R.status_class("status").isin("4xx", "5xx"), F.lit(False))
    per_client = records.where(F.col("reason").isNull()).groupBy(F.to_date("ts").alias("day"), "page", "ip").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(error).alias("errors"), F.sum(size).alias("bytes")
    )
    return per_client.groupBy("day", "page").agg(
        F.sum("requests").alias("requests"), F.count("ip").alias("clients"), F.sum("errors").alias("errors"), F.sum("bytes").alias("bytes")
    )
