"""Streaming jobs over files that arrive in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparktally.operators import logs as LG
from sparktally.operators import runs as RN
from sparktally.operators import text as TX
from sparktally.plans.common import load, output_path, workspace
from sparktally.operators.runs import quarantined_lines, typed_run_records
from sparktally.plans import runs as plan_runs
from sparktally.sources.readers import TABLE_SCHEMAS
from sparktally.functions.records import clock_hour
from sparktally.sources.tables import read_table, table_add_by_partition, table_exists, table_upsert_by_partition

RESTARTABLE_RUN_COLUMNS = [
    "campaign", "scenario", "instance", "instance_id", "configuration_id",
    "begin_timestamp", "end_timestamp", "total_time_seconds", "execution_status",
]


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table as they arrive.

    ``source`` is a folder holding ``<name>.parquet`` (a file or a folder of
    part files); the declared schema is used, never inferred.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source.rstrip('/')}/{{{name}.parquet}}")


def _start(df: DataFrame, checkpoint: str, mode: str, available_now: bool,
           batch_sink=None, path: str | None = None) -> StreamingQuery:
    """Start ``df`` into a micro-batch function, or into Parquet files at ``path``."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if batch_sink is not None:
        writer = writer.foreachBatch(batch_sink)
    else:
        writer = writer.format("parquet").option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Hash buckets of the live tables; a micro-batch rewrites only the buckets of
# the keys it holds.
BUCKETS = 64


def bucketed(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the ``bucket`` of its keys, by which the live tables are partitioned."""
    return df.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int"))


def _upsert_hits(*tables: str):
    """A micro-batch sink that upserts the batch's hit counts into each of ``tables``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for table in tables:
                table_upsert_by_partition(bucketed(batch, "word"), table, ["word"], "bucket")
        finally:
            batch.unpersist()
    return sink


def start_ip_hit_counts(lines: DataFrame, result_table: str, stored_table: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Keep per-address hit counts of ``*.txt`` log lines current.

    After each micro-batch, ``result_table`` holds the running counts and
    ``stored_table`` the stored counts overlaid with them. Both are
    partitioned by ``bucket``, as ``bucketed`` gives it.
    """
    counts = LG.ip_hit_counts(lines)
    return _start(counts, checkpoint, "update", available_now, _upsert_hits(result_table, stored_table))


def _stream_id(batch: DataFrame) -> str:
    """Id of the stream a micro-batch belongs to; it lives as long as the checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _add_word_counts(table: str):
    """Micro-batch sink: add the batch's words per source into the source buckets of ``table``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        delta = bucketed(batch.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count")), "source")
        table_add_by_partition(delta, table, ["source", "word"], "count", "bucket", batch_id, _stream_id(batch))
    return sink


def word_counts_from_live_table(live: DataFrame) -> DataFrame:
    """``(word, count, source, index_wordcount)`` from the live word-count table."""
    return TX.add_word_key(live.select("word", "count", "source")).select("word", "count", "source", "index_wordcount")


def start_word_counts_by_source(lines: DataFrame, stop_words: DataFrame, result_table: str, checkpoint: str,
                                available_now: bool = False) -> StreamingQuery:
    """Keep cleaned, non-stop word counts per normalised source current.

    The stream keeps no state: each micro-batch counts its own words and adds
    them into the source buckets of ``result_table`` it touches, so neither
    state nor the write per batch grows with the whole corpus. Read the
    counts with ``word_counts_from_live_table``.
    """
    words = TX.meaningful_words(lines.select("source", "line"), stop_words)
    return _start(words, checkpoint, "append", available_now, _add_word_counts(result_table))


def _add_hourly_requests(table: str):
    """Micro-batch sink: add the batch's requests per (ip, hour) into day partitions of ``table``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("ip", "hour").agg(F.count(F.lit(1)).alias("requests"))
        delta = delta.withColumn("day", F.to_date("hour"))
        table_add_by_partition(delta, table, ["ip", "hour"], "requests", "day", batch_id, _stream_id(batch))
    return sink


def start_requests_per_ip_hour(lines: DataFrame, result_table: str, checkpoint: str,
                               available_now: bool = False) -> StreamingQuery:
    """Keep request counts per client address and hour current; late lines still count.

    The stream itself keeps no state: each micro-batch counts its own records
    and adds them into the day partitions of ``result_table`` that it
    touches. Lines may arrive in any order and none is dropped for lateness,
    yet neither the state nor the write per batch grows with the history.
    """
    records = LG.timed_records(lines).select("ip", clock_hour("ts").alias("hour"))
    return _start(records, checkpoint, "append", available_now, _add_hourly_requests(result_table))


def _config_costs(runs_table: str, summary_table: str):
    """Micro-batch sink: upsert changed runs, then refresh the summary of the buckets they touch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        config = ["campaign", "configuration_id"]
        touched = table_upsert_by_partition(bucketed(batch, *config), runs_table, RN.RUN_KEY, "bucket")
        runs = read_table(batch.sparkSession, runs_table).where(F.col("bucket").isin(touched))
        summary = RN.with_cost(runs).groupBy(*config, "bucket").agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(RN.failed()).alias("failures"),
            F.avg("cost").alias("mean_cost"),
        )
        table_upsert_by_partition(summary, summary_table, config, "bucket")
    return sink


def start_run_costs_by_config(run_log: DataFrame, runs_table: str, summary_table: str, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    """Keep runs, failures and mean cost per configuration current as run records arrive.

    The state keeps the winning record per run key (latest end, then greatest
    line), so a record that arrives again, or a later record for the same
    run, replaces rather than adds. Both tables are partitioned by the
    ``bucket`` of the configuration.
    """
    latest = RN.latest_per_key(RN.tracked_run_records(run_log))
    return _start(latest, checkpoint, "update", available_now,
                  _config_costs(runs_table, summary_table))


def start_restartable_run_ingest(run_log: DataFrame, runs_path: str, quarantine_path: str, checkpoint: str,
                                 available_now: bool = False) -> list[StreamingQuery]:
    """Store every valid run-log line exactly once, and quarantine the invalid ones.

    Repeats are dropped with Spark's streaming deduplication keyed on
    ``(campaign, scenario, sha256(line))``; both outputs use the file sink,
    whose commit log makes them exactly-once across restarts.
    """
    keyed = run_log.withColumn("__line_key", F.sha2("line", 256))
    distinct = keyed.dropDuplicates(["campaign", "scenario", "__line_key"]).drop("__line_key")
    classified = RN.parse_run_lines(distinct).withColumn("problem", RN.run_line_problem())
    runs = typed_run_records(classified).select(*RESTARTABLE_RUN_COLUMNS)
    bad = quarantined_lines(run_log)
    return [
        _start(runs, f"{checkpoint}/runs", "append", available_now, path=runs_path),
        _start(bad, f"{checkpoint}/quarantine", "append", available_now, path=quarantine_path),
    ]


def _finish(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def _seeded_hit_tables(spark: SparkSession, data_dir: str, db: str) -> tuple[str, str]:
    stored = f"{db}.stored_ip_counts_live"
    if not table_exists(spark, stored):
        table_upsert_by_partition(bucketed(load(spark, data_dir, "stored_ip_counts"), "word"), stored, ["word"], "bucket")
    return f"{db}.ip_hit_counts_live", stored


def stream_ip_hit_counts(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Process every available log line as a stream; returns the running hit counts."""
    db = workspace(spark, database)
    result, stored = _seeded_hit_tables(spark, data_dir, db)
    lines = table_stream(spark, data_dir, "access_lines")
    _finish([start_ip_hit_counts(lines, result, stored, output_path(spark, db, "_checkpoints/ip_hits"), True)])
    return read_table(spark, result).select("word", "count")


def stream_word_counts_by_source(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Process every available book line as a stream; returns per-source word counts."""
    db = workspace(spark, database)
    lines = table_stream(spark, data_dir, "book_lines")
    result = f"{db}.word_count_source_live"
    ckpt = output_path(spark, db, "_checkpoints/word_counts")
    _finish([start_word_counts_by_source(lines, load(spark, data_dir, "stop_words"), result, ckpt, True)])
    return word_counts_from_live_table(read_table(spark, result))


def stream_requests_per_ip_hour(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Process every available log line as a stream; returns requests per address and hour."""
    db = workspace(spark, database)
    lines = table_stream(spark, data_dir, "access_lines")
    result = f"{db}.requests_per_ip_hour"
    _finish([start_requests_per_ip_hour(lines, result, output_path(spark, db, "_checkpoints/ip_hour"), True)])
    return read_table(spark, result).select("ip", "hour", "requests")


def stream_run_costs_by_config(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Process every available run record as a stream; returns the per-configuration summary."""
    db = workspace(spark, database)
    run_log = table_stream(spark, data_dir, "run_log")
    summary = f"{db}.run_costs_by_config"
    ckpt = output_path(spark, db, "_checkpoints/run_costs")
    _finish([start_run_costs_by_config(run_log, f"{db}.runs_live", summary, ckpt, True)])
    return read_table(spark, summary).drop("bucket")


def run_log_restartable_ingest(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Ingest every available run-log line as a stream; returns the stored runs."""
    db = workspace(spark, database)
    runs_path = output_path(spark, db, "runs_stream")
    queries = start_restartable_run_ingest(
        table_stream(spark, data_dir, "run_log"), runs_path, output_path(spark, db, "runs_stream_quarantine"),
        output_path(spark, db, "_checkpoints/run_ingest"), True,
    )
    _finish(queries)
    return spark.read.schema(restartable_run_schema()).parquet(runs_path)


def restartable_run_schema() -> str:
    """Schema of the runs the restartable ingest stores."""
    return (
        "campaign string, scenario string, instance string, instance_id bigint, configuration_id bigint, "
        "begin_timestamp timestamp_ntz, end_timestamp timestamp_ntz, total_time_seconds double, "
        "execution_status boolean"
    )



# DuckDB statements that restate the final results of the streams above once
# all input has arrived, over the input tables registered as views under their
# names. Tests compare each stream with its statement.

RUN_COSTS_BY_CONFIG_SQL = plan_runs.TRACKED_RUNS_CTE + """
SELECT campaign, configuration_id, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS failures, avg(cost) AS mean_cost
FROM runs GROUP BY campaign, configuration_id
"""

RESTARTABLE_RUNS_SQL = r"""
WITH distinct_rows AS (SELECT DISTINCT campaign, scenario, line FROM run_log
), objects AS (
    SELECT campaign, scenario, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS obj
    FROM distinct_rows
), fields AS (
    SELECT campaign, scenario,
           json_extract_string(obj, '$.instance') AS instance,
           json_extract_string(obj, '$.instance_id') AS iid,
           json_extract_string(obj, '$.configuration_id') AS cid,
           json_extract_string(obj, '$.begin') AS b,
           json_extract_string(obj, '$.end') AS e,
           json_extract_string(obj, '$.total') AS t,
           TRY_CAST(json_extract_string(obj, '$.execution_status') AS BOOLEAN) AS execution_status
    FROM objects WHERE obj IS NOT NULL
)
SELECT campaign, scenario, instance, TRY_CAST(iid AS BIGINT) AS instance_id, TRY_CAST(cid AS BIGINT) AS configuration_id,
       TRY_CAST(b AS TIMESTAMP) AS begin_timestamp, TRY_CAST(e AS TIMESTAMP) AS end_timestamp,
       TRY_CAST(t AS DOUBLE) AS total_time_seconds, execution_status
FROM fields
WHERE regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
  AND regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
  AND TRY_CAST(b AS TIMESTAMP) IS NOT NULL AND TRY_CAST(e AS TIMESTAMP) IS NOT NULL
  AND regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND (iid IS NULL OR (regexp_full_match(iid, '-?[0-9]+') AND TRY_CAST(iid AS BIGINT) IS NOT NULL))
  AND (cid IS NULL OR (regexp_full_match(cid, '-?[0-9]+') AND TRY_CAST(cid AS BIGINT) IS NOT NULL))
"""
