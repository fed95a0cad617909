"""Catalog tables with atomic replacement, and file sinks.

A table is an external catalog table whose data lives in a snapshot folder
under ``<database location>/<table>/``. Overwrite, keyed upsert and truncate
write a complete new snapshot first and then repoint the table with
``ALTER TABLE ... SET LOCATION``, a single catalog update: readers see the old
contents or the new ones, never a partial write, and a job may safely replace
a table it is reading. Plain appends add files to the current snapshot.

Old snapshots are left in place for the table's owner to expire.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FORMAT = "parquet"


class DuplicateKeyError(ValueError):
    """A keyed batch holds a null key or the same key twice."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str = "tally") -> str:
    """Create a database in a fresh folder under the shared checkpoint folder.

    Jobs started without a target database write their tables here, so two
    runs never overwrite each other's outputs.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    name = f"{prefix}_{stamp}_{uuid.uuid4().hex[:8]}"
    location = f"{shared_folder(spark)}/{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def _split_name(spark: SparkSession, table: str) -> tuple[str, str]:
    if "." in table:
        db, name = table.rsplit(".", 1)
        return db.strip("`"), name.strip("`")
    return spark.catalog.currentDatabase(), table.strip("`")


def _quoted(spark: SparkSession, table: str) -> str:
    db, name = _split_name(spark, table)
    return f"`{db}`.`{name}`"


def _new_snapshot(spark: SparkSession, table: str) -> str:
    db, name = _split_name(spark, table)
    root = spark.catalog.getDatabase(db).locationUri.rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/{name}/snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the catalog holds ``table`` (``db.name`` or a name in the current database)."""
    db, name = _split_name(spark, table)
    return spark.catalog.tableExists(f"`{db}`.`{name}`")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Current contents of a table.

    The session's cached file listing is refreshed first: another session
    (such as a streaming micro-batch) may have repointed the table.
    """
    qualified = _quoted(spark, table)
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]


def _publish_partitioned(df: DataFrame, table: str, fmt: str, partition_by: list[str]) -> None:
    """Write ``df`` to a new snapshot with a folder per partition, then replace the catalog entry."""
    spark, qualified = df.sparkSession, _quoted(df.sparkSession, table)
    path = _new_snapshot(spark, table)
    df.hint("rebalance", *partition_by).write.format(fmt).partitionBy(*partition_by).save(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({columns}) USING {fmt} PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")


def _publish(spark: SparkSession, df: DataFrame, table: str, fmt: str, options: dict) -> None:
    """Write ``df`` to a new snapshot and point ``table`` at it."""
    path = _new_snapshot(spark, table)
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    qualified = _quoted(spark, table)
    if table_exists(spark, table) and _same_columns(spark.table(qualified), df):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(qualified)
        return
    # New table, or a schema change: the catalog entry itself is replaced.
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(qualified, path=path, source=fmt, schema=df.schema, **options)


def table_overwrite(df: DataFrame, table: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None,
                    **options: str) -> None:
    """Replace a table's contents in one step; a partitioned table's catalog entry is made anew."""
    if partition_by:
        _publish_partitioned(df, table, fmt, partition_by)
        return
    _publish(df.sparkSession, df, table, fmt, options)


def table_append(df: DataFrame, table: str, keys: list[str] | None = None,
                 fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None, **options: str) -> None:
    """Add rows to a table, creating it on first use.

    With ``keys``, a new row replaces the stored row of the same key (an
    upsert); the whole batch is rejected when a key is null or repeated.
    Without keys, rows are appended and repeats are kept.
    """
    spark = df.sparkSession
    if keys:
        table_upsert(df, table, keys, fmt=fmt, **options)
        return
    qualified = _quoted(spark, table)
    if partition_by:
        # Rows of one partition meet in few tasks, so that a small partition gets one file.
        df = df.hint("rebalance", *partition_by)
    if table_exists(spark, table):
        df.select(*spark.table(qualified).columns).write.mode("append").insertInto(qualified)
        return
    writer = df.write.format(fmt).options(**options).option("path", _new_snapshot(spark, table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified)


def check_unique_keys(batch: DataFrame, keys: list[str]) -> None:
    """Raise ``DuplicateKeyError`` when a key is null or appears twice in ``batch``."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = (
        batch.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | null_key)
        .limit(1)
        .collect()
    )
    if bad:
        raise DuplicateKeyError(f"batch has a null or repeated key {keys}: {bad[0].asDict()}")


def merge_by_key(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is absent from ``batch``, plus every batch row."""
    kept = stored.join(batch.select(*keys), on=keys, how="left_anti").select(*stored.columns)
    return kept.unionByName(batch.select(*stored.columns))


def table_upsert(batch: DataFrame, table: str, keys: list[str],
                 fmt: str = DEFAULT_FORMAT, **options: str) -> None:
    """Merge ``batch`` into ``table`` by key and publish the result in one step.

    Batch rows replace stored rows of the same key; other stored rows stay.
    Applying the same batch twice gives the same table.
    """
    spark = batch.sparkSession
    check_unique_keys(batch, keys)
    if not table_exists(spark, table):
        _publish(spark, batch, table, fmt, options)
        return
    stored = spark.table(_quoted(spark, table))
    _publish(spark, merge_by_key(stored, batch, keys), table, fmt, options)


def table_upsert_by_partition(batch: DataFrame, table: str, keys: list[str], partition: str) -> list:
    """Merge ``batch`` into ``table`` by key, rewriting only the partitions it touches; returns their values.

    ``partition`` must follow from the keys, so that a key never moves. The
    first batch creates the table, even without rows. Applying the same batch
    twice gives the same table, so a batch that failed between two partitions
    is simply applied again.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        check_unique_keys(batch, keys)
        # Partitions are hash buckets, days and the like: a short list.
        touched = [r[0] for r in batch.select(partition).distinct().collect()]
        if not table_exists(spark, table):
            writer = batch.hint("rebalance", partition).write.partitionBy(partition)
            writer.option("path", _new_snapshot(spark, table)).saveAsTable(_quoted(spark, table))
        elif touched:
            stored = read_table(spark, table).where(F.col(partition).isin(touched))
            _publish_partitions(merge_by_key(stored, batch, keys), table, partition, touched)
    finally:
        batch.unpersist()
    return touched


class StreamChangedError(ValueError):
    """Another stream wrote this table: its batch numbers say nothing about what was applied."""


def table_add_by_partition(delta: DataFrame, table: str, keys: list[str], value: str, partition: str,
                           batch_id: int, stream_id: str) -> None:
    """Add ``delta``'s ``value`` to the stored value of the same key, one partition at a time.

    Only the partitions ``delta`` touches are rewritten: each is written to a
    new folder and the table's partition is repointed there, one catalog
    update per partition. Every row records the stream and the batch that last
    wrote its partition. A batch that the same stream already applied is
    skipped, so replaying it after a failure adds nothing twice. A stream that
    starts anew, with a new checkpoint, counts its batches from 0 again: it
    gets a ``StreamChangedError`` and needs a table of its own.
    """
    spark = delta.sparkSession
    qualified = _quoted(spark, table)
    marks = {"batch_id": F.lit(batch_id).cast("bigint"), "stream_id": F.lit(stream_id)}
    delta = delta.select(*keys, value, partition).withColumns(marks).persist()
    try:
        if not table_exists(spark, table):
            path = _new_snapshot(spark, table)
            delta.hint("rebalance", partition).write.partitionBy(partition).option("path", path).saveAsTable(qualified)
            return
        # The partitions one batch touches (for example, days) form a short list.
        touched = [r[0] for r in delta.select(partition).distinct().collect()]
        stored = spark.table(qualified).where(F.col(partition).isin(touched))
        writers = stored.groupBy(partition, "stream_id").agg(F.max("batch_id").alias("b")).collect()
        if any(r["stream_id"] != stream_id for r in writers):
            raise StreamChangedError(f"{table} holds counts of another stream than {stream_id}")
        applied = {r[0] for r in writers if r["b"] >= batch_id}
        todo = [p for p in touched if p not in applied]
        if not todo:
            return
        old = stored.where(F.col(partition).isin(todo)).select(*keys, partition, F.col(value).alias("__old"))
        new = delta.where(F.col(partition).isin(todo)).select(*keys, partition, F.col(value).alias("__new"))
        total = F.coalesce(F.col("__old"), F.lit(0)) + F.coalesce(F.col("__new"), F.lit(0))
        merged = old.join(new, [*keys, partition], "full_outer").withColumns({value: total, **marks})
        _publish_partitions(merged.select(*keys, value, *marks, partition), table, partition, todo)
    finally:
        delta.unpersist()


def _publish_partitions(rows: DataFrame, table: str, partition: str, values: list) -> None:
    """Write ``rows`` to a new folder and point the partitions ``values`` of ``table`` there, one catalog update each."""
    spark = rows.sparkSession
    qualified = _quoted(spark, table)
    path = _new_snapshot(spark, table)
    rows.hint("rebalance", partition).write.partitionBy(partition).parquet(path)
    for p in values:
        spec = f"PARTITION (`{partition}` = '{p}')"
        location = f"{path}/{partition}={p}"
        spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS {spec} LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {qualified} {spec} SET LOCATION '{location}'")
    spark.catalog.refreshTable(qualified)


def table_truncate(spark: SparkSession, table: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Empty a table and keep its schema."""
    qualified = _quoted(spark, table)
    schema = spark.table(qualified).schema
    _publish(spark, spark.createDataFrame([], schema), table, fmt, {})


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV output folder, with a header line."""
    df.write.mode("overwrite").option("header", True).csv(path)


def append_run_log(runs: DataFrame, path: str) -> None:
    """Append run records as JSON Lines, one folder per ``run_date``."""
    runs.write.partitionBy("run_date").mode("append").json(path)
