"""Readers for the inputs the jobs consume.

File readers (text, space-separated logs, ``config;tempo`` sheets, JSON Lines)
take a directory or glob; table readers take a folder of Parquet tables laid
out as ``<folder>/<name>.parquet`` or a catalog table name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.functions.records import LOG_FIELDS_SCHEMA
from sparktally.functions.runlog import RUN_RECORD_SCHEMA

# Schemas of the project tables, used to read them without inference.
BOOK_LINES_SCHEMA = "line_id bigint, source string, line_no bigint, line string"
ACCESS_LINES_SCHEMA = "line_id bigint, instance string, file_name string, line_no bigint, line string"
RUN_LOG_SCHEMA = "campaign string, scenario string, file_name string, line_no bigint, line string"
TIMING_SHEETS_SCHEMA = "sheet string, line_no bigint, line string"
TIMING_SAMPLES_SCHEMA = "study string, scenario string, config string, tempo string"
PARAM_DOMAINS_SCHEMA = (
    "setting string, flag string, kind string, lo double, hi double, choices array<string>, "
    "unit string, default_value string, scenarios array<string>"
)
RUN_INSTANCES_SCHEMA = "instance string, split string, input_dir string, size_class string"
STOP_WORDS_SCHEMA = "word string"
HIT_COUNTS_SCHEMA = "word string, count bigint"

TABLE_SCHEMAS = {
    "book_lines": BOOK_LINES_SCHEMA,
    "access_lines": ACCESS_LINES_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "timing_sheets": TIMING_SHEETS_SCHEMA,
    "timing_samples": TIMING_SAMPLES_SCHEMA,
    "param_domains": PARAM_DOMAINS_SCHEMA,
    "run_instances": RUN_INSTANCES_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
    "stored_ip_counts": HIT_COUNTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder, with its declared schema when known."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, table: str, fmt: str | None = None, **options: str) -> DataFrame:
    """Load a stored table: a catalog name, or a path when ``fmt`` is given."""
    if fmt is None:
        return spark.table(table)
    return spark.read.format(fmt).options(**options).load(table)


def scan_text_glob(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """Lines of every file under ``path`` whose name matches ``glob``: ``(line)``."""
    return spark.read.option("pathGlobFilter", glob).text(path).withColumnRenamed("value", "line")


def file_base_name(metadata_name: str = "_metadata.file_name"):
    """Literal file name (or path) from Spark's percent-encoded ``_metadata`` field."""
    encoded = F.replace(F.col(metadata_name), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded)


def scan_text_with_source(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Lines of every file in ``path`` tagged with the file's base name: ``(source, line)``.

    One scan covers the whole directory, so counting afterwards needs a single
    shuffle however many files there are.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.text(path)
    return lines.select(file_base_name().alias("source"), F.col("value").alias("line"))


def scan_numbered_lines(spark: SparkSession, path: str, glob: str | None = None,
                        recursive: bool = True) -> DataFrame:
    """Lines of every file under ``path`` with their 1-based position: ``(file, line_no, line)``.

    ``file`` is the file's full path. Text scans carry no line index, so each
    line is tagged with its file block's start offset and an id that grows
    with the scan inside a task. A small per-block table (one row per file
    block) then gives each block's first line number, and a line's number is
    that plus its position inside the block. No task has to order a whole
    file. The tagged lines are checkpointed (in the session's checkpoint
    folder) first, so that both uses see the same ids. With ``recursive``,
    files in nested folders are read too.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        file_base_name("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line"),
    ).checkpoint()
    blocks = raw.groupBy("file", "__start").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    earlier = Window.partitionBy("file").orderBy("__start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file", "__start", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")
    )
    numbered = raw.join(offsets, ["file", "__start"])
    line_no = F.col("__offset") + (F.col("__id") - F.col("__first")) + 1
    return numbered.select("file", line_no.alias("line_no"), "line")


def scan_run_log_lines(spark: SparkSession, path: str, campaign: str, scenario: str,
                       glob: str | None = None) -> DataFrame:
    """One campaign's day files as run-log rows: ``(campaign, scenario, file_name, line_no, line)``."""
    lines = scan_numbered_lines(spark, path, glob)
    return lines.select(
        F.lit(campaign).alias("campaign"),
        F.lit(scenario).alias("scenario"),
        F.regexp_extract("file", r"[^/]*\z", 0).alias("file_name"),
        "line_no",
        "line",
    )


def scan_delimited_log(spark: SparkSession, path: str) -> DataFrame:
    """Headerless, space-separated log records as five positional strings ``_c0.._c4``."""
    return spark.read.schema(LOG_FIELDS_SCHEMA).option("sep", " ").csv(path)


def scan_timings(spark: SparkSession, path: str) -> DataFrame:
    """``config;tempo`` tables, one file per scenario: ``(scenario, config, tempo)``.

    The scenario is the file's base name without its extension.
    """
    raw = (
        spark.read.schema("config string, tempo string")
        .option("sep", ";")
        .option("header", True)
        .csv(path)
    )
    scenario = F.regexp_replace(file_base_name(), r"\.[^.]*\z", "")
    return raw.select(scenario.alias("scenario"), "config", "tempo")


def scan_run_log_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines run log files read with an explicit schema (ids and total as text)."""
    return (
        spark.read.schema(f"{RUN_RECORD_SCHEMA.replace(' variant', ' string')}, _corrupt_record string")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
