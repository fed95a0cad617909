"""Word-count jobs and reports over ``book_lines`` and ``stop_words``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.operators import text as TX
from sparktally.plans.common import load, workspace
from sparktally.sources.readers import scan_text_with_source
from sparktally.sources.tables import read_table, table_overwrite


def _books(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "book_lines"), load(spark, data_dir, "stop_words")


def corpus_word_count_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Count cleaned, non-stop words per normalised source and store them.

    Writes ``word_count_source (word, count, source, index_wordcount)`` and
    then ``word_count (word, count)``; totals are summed from the stored
    per-source table, so the corpus is scanned once. Returns the per-source
    table.
    """
    db = workspace(spark, database)
    lines, stops = _books(spark, data_dir)
    per_source = f"{db}.word_count_source"
    table_overwrite(TX.word_count_by_source(lines.select("source", "line"), stops), per_source)
    stored = spark.table(per_source)
    table_overwrite(TX.word_count_total(stored), f"{db}.word_count")
    return stored


def corpus_word_count_over_files(spark: SparkSession, corpus_dir: str, stop_words: DataFrame | list[str],
                                 database: str) -> DataFrame:
    """``corpus_word_count_job`` over a directory of text files, one source per file.

    Every file is read in one scan and tagged with its literal base name, so
    the corpus is counted with one shuffle whatever the number of files.
    """
    per_source = f"{database}.word_count_source"
    table_overwrite(TX.word_count_by_source(scan_text_with_source(spark, corpus_dir), stop_words), per_source)
    stored = read_table(spark, per_source)
    table_overwrite(TX.word_count_total(stored), f"{database}.word_count")
    return stored


def raw_word_count_job(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Count raw lower-cased tokens per original file and store them as ``wordcount``."""
    db = workspace(spark, database)
    lines, _ = _books(spark, data_dir)
    table_overwrite(TX.word_count_raw(lines.select("source", "line")), f"{db}.wordcount")
    return spark.table(f"{db}.wordcount")


def normalize_source_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw file name with its normalised key, its lines and the names sharing the key."""
    return TX.source_name_map(load(spark, data_dir, "book_lines"))


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens of every line with their 1-based position."""
    return TX.token_rows(load(spark, data_dir, "book_lines"))


def _per_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, stops = _books(spark, data_dir)
    return TX.word_count_by_source(lines.select("source", "line"), stops)


def word_count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide occurrences of each cleaned, non-stop word."""
    lines, stops = _books(spark, data_dir)
    words = TX.meaningful_words(lines.select("source", "line"), stops)
    return words.groupBy("word").count()


def top_words_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent meaningful words of each source."""
    return TX.top_words_per_source(_per_source_counts(spark, data_dir), 10)


def vocabulary_size_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meaningful tokens and distinct words per source."""
    return TX.vocabulary_size(_per_source_counts(spark, data_dir))


def word_share_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meaningful word's share of its source's occurrences."""
    return TX.word_share(_per_source_counts(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meaningful tokens and an estimate of distinct words per source (about 1% error)."""
    lines, stops = _books(spark, data_dir)
    return TX.approx_vocabulary_size(TX.meaningful_words(lines.select("source", "line"), stops))


# DuckDB statements that restate what the queries above return, over the
# input tables registered as views under their names. Tests compare each query
# with its statement.

_MEANINGFUL_WORDS = r"""
WITH pieces AS (
    SELECT lower(replace(source, ' ', '_')) AS source,
           unnest(string_split_regex(
               lower(regexp_replace(line, '[^a-zA-Z0-9\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g')),
               '[ \r\n]')) AS word
    FROM book_lines
), words AS (
    SELECT source, word FROM pieces
    WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
), counts AS (
    SELECT source, word, CAST(count(*) AS BIGINT) AS count FROM words GROUP BY source, word
)
"""

WORD_COUNT_BY_SOURCE_SQL = _MEANINGFUL_WORDS + """
SELECT word, count, source, source || '_' || word AS index_wordcount FROM counts
"""

WORD_COUNT_TOTAL_SQL = _MEANINGFUL_WORDS + """
SELECT word, CAST(sum(count) AS BIGINT) AS count FROM counts GROUP BY word
"""

TOP_WORDS_PER_SOURCE_SQL = _MEANINGFUL_WORDS + """
SELECT source, CAST(rank AS INTEGER) AS rank, word, count FROM (
    SELECT source, word, count,
           row_number() OVER (PARTITION BY source ORDER BY count DESC, word ASC) AS rank
    FROM counts)
WHERE rank <= 10
"""

VOCABULARY_SIZE_SQL = _MEANINGFUL_WORDS + """
SELECT source, CAST(sum(count) AS BIGINT) AS tokens, CAST(count(*) AS BIGINT) AS distinct_words
FROM counts GROUP BY source
"""

WORD_SHARE_SQL = _MEANINGFUL_WORDS + """
SELECT source, word, count, count / sum(count) OVER (PARTITION BY source) AS share FROM counts
"""

RAW_WORD_COUNT_SQL = r"""
WITH pieces AS (
    SELECT source, unnest(string_split_regex(line, '[ \r\n]')) AS piece FROM book_lines
)
SELECT lower(piece) AS word, CAST(count(*) AS BIGINT) AS count, source
FROM pieces WHERE piece <> '' GROUP BY source, lower(piece)
"""

CLEAN_TOKENS_SQL = r"""
WITH toks AS (
    SELECT line_id,
           list_filter(string_split_regex(
               lower(regexp_replace(line, '[^a-zA-Z0-9\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g')),
               '[ \r\n]'), lambda t: t <> '') AS t
    FROM book_lines
), positions AS (
    SELECT line_id, t, unnest(range(1, len(t) + 1)) AS i FROM toks
)
SELECT line_id, CAST(i AS BIGINT) AS position, t[i] AS word FROM positions
"""

SOURCE_NAME_MAP_SQL = """
WITH names AS (SELECT source, CAST(count(*) AS BIGINT) AS n_lines FROM book_lines GROUP BY source)
SELECT source, lower(replace(source, ' ', '_')) AS source_key, n_lines,
       CAST(count(*) OVER (PARTITION BY lower(replace(source, ' ', '_'))) AS BIGINT) AS n_names
FROM names
"""
