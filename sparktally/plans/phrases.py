"""Jobs on words in context over ``book_lines`` and ``stop_words``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.operators import phrases as PH
from sparktally.plans.common import load, workspace
from sparktally.plans.text import _MEANINGFUL_WORDS, corpus_word_count_job
from sparktally.sources.tables import read_table, table_overwrite

PHRASES = ["of the", "end of this volume", "The reading circle; copies", "CHAPTER II", "no such phrase"]


def phrase_search(spark: SparkSession, data_dir: str, phrases: list[str] | None = None, database: str | None = None) -> DataFrame:
    """Store where every word stands as ``word_positions``, and find phrases with it, also across line ends."""
    table = f"{workspace(spark, database)}.word_positions"
    table_overwrite(PH.word_positions(load(spark, data_dir, "book_lines")), table, partition_by=["part"])
    return PH.find_phrases(read_table(spark, table), PHRASES if phrases is None else phrases)


def word_pairs(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Neighbouring words that belong together, by how far they exceed chance.

    All pairs are counted once and stored as ``pair_counts``.
    """
    table = f"{workspace(spark, database)}.pair_counts"
    table_overwrite(PH.pair_counts(load(spark, data_dir, "book_lines")), table)
    return PH.associated_pairs(read_table(spark, table), load(spark, data_dir, "stop_words"))


def distinctive_words_per_source(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The ten words that set each book source apart: frequent in it, found in few other sources."""
    return PH.distinctive_words(corpus_word_count_job(spark, data_dir, database), 10)


# DuckDB statements that restate what the queries above return, over the
# input tables registered as views under their names. Tests compare each query
# with its statement.

DISTINCTIVE_WORDS_SQL = _MEANINGFUL_WORDS + """
, scored AS (
    SELECT source, word, count, n_sources, round(count * ln(sources / n_sources), 6) AS score
    FROM counts JOIN (SELECT word, count(*) AS n_sources FROM counts GROUP BY word) USING (word)
    CROSS JOIN (SELECT CAST(count(DISTINCT source) AS DOUBLE) AS sources FROM counts)
)
SELECT source, CAST(rank AS INTEGER) AS rank, word, count, n_sources, score FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0)
WHERE rank <= 10
"""

_ORDERED_WORDS = r"""
WITH lines AS (
    SELECT source, line_no, line_id,
           list_filter(string_split_regex(lower(regexp_replace(line, '[^a-zA-Z0-9\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g')), '[ \r\n]'), lambda w: w <> '') AS words
    FROM book_lines
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY line_no, line_id, position) AS place
    FROM (SELECT source, line_no, line_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS position FROM lines)
)
"""

PHRASE_PLACES_SQL = _ORDERED_WORDS + """
, asked AS (
    SELECT * FROM (VALUES ('of the', ['of', 'the']), ('end of this volume', ['end', 'of', 'this', 'volume']),
        ('The reading circle; copies', ['the', 'reading', 'circle', 'copies']), ('CHAPTER II', ['chapter', 'ii']),
        ('no such phrase', ['no', 'such', 'phrase'])) AS t(phrase, wanted)
), stretches AS (
    SELECT source, line_id, position, word,
           [word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w] AS next_words
    FROM ordered WINDOW w AS (PARTITION BY source ORDER BY place)
)
SELECT phrase, source, line_id, position
FROM stretches JOIN asked ON word = wanted[1] AND next_words[1:len(wanted)] = wanted
"""

WORD_PAIRS_SQL = _ORDERED_WORDS + """
, pairs AS (
    SELECT word AS a, lead(word) OVER (PARTITION BY source ORDER BY place) AS b FROM ordered
), counts AS (SELECT a, b, CAST(count(*) AS DOUBLE) AS n11 FROM pairs WHERE b IS NOT NULL GROUP BY a, b
), tables AS (
    SELECT a, b, n11, sum(n11) OVER (PARTITION BY a) - n11 AS n12, sum(n11) OVER (PARTITION BY b) - n11 AS n21, sum(n11) OVER () AS n
    FROM counts
), cells AS (SELECT *, n - n11 - n12 - n21 AS n22 FROM tables
), ratios AS (
    SELECT *, 2 * (n11 * ln(n11 * n / ((n11 + n12) * (n11 + n21)))
        + CASE WHEN n12 > 0 THEN n12 * ln(n12 * n / ((n11 + n12) * (n12 + n22))) ELSE 0 END
        + CASE WHEN n21 > 0 THEN n21 * ln(n21 * n / ((n21 + n22) * (n11 + n21))) ELSE 0 END
        + CASE WHEN n22 > 0 THEN n22 * ln(n22 * n / ((n21 + n22) * (n12 + n22))) ELSE 0 END) AS llr
    FROM cells
)
SELECT a AS first_word, b AS second_word, CAST(n11 AS BIGINT) AS pair_count, llr FROM ratios
WHERE n11 >= 5 AND n11 * n > (n11 + n12) * (n11 + n21) AND llr >= 10.83
  AND a NOT IN (SELECT word FROM stop_words) AND b NOT IN (SELECT word FROM stop_words)
"""
