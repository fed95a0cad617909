"""Word counting on a small built corpus."""

from sparktally.operators import text as TX

# Made-up book lines for the test.
LINES = [
    ("My Book.txt", "The whale, the WHALE!\r"),
    ("My Book.txt", "Don't  stop; it's well-known"),
    ("b+c.txt", "whale café 42"),
    ("b+c.txt", "sea\tfoam ---"),
    ("my_book.txt", "whale"),
    ("blank.txt", "   "),
]
STOPS = ["the", "its", "don't"]


def _lines(spark):
    return spark.createDataFrame(LINES, "source string, line string")


def test_counts_per_normalised_source(spark):
    stops = spark.createDataFrame([(w,) for w in STOPS], "word string")
    got = {(r.source, r.word): (r["count"], r.index_wordcount) for r in TX.word_count_by_source(_lines(spark), stops).collect()}
    assert got == {
        ("my_book.txt", "whale"): (3, "my_book.txt_whale"),
        ("my_book.txt", "dont"): (1, "my_book.txt_dont"),
        ("my_book.txt", "stop"): (1, "my_book.txt_stop"),
        ("my_book.txt", "wellknown"): (1, "my_book.txt_wellknown"),
        ("b+c.txt", "whale"): (1, "b+c.txt_whale"),
        ("b+c.txt", "caf"): (1, "b+c.txt_caf"),
        ("b+c.txt", "42"): (1, "b+c.txt_42"),
        ("b+c.txt", "sea\tfoam"): (1, "b+c.txt_sea\tfoam"),
    }


def test_stop_list_as_python_list_gives_the_same_counts(spark):
    stops = spark.createDataFrame([(w,) for w in STOPS], "word string")
    as_table = sorted(tuple(r) for r in TX.word_count_by_source(_lines(spark), stops).collect())
    as_list = sorted(tuple(r) for r in TX.word_count_by_source(_lines(spark), STOPS).collect())
    assert as_table == as_list


def test_totals_sum_the_sources(spark):
    per_source = TX.word_count_by_source(_lines(spark), STOPS)
    totals = {r.word: r["count"] for r in TX.word_count_total(per_source).collect()}
    assert totals["whale"] == 4 and len(totals) == 7


def test_raw_counts_keep_names_and_punctuation(spark):
    got = {(r.source, r.word): r["count"] for r in TX.word_count_raw(_lines(spark)).collect()}
    assert got[("My Book.txt", "whale,")] == 1 and got[("My Book.txt", "whale!")] == 1
    assert got[("My Book.txt", "the")] == 2 and got[("my_book.txt", "whale")] == 1
    assert ("My Book.txt", "") not in got
    assert sum(got.values()) == 14


def test_positions_count_non_empty_tokens(spark):
    df = spark.createDataFrame([(1, "a  b\r\nc"), (2, "   "), (3, "x")], "line_id long, line string")
    got = [tuple(r) for r in TX.token_rows(df).orderBy("line_id", "position").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (3, 1, "x")]


def test_top_words_break_ties_by_word(spark):
    counts = spark.createDataFrame(
        [("s", w, c) for w, c in [("b", 5), ("a", 5), ("c", 1), ("d", 1), ("e", 9)]],
        "source string, word string, count long",
    )
    got = [(r["rank"], r.word) for r in TX.top_words_per_source(counts, 3).orderBy("rank").collect()]
    assert got == [(1, "e"), (2, "a"), (3, "b")]


def test_name_map_groups_names_sharing_a_key(spark):
    rows = {r.source: (r.source_key, r.n_lines, r.n_names) for r in TX.source_name_map(_lines(spark)).collect()}
    assert rows["My Book.txt"] == ("my_book.txt", 2, 2)
    assert rows["my_book.txt"] == ("my_book.txt", 1, 2)
    assert rows["b+c.txt"] == ("b+c.txt", 2, 1)


def test_default_stop_list_is_sparks_english_list(spark, data_root):
    import os

    from sparktally.plans.common import load
    words = TX.default_stop_words()
    assert "the" in words and "don't" in words
    table = {r.word for r in load(spark, os.path.join(data_root, "sf0.001"), "stop_words").collect()}
    # Entries with an apostrophe can never match a cleaned token; the others overlap heavily.
    plain = {w for w in words if "'" not in w}
    assert len(plain & table) >= 0.8 * len({w for w in table if "'" not in w})
    got = {r.word for r in TX.word_count_by_source(_lines(spark)).collect()}
    assert "the" not in got and "whale" in got
