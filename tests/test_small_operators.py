"""Building-block operators on small built rows."""

from sparktally.operators import logs as LG
from sparktally.operators import text as TX
from sparktally.sources import readers as R
from sparktally.sources import tables as TB


def test_clean_tokenize_and_drop_blanks(spark):
    df = spark.createDataFrame([("Src A.txt", "Hi, there!  x-y\r\nz"), ("b", None)], "source string, line string")
    cleaned = TX.clean_text(df, "line")
    assert [r.line for r in cleaned.collect()] == ["Hi there  xy\r\nz", None]
    tokens = TX.tokenize(cleaned, "line")
    assert [r.word for r in tokens.where("source = 'Src A.txt'").collect()] == ["hi", "there", "", "xy", "", "z"]
    kept = TX.drop_blank_tokens(tokens)
    assert [r.word for r in kept.collect()] == ["hi", "there", "xy", "z"]


def test_source_key_and_row_key(spark):
    df = spark.createDataFrame([("My Book.TXT", "whale")], "source string, word string")
    keyed = TX.add_word_key(TX.normalize_source(df))
    assert [tuple(r) for r in keyed.collect()] == [("my_book.txt", "whale", "my_book.txt_whale")]


def test_prefix_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "hits")
    spark.createDataFrame([("44.1.1.1", 1), ("144.1.1.1", 1)], "word string, count long").write.parquet(path)
    df = LG.filter_prefix(R.scan_table(spark, path, "parquet"), "word", "44.")
    assert [r.word for r in df.collect()] == ["44.1.1.1"]
    assert "StringStartsWith(word,44.)" in df._jdf.queryExecution().executedPlan().toString()


def test_scan_table_by_catalog_name(spark):
    db = TB.new_workspace(spark, "test")
    TB.table_overwrite(spark.createDataFrame([("a", 1)], "word string, count long"), f"{db}.t")
    assert [tuple(r) for r in R.scan_table(spark, f"{db}.t").collect()] == [("a", 1)]


def test_export_csv_writes_a_header(spark, tmp_path):
    path = str(tmp_path / "out")
    TB.export_csv(spark.createDataFrame([("1.2.3.4", None)], "ip string, network string"), path)
    TB.export_csv(spark.createDataFrame([("5.6.7.8", "5.6.7.8/32")], "ip string, network string"), path)
    back = spark.read.option("header", True).csv(path).collect()
    assert [tuple(r) for r in back] == [("5.6.7.8", "5.6.7.8/32")]
