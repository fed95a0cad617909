import pytest

# Made up for the tests: nulls, empty and wordless texts, copies, a near copy, and columns with clashing names.
BASE = " ".join(f"word{i} falls" for i in range(60))
ROWS = [
    (1, BASE, "a", "en"), (2, BASE, "a", None), (3, BASE + " again", "b", "en"), (4, None, None, None), (5, "", "b", "en"),
    (6, "...", "a", "en"), (7, "Something else entirely, written by nobody at all.", "c", "en"), (8, "Ünï ☃ 中文 <|endoftext|> x", "c", "de"),
    (9, "x" * 50_000, "a", "de"), (9, "x" * 50_000, "a", "de"),
]


@pytest.fixture(scope="session")
def docs(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, source string, lang string")
    return frame.selectExpr("*", "1 as score", "2 as size", "'x' as key", "3 as spans", "4 as place")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
