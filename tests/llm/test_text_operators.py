"""Operators on whole texts, on small rows with odd cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparktally.llm import language, mixing, near_duplicates, packing, pii, quality
from sparktally.llm.fingerprints import PrefixHashes, fingerprint, likeness, marks_of
from sparktally.llm.texts import chunks
from sparktally.llm.tokens import BYTE_VOCABULARY, BytePairEncoder, count_tokens, tokenizer_path

PATH = tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(PATH)


def test_ids_equal_the_tokenizer_library(encoder):
    parts = ["a", "s", "'", "'ll", " ", "  ", "\n", " ", "1", "é", "!", "<|endoftext|>", "中", "😀", "՘", " the", "x" * 30]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(2000)]
    want = [found.ids for found in encoder.library.encode_batch(texts, add_special_tokens=False)]
    got = []
    for chunk in chunks(pa.array(texts), 5000):
        ids, at = encoder.encode(chunk)
        got += [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]
    assert got == want


def test_token_counts(docs, no_docs, encoder):
    rows = count_tokens(docs, PATH).collect()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    assert len(rows) == 10
    for row in rows:
        assert row.n_bytes == len(texts[row.doc_id].encode())
        assert row.n_tokens == len(encoder.library.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert row.over_limit == (row.n_tokens > 1024)
    assert count_tokens(no_docs, PATH).collect() == []


def test_packing_holds_every_id_once_without_padding(docs, no_docs, encoder):
    pieces = packing.pack(docs.where("doc_id < 9"), PATH, 64).collect()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    whole = {i: [*encoder.library.encode(text, add_special_tokens=False).ids, 1] for i, text in texts.items() if i < 9}
    held = {i: 0 for i in whole}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == held[piece.doc_id] and piece.doc_tokens == len(whole[piece.doc_id])
        held[piece.doc_id] += piece.length
        ids = np.array(whole[piece.doc_id][piece.start : piece.start + piece.length], "<u4")
        assert piece.ids_crc32 == zlib.crc32(ids.tobytes())
    assert held == {i: len(ids) for i, ids in whole.items()}
    sizes = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sizes.get(piece.sequence_id, 0)
        sizes[piece.sequence_id] = piece.offset + piece.length
    assert all(size <= 64 and size & (size - 1) == 0 for size in sizes.values())
    assert packing.pack(no_docs, PATH).collect() == []


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(packing.hilbert_keys((cells + 0.5) / 8, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_near_duplicates(docs, no_docs):
    found = {row.doc_id: row.group_id for row in near_duplicates.group_near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 4, 5, 6, 7, 8, 9]
    assert near_duplicates.group_near_duplicates(no_docs).collect() == []


def test_near_duplicates_among_texts_with_a_common_template(spark):
    # Made-up texts: any two share a template, at a similarity of 0.79, and two neighbours also a few words, at 0.82.
    template = [f"form{i}" for i in range(180)]
    rows = [(i, " ".join(template + [f"pair{i // 2}x{j}" for j in range(3)] + [f"own{i}x{j}" for j in range(20)])) for i in range(800)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.group_id for row in found} == {i: i - i % 2 for i in range(800)}


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(2)
    elements = draw.integers(1, 2**63, 300).astype(np.uint64)
    left, right = draw.uniform(0.2, 3, 300), draw.uniform(0.2, 3, 300)
    weights = np.r_[left, right]
    made = near_duplicates.dart_signatures(np.repeat([0, 1], 300), np.r_[elements, elements], weights, 2, 4096)
    true = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((made[0] == made[1]).mean() - true) < 0.04


def test_fingerprints(docs):
    rows = {row.doc_id: row.mark for row in docs.select("doc_id", fingerprint("text").alias("mark")).collect()}
    assert rows[1] == rows[2] and rows[4] == rows[5] and len(set(rows.values())) == 7
    near = docs.sparkSession.createDataFrame([(rows[1], rows[3]), (rows[1], rows[7]), (rows[1], rows[1]), (rows[5], rows[1])], "a string, b string")
    close, far, same, none = (row[0] for row in near.select(likeness("a", "b")).collect())
    assert close > 0.8 and far < 0.1 and same == 1 and none == 0


def test_likeness_of_edited_texts(spark):
    # Made-up texts and edits: first byte, both ends, the last quarter, everything.
    draw = random.Random(2)
    text = " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(400))
    other = " ".join("".join(draw.choices("abcdefgh", k=draw.randrange(2, 9))) for _ in range(400))
    edits = [("y" + text, "z" + text), ("y" * 50, "z" + "y" * 49), (text, "X" + text[1:-1] + "X"), (text, text[:1500] + other[:500]), (text, other), (text, ""), ("y", "z")]
    marked = spark.createDataFrame([(i, *pair) for i, pair in enumerate(edits)], "i int, a string, b string").select("i", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    rows = {row.i: row for row in marked.select("*", likeness("a", "b").alias("like")).collect()}
    starts = [set(range(len(a))) - {i for i in range(len(a)) if a[i] != b[i]} for a, b in [(marks_of(row.a.split("-")[2]), marks_of(row.b.split("-")[2])) for row in (rows[0], rows[1])]]
    assert all(min(same) >= len(marks_of(rows[i].a.split("-")[2])) // 2 for i, same in enumerate(starts) if same)
    assert rows[0].like > 0.9 and rows[2].like > 0.9 and 0.6 < rows[3].like < 0.95
    assert rows[4].like < 0.05 and rows[5].like == rows[6].like == 0


def test_common_extension_by_binary_search():
    text = np.frombuffer(b"--abcdefgh==abcdefxx", np.uint8)
    hashes = PrefixHashes(text)
    assert hashes.common_extension(2, hashes, 12) == 6
    assert hashes.common_extension(0, hashes, 0) == len(text)


def test_personal_data(spark, no_docs):
    # All addresses and numbers are made up for the test.
    text = "é \x01 mail a.b@c.example.com_x@y.org, 10.0.0.1 300.1.1.1 +1 (555) 010-9999, 4111 1111 1111 1111; 4111111111111112"
    docs = spark.createDataFrame([(1, text, 5), (2, None, 5), (3, "", 5), (4, "9" * 30_000, 5)], "doc_id long, text string, n_chars long")
    none = pii.SpanModel("0D", 2.0)
    rows = {row.doc_id: row for row in pii.find_spans(docs, none).collect()}
    found = [(pii.KINDS[span["rank"]], text[span["start"] : span["end"]]) for span in rows[1].strict]
    assert found == [
        ("email", "a.b@c.example.com"), ("email", "_x@y.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-9999"),
        ("card", "4111 1111 1111 1111"),
    ]
    assert not rows[2].strict and not rows[3].strict and not rows[4].strict
    clean = {row.doc_id: row for row in pii.redact(docs, none).collect()}
    assert "[EMAIL][EMAIL]" in clean[1].text and "10.0.0.1" not in clean[1].text and clean[1].n_chars == len(clean[1].text)
    assert clean[2].text is None and clean[4].text == "9" * 30_000
    assert pii.learn(no_docs).threshold > 1


def test_redacted_documents_keep_their_columns_when_stored(spark, tmp_path):
    # The address is made up for the test.
    rows = [(1, "write to a@b.example.com", "en", "web", 24), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/docs")
    clean = pii.redact(spark.read.parquet(f"{tmp_path}/docs"), pii.SpanModel("0D", 2.0))
    clean.write.parquet(f"{tmp_path}/clean")
    found = spark.read.parquet(f"{tmp_path}/clean")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, "write to [EMAIL]", "en", "web", 16), (2, None, None, None, None)]


def test_trees_add_disguised_personal_data(spark):
    # All addresses, numbers and dates are made up for the test.
    draw = random.Random(8)

    def card(right: bool) -> str:
        digits = [4, *(draw.randrange(10) for _ in range(14))]
        total = sum(sum(divmod(d * 2, 10)) if i % 2 == 0 else d for i, d in enumerate(digits))
        return "".join(map(str, [*digits, (-total + (0 if right else draw.randrange(1, 10))) % 10]))

    def phone() -> str:
        return f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"

    def mail() -> str:
        return f"{draw.choice(['ann', 'bo', 'kim'])}.{draw.randrange(99)}@mail{draw.randrange(9)}.example.com"

    plain = [mail, phone, lambda: card(True), lambda: card(False), lambda: "%040x" % draw.getrandbits(160)]
    rows = [(i, f"some words {draw.choice(plain)()} and {draw.choice(plain)()} more", i, "x", None) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, numbered int, strict string, spans string")
    model = pii.learn(docs)

    def dotted(number: str) -> str:
        return ".".join(number[i : i + 4] for i in range(0, 16, 4))

    personal = [lambda: mail().replace("@", " (at) "), lambda: phone()[1:], lambda: dotted(card(True))]
    other = [lambda: dotted(card(False)), lambda: f"20{draw.randrange(10, 30)}-0{draw.randrange(1, 9)}-1{draw.randrange(9)}", lambda: "%040x" % draw.getrandbits(160)]
    asked = [(i, f"we saw {draw.choice([other, personal][i % 2])()} there and {mail()}", i, "x", None) for i in range(600)]
    asked = spark.createDataFrame(asked, docs.schema)
    found = {row.doc_id: (len(row.strict), len(row.spans)) for row in pii.find_spans(asked, model).collect()}
    right = sum(found[i][1] > 1 for i in range(1, 600, 2))
    wrong = sum(found[i][1] > 1 for i in range(0, 600, 2))
    assert all(strict == 1 for strict, _ in found.values())
    assert right > 270 and wrong <= 0.03 * right
    clean = pii.redact(asked, model)
    assert clean.columns == docs.columns and clean.where("numbered = doc_id and strict = 'x' and text like '%[EMAIL]'").count() == 600


def test_mixing_meets_targets(spark, docs, no_docs):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randrange(1, 60), "abc"[i % 7 % 3]) for i in range(3000)]
    made = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    table = made.toPandas()
    for _, part in table.groupby("source_size"):
        assert abs((part["copies"] * part["size"]).sum() / part["target"].iloc[0] - 1) < 0.02
    assert table["copies"].between(0, 2).all()
    assert abs(table.groupby("source_size")["target"].first().sum() / table["size"].sum() - 1.5) < 1e-9
    assert sorted(made.collect()) == sorted(mixing.mix(spark.createDataFrame(rows[::-1], "doc_id long, text string, source string")).collect())
    assert mixing.mix(docs).count() == 10 and mixing.mix(no_docs).count() == 0


def test_language_of_held_out_texts(spark, docs, no_docs):
    draw = random.Random(1)
    stems = {"en": ["the", "ing", "er", "th"], "de": ["sch", "ung", "ü", "ein"]}
    rows = [(i, "".join(draw.choices([*stems[lang], " "], k=80)), lang) for i in range(200) for lang in [["en", "de"][i % 2]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(frame.where("doc_id < 120"))
    found = {row.doc_id: row.lang_pred for row in language.identify(frame.where("doc_id >= 120"), model).collect()}
    assert found == {i: lang for i, _, lang in rows if i >= 120}
    odd = {row.doc_id: (row.lang_pred, row.score) for row in language.identify(docs, model).collect()}
    assert odd[4] == odd[5] == odd[6] == ("und", 0.0)
    assert language.identify(docs, language.learn(no_docs)).where("lang_pred != 'und'").isEmpty()


def test_quality_of_held_out_texts(spark, docs, no_docs):
    draw = random.Random(4)
    rows = [(i, " ".join(("BUY!! " if i % 2 else "") + draw.choice("abcdefgh") * 3 for _ in range(40)), i % 2) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    labels = frame.where("doc_id < 120").selectExpr("doc_id", "1 - bad as quality")
    weights = quality.learn(frame, labels)
    found = {row.doc_id: row.predicted for row in quality.score(frame, weights).collect()}
    assert found == {i: 1 - bad for i, _, bad in rows}
    assert quality.score(docs, weights).count() == 10
    assert {row.score for row in quality.score(docs, quality.learn(no_docs, labels)).collect()} == {0.5}


def test_the_filter_of_ids_passes_all_of_them_and_few_others(spark):
    numbers = spark.range(-20_000, 20_000).withColumn("doc_id", F.col("id"))
    wanted = numbers.where("id % 7 = 0").select("id")
    passed = {row.doc_id for row in numbers.where(near_duplicates.likely_in(wanted, "doc_id")).collect()}
    right = {row.id for row in wanted.collect()}
    assert right <= passed and len(passed) < len(right) + 100


def test_quality_learns_from_every_labelled_text(spark):
    # Made up for the test: each word stands in one text only, so a text left out would leave its word unknown.
    rows = [(i, " ".join([f"word{chr(97 + i // 26)}{chr(97 + i % 26)}"] * 20), i % 2) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.learn(frame.select("doc_id", "text"), frame.select("doc_id", "quality"), size=50)
    found = {row.doc_id: row.predicted for row in quality.score(frame, weights).collect()}
    assert found == {i: label for i, _, label in rows}


def plan_lines(frame):
    return frame._jdf.queryExecution().executedPlan().toString().splitlines()


def test_quality_moves_each_labelled_text_once(spark):
    labels = spark.range(100).selectExpr("id as doc_id", "id % 2 as quality")
    docs = spark.range(300).selectExpr("id as doc_id", "concat('text ', id % 2) as text")
    moves = [line for line in plan_lines(quality.part_weights(docs, labels, 3)) if "Exchange" in line]
    assert len(moves) == 2  # the texts and the labels, each to its part


def test_distinct_documents_are_kept_without_moving_their_texts(docs):
    lines = plan_lines(near_duplicates.keep_first(docs))
    union = next(i for i, line in enumerate(lines) if "Union" in line)
    first = [line for line in lines[union + 1 :] if line.startswith("   :")]
    assert first and not any("Exchange" in line for line in first)
