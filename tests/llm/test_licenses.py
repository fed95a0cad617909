"""License scans, checked against a plain search word by word."""

import math
import random
import re

from sparktally.llm import licenses

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(text):
    """Phrases at every word, and notices in every block, with nothing ruled out beforehand."""
    found = TERM.findall((text or "").translate(CASE))
    places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
    base = {label for _, label in places}
    best, more = 0.0, set()
    for label, notice in licenses.NOTICES:
        tokens = licenses.notice_words(notice)
        for start in range(0, max(1, len(found) - 32), 32):
            shared = len(tokens & set(found[start : start + 64]))
            if shared >= math.ceil(0.8 * len(tokens) - 1e-9):
                best, more = max(best, shared / len(tokens)), more | {label}
    at = [i for i, _ in places]
    joined = [",".join(sorted(labels)) for labels in (base, base | more)]
    return (len(found), len(at), min(at, default=None), max(at, default=None), *joined, 1.0 if at else best)


def test_scan_equals_a_plain_search(spark):
    # Texts made up for the test: notices whole, broken off and shuffled, among other words.
    draw = random.Random(8)
    plain = ["river", "the", "of", "license", "under", "is", "to", "Éa", "2"]
    texts = [None, "", "...", "Under the MIT license! under  THE\nmit-License", "xunder the mit license", "under the mit licenses", "CC BY-NC 4.0 cc by nc", "Apache License, Version 2.0", "cc by ncé", "ſoftware under the mit license", "cc by nc cc by nc", "mİt under the MİT license"]
    for _, notice in licenses.NOTICES * 6:
        words = notice.split()
        kept = [word for word in words if draw.random() > draw.choice([0, 0.1, 0.25])]
        if draw.random() < 0.3:
            draw.shuffle(kept)
        texts.append(" ".join(draw.choices(plain, k=draw.randrange(150)) + kept + draw.choices(plain, k=draw.randrange(150))))
    texts.append("of the " * 60_000 + "under the MIT License")
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[6]), (10, "another text with the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as key", "2 as words", "3 as label", "4 as n_words")
    found = [tuple(row) for row in licenses.scan(docs).collect()]
    assert sorted(found, key=repr) == sorted([(name, *expected(text)) for name, text in rows], key=repr)
    assert any(row[5] != row[6] for row in found)
    assert licenses.scan(docs.where("false")).collect() == []
