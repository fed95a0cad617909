"""Ranked search, checked by scoring every document for every item."""

import math
import random
import re
from collections import Counter

from sparktally.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, items, most=20):
    """The rule of the score, document by document."""
    held = [(name, Counter(TERM.findall((text or "").translate(CASE)))) for name, text in docs]
    texts, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(term for _, counts in held for term in counts)
    found = []
    for item, text in items:
        scores = []
        for name, counts in held:
            m = 75 + 25 * counts.total() * texts // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[term] + 1))) * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * m))
                for term in TERM.findall((text or "").translate(CASE))
            )
            if score > 0:
                scores.append((-score, name))
        found += [(item, rank, name, -score) for rank, (score, name) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found)


def test_results_equal_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", 4)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 6)
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "Abcdé" for b in ["", "x", "Y1", "中", "İ"]]
    chances = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, draw.choice([" ", ", ", "\n"]).join(draw.choices(words, chances, k=draw.randrange(40)))) for i in range(600)]
    docs[200:260] = [(i, docs[199][1]) for i in range(200, 260)]
    docs += [(700, None), (701, ""), (702, "..."), (703, "bx " * 30_000), (3, docs[3][1])]
    items = [(i, " ".join(draw.choices(words, k=6))) for i in range(15)] + [(20, None), (21, "?"), (22, "unheard of"), (23, "bx bx c")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as terms", "3 as score")
    asked = spark.createDataFrame([*items, items[2], (None, "c")], "item_id long, text string").selectExpr("*", "4 as doc_id")
    found = lexical_search.rank_documents(frame, asked)
    assert sorted(map(tuple, found.collect())) == expected(docs, items)
    assert lexical_search.rank_documents(frame.where("false"), asked).collect() == []
    assert lexical_search.rank_documents(frame, asked.where("false")).collect() == []
