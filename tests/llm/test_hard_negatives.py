"""Hard negatives, checked against all pairs."""

import numpy as np
import pytest

from sparktally.llm import hard_negatives


def expected(rows, positives=5, negatives=10):
    """Every anchor with every vector, sorted."""
    found = []
    for anchor, label, codes in rows:
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(codes, other, strict=True)), name, kind) for name, kind, other in rows if name != anchor)
        for high, positive, _ in [s for s in scores if s[2] == label][:positives]:
            inside = [s for s in scores if s[2] != label and -30 * high <= -100 * s[0] <= -90 * high][:negatives]
            found += [(anchor, positive, rank, name, -high, -score) for rank, (score, name, _) in enumerate(inside, 1)]
    return sorted(found)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    draw = np.random.default_rng(3)
    rows = [(i, int(draw.integers(3)), draw.integers(-40, 90, 6).tolist()) for i in range(300)]
    rows[100:140] = [(i, i % 2, rows[99][2]) for i in range(100, 140)]  # many copies of one vector
    odd = [(900, None, [1] * 6), (901, 1, None), (902, 1, [None] * 6), (None, 1, [5] * 6), rows[0], rows[50]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, codes array<int>").selectExpr("*", "1 as score", "2 as slice")
    found = hard_negatives.mine(vectors, vectors.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == expected(rows)
    assert hard_negatives.mine(vectors.where("false"), vectors.where("false")).collect() == []
    assert hard_negatives.mine(vectors.where("vec_id = 0"), vectors.where("vec_id = 0")).collect() == []


def test_products_are_exact_at_every_size():
    draw = np.random.default_rng(5)
    for most, width in [(1, 3), (300, 64), (40_000, 1500), (400_000, 900)]:
        left, right = draw.integers(-most, most + 1, (5, width)), draw.integers(-most, most + 1, (9, width))
        left[0], right[0], right[1] = most, most, -most
        assert (hard_negatives.exact_products(left, right) == left @ right.T).all()
    with pytest.raises(ValueError, match="too large"):
        hard_negatives.exact_products(np.full((1, 64), 1 << 30), np.full((1, 64), 1 << 30))


def test_codes_round_down_and_leave_odd_vectors_out(spark):
    rows = [(7, 9, [0.5, -0.001]), (8, 9, [0.5, -0.001]), (9, None, [1.0]), (10, 1, None), (11, 1, [None]), (12, 1, [float("nan")]), (13, 1, [float("inf")])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    assert [tuple(row) for row in hard_negatives.embedding_codes(frame).collect()] == [(7, 0, [128, -1]), (8, 9, [128, -1])]
