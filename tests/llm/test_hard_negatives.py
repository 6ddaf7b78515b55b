"""Hard negatives against scoring every pair."""

import math

import numpy as np

from crashlens.llm import hard_negatives


def brute_force(rows, every):
    valid = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, label) and v and all(x is not None and math.isfinite(x) for x in v)]
    result = set()
    for anchor, own, a in valid:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, label, b in valid if i != anchor and len(a) == len(b))
        for positive, i, _ in [s for s in scored if s[2] == own][:5]:
            window = [(-s, n) for s, n, label in scored if label != own and -50 * positive <= -100 * s <= -95 * positive]
            result |= {(anchor, i, rank + 1, n, -positive, score) for rank, (score, n) in enumerate(window[:3])}
    return result


def check(spark, rows, every=7):
    table = spark.createDataFrame([(i, v, label, 0) for i, v, label in rows], "vec_id long, embedding array<float>, label int, rank int")
    found = hard_negatives.hard_negatives(table.repartition(3), f"vec_id % {every} = 0").collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(rows, every)
    return found


def test_clustered_and_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "OPEN_SEARCHES", 1)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 16)) / 4
    rows = [(i, [float(x) for x in np.float32(centres[i % 12] + draw.normal(size=16) / 12)], i % 4) for i in range(400)]
    assert check(spark, rows + [(400 + i, rows[3][1], i % 4) for i in range(60)])


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (7, [0.0, 0.0], 1), (14, [-3.0, 2.0], 2), (1, [1.0, 0.25], 1), (2, [0.5, 0.5], 2), (3, [0.5, 0.25], 3), (4, None, 1), (5, [], 1),
            (6, [None, 1.0], 1), (8, [float("nan"), 1.0], 2), (9, [float("inf"), 1.0], 2), (10, [1.0, 0.5], None), (None, [1.0, 0.5], 1), (11, [1.0, 1.0, 1.0], 1),
            (12, [900.5, 2.25], 1), (21, [1.0, 1.0, 0.5], 2), (13, [1.0, 0.5, 0.5], 1)]
    check(spark, rows)
    check(spark, [])


def test_repeated_anchor_is_searched_for_once(spark):
    rows = [(0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (1, [1.0, 0.25], 1), (2, [0.5, 0.5], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert [tuple(r)[:4] for r in hard_negatives.hard_negatives(table, "vec_id = 0").collect()] == [(0, 1, 1, 2)]


def test_tree_covers_its_members_and_skips_distant_ones():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 8)) * 200
    vectors = np.floor(np.repeat(centres, 50, axis=0) + draw.normal(size=(1000, 8)) * 10)
    offsets, entries = hard_negatives.cover_tree(vectors)
    leaves = entries["point"][entries["child"] < 0]
    assert sorted(leaves.tolist()) == list(range(1000))
    tree = hard_negatives.Tree(np.arange(1000), np.zeros(1000, np.int64), vectors, offsets, entries)
    search = hard_negatives.Searches(np.array([[-1, 0, 0]]), np.array([0]), np.array([[-2**62, 2**62]]), vectors[:1], True, 5)
    assert search.descend(tree) < 300
    scores = (vectors @ vectors[0]).astype(int)
    assert search.ids[0].tolist() == sorted(range(1000), key=lambda i: (-scores[i], i))[:5]
