"""Top-k search against scoring every vector."""

import math
import random

import numpy as np

from crashlens.llm import vector_search


def brute_force(rows, every, k):
    valid = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
             if v and all(x is not None and math.isfinite(x) for x in v)]
    result = set()
    for q, a in valid:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in valid if i != q and len(b) == len(a))
            result |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])}
    return result


def check(spark, rows, every=5, k=5):
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    found = vector_search.top_k(table, f"vec_id % {every} = 0", k).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(rows, every, k)


def test_random_clustered_and_tied_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 64)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 16)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(8, 16)) / 4
    rows = [(i, [float(x) for x in np.float32(centres[i % 8] + draw.normal(size=16) / 20)]) for i in range(300)]
    rows += [(300 + i, [0.25] * 16) for i in range(20)]
    check(spark, rows)


def test_odd_vectors(spark):
    random.seed(2)
    rows = [(0, None), (5, []), (10, [1.0, None]), (15, [float("nan"), 1.0]), (20, [float("inf"), 0.0]), (25, [0.5, -0.5]),
            (26, [0.0, 0.0]), (27, [-3.0, 2.0]), (30, [1000.5, -2.25]), (31, [1.0, 2.0, 3.0]), (35, [1.0, 1.0, 1.0])]
    check(spark, rows)
    check(spark, [])


def test_pruned_block_keeps_every_possible_result():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-100, 100, (500, 32))
    vectors[7] = vectors[8] = 90
    found = vector_search.Postings.of(vectors).possible_results(np.full((1, 32), 80), np.zeros((1, 500), bool), 2, np.array([-np.inf]))
    assert {7, 8} <= set(found[1]) and len(found[1]) < 100


def test_postings_are_ordered_by_impact_and_hold_every_component():
    vectors = np.random.default_rng(4).integers(-300, 300, (50, 7))
    vectors[3] = 0
    postings = vector_search.Postings.of(vectors)
    digits = [int(abs(v)).bit_length() for v in postings.values]
    assert digits == sorted(digits, reverse=True) and len(postings.ends) == len(set(digits))
    assert (postings.vectors(7) == vectors).all()
    for end, left in zip(postings.ends, postings.left):
        assert np.allclose(left, np.linalg.norm(vectors - postings.vectors(7, 0, end), axis=1))


def test_scores_reached_in_other_blocks_stop_a_search_earlier():
    draw = np.random.default_rng(5)
    vectors, queries = np.floor(draw.normal(size=(4000, 64)) * 32).astype(int), np.floor(draw.normal(size=(20, 64)) * 32).astype(int)
    postings, scores = vector_search.Postings.of(vectors), queries @ vectors.T
    reached = np.sort(scores, axis=1)[:, -3].astype(float)
    read = []
    postings.vectors = lambda *at, plain=postings.vectors: read.append(at[-1]) or plain(*at)
    which, rows = postings.possible_results(queries, np.zeros(scores.shape, bool), 5, reached)
    assert set(zip(*np.nonzero(scores >= reached[:, None]))) <= set(zip(which, rows))
    assert len(which) < 0.1 * scores.size and read[-1] < len(postings.values)
