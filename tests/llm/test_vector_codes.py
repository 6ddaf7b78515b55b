"""Vector codes against a plain search through all codebook entries."""

import hashlib
import math

import numpy as np

from crashlens.llm import vector_codes


def brute_force(rows, parts=8, entries=16, rounds=6):
    kept = [(i, label, [math.floor(4096 * x) for x in v]) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    cut = [[v[p * len(v) // parts:(p + 1) * len(v) // parts] for p in range(parts)] for _, _, v in kept]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for c in cut:
                groups.setdefault(nearest(c[p], book)[1], []).append(c[p])
            for i, members in groups.items():
                book[i] = [sum(column) // len(members) for column in zip(*members)]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for (_, label, _), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{n:02x}" for _, n in f), error, by_label[label], digest) for (i, label, _), f, error in zip(kept, found, errors))


def check(spark, rows):
    table = spark.createDataFrame([(i, v, label, "x") for i, v, label in rows], "vec_id long, embedding array<float>, label int, code string")
    assert sorted(tuple(r) for r in vector_codes.vector_codes(table.repartition(3)).collect()) == brute_force(rows)


def test_clustered_and_equal_vectors(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(5, 16)) / 4
    rows = [(i * 3, [float(x) for x in np.float32(centres[i % 5] + draw.normal(size=16) / 30)], i % 4 or None) for i in range(200)]
    check(spark, rows + [(1000 + i, rows[7][1], 2) for i in range(50)])


def test_odd_vectors(spark):
    valid = [(3, [0.5] * 8, 1), (4, [-0.5] * 8, None), (9, [0.25, -1.5] * 4, None), (10, [100.0] * 8, 1)]
    left_out = [(0, None, 1), (1, [], 1), (2, [None] + [1.0] * 7, 1), (5, [float("nan")] * 8, 1), (6, [float("inf")] * 8, 2)]
    check(spark, valid + left_out)
    check(spark, left_out)
    check(spark, [])


def test_vectors_of_another_length_and_without_id(spark):
    table = spark.createDataFrame([(None, [0.5] * 8, 1), (1, [0.25] * 8, 1), (1, [0.25] * 8, 1), (2, [0.5] * 16, 1), (3, [0.5] * 7, 1)],
                                  "vec_id long, embedding array<double>, label int")
    found = vector_codes.vector_codes(table).collect()
    assert sorted((str(r.vec_id), r.code) for r in found) == [("1", "00" * 8), ("1", "00" * 8), ("None", "00" * 8)]


def test_search_finds_the_nearest_entry_with_ties():
    draw = np.random.default_rng(2)
    points, entries = draw.integers(-9, 9, (3000, 3)), draw.integers(-9, 9, (16, 3))
    which, best = vector_codes.nearest_entries(points, entries)
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (which == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()
