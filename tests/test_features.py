"""Feature preparation on rows the tests build, checked against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.ml.feature import StopWordsRemover

from crashlens.models import features
from crashlens.plans import models


def _rows(spark, descriptions):
    return spark.createDataFrame([(f"T-{i}", d) for i, d in enumerate(descriptions)],
                                 "id string, description string")


def test_tokenize_lowercases_and_splits_outside_ascii_words(spark):
    rows = _rows(spark, ["Café on I-75_N", "--- ,, ..", "ÉCOLE Rd", None, ""])
    got = {r["id"]: r["tokens"] for r in features.tokenize(rows).collect()}
    assert got["T-0"] == ["caf", "on", "i", "75_n"]
    assert got["T-1"] == []
    assert got["T-2"] == ["cole", "rd"]
    assert "T-3" not in got and "T-4" not in got


def test_stop_words_removed_ignoring_case_order_kept(spark):
    tokens = spark.createDataFrame(
        [("T-0", ["the", "lane", "THE", "blocked", "at", "road", "lane"])], "id string, tokens array<string>")
    got = features.remove_stop_words(tokens).collect()[0]["terms"]
    assert got == ["lane", "blocked", "road", "lane"]
    assert len(StopWordsRemover.loadDefaultStopWords("english")) == 181


def test_term_counts_match_brute_force(spark):
    # Made-up descriptions for the test, with repeated rows and repeated terms.
    texts = ["Lane blocked, lane closed", "Lane blocked, lane closed", "Right shoulder blocked",
             "accident accident accident on road", "Road closed due to accident"]
    terms = features.remove_stop_words(features.tokenize(_rows(spark, texts)))
    got = Counter((r["id"], r["term"], r["n"]) for r in features.term_counts(terms, size=3).collect())
    stop = set(StopWordsRemover.loadDefaultStopWords("english"))
    per_row = {f"T-{i}": [t for t in re.split(r"[^a-z0-9_]", d.lower()) if t and t not in stop]
               for i, d in enumerate(texts)}
    totals = Counter(t for ts in per_row.values() for t in ts)
    top = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    vocab = {t for t, _ in top}
    expected = Counter((i, t, n) for i, ts in per_row.items() for t, n in Counter(ts).items() if t in vocab)
    assert got == expected


def test_category_index_most_frequent_first_ties_by_code_point(spark):
    rows = spark.createDataFrame(
        [("Main St", "B"), ("MAIN ST", "B"), ("Main St", "A"), ("Élan", "A"), ("Zed", "C")],
        "street string, city string")
    got = {(r["feature"], r["value"]): (r["n"], r["category_index"])
           for r in features.category_index(rows, ("street", "city")).collect()}
    assert got[("street", "Main St")] == (2, 0)
    assert got[("street", "MAIN ST")] == (1, 1)
    assert got[("street", "Zed")] == (1, 2)
    assert got[("street", "Élan")] == (1, 3)
    assert got[("city", "A")] == (2, 0) and got[("city", "B")] == (2, 1) and got[("city", "C")] == (1, 2)


def test_unseen_category_gets_the_extra_index(spark):
    fitted = features.category_index(
        spark.createDataFrame([("A",), ("A",), ("B",)], "city string"), ("city",))
    rows = spark.createDataFrame([(1, "A"), (2, "B"), (3, "Q")], "k int, city string")
    got = {r["k"]: r["city_index"] for r in features.apply_category_index(rows, fitted, ("city",)).collect()}
    assert got == {1: 0, 2: 1, 3: 2}


def test_sample_is_seeded_sub_multiset(spark, small_dir):
    complete = Counter(tuple(r) for r in models.complete_feature_rows(spark, small_dir).collect())
    first = models.sample_training_rows(spark, small_dir, fraction=0.3).collect()
    again = models.sample_training_rows(spark, small_dir, fraction=0.3).collect()
    picked = Counter(tuple(r) for r in first)
    assert picked == Counter(tuple(r) for r in again)
    assert all(complete[row] >= n for row, n in picked.items())
    total = sum(complete.values())
    assert abs(sum(picked.values()) - 0.3 * total) <= 4 * (total * 0.3 * 0.7) ** 0.5


def test_split_puts_each_row_on_one_side(spark, small_dir):
    complete = Counter(tuple(r) for r in models.complete_feature_rows(spark, small_dir).collect())
    split = models.split_train_test(spark, small_dir).collect()
    assert Counter(tuple(r)[:-1] for r in split) == complete
    assert {r["split"] for r in split} <= {"train", "test"}
    n = len(split)
    train = sum(r["split"] == "train" for r in split)
    assert abs(train - 0.7 * n) <= 4 * (0.21 * n) ** 0.5
