"""Repeated passages against a search through all windows."""

import random
import re

import pytest

from crashlens.llm import repeated_passages


def brute_force(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    holder = {}
    for (doc, _), found in zip(rows, split):
        for i in range(len(found) - window + 1):
            key = tuple(found[i:i + window])
            number = float("inf") if doc is None else doc
            holder[key] = min(holder.get(key, number), number)
    result = []
    for (doc, _), found in zip(rows, split):
        covered = set()
        for i in range(len(found) - window + 1):
            if holder[tuple(found[i:i + window])] < (float("inf") if doc is None else doc):
                covered |= set(range(i, i + window))
        result.append((doc, len(found), len(covered), " ".join(w for i, w in enumerate(found) if i not in covered)))
    return sorted(result, key=repr)


def check(spark, rows, window):
    docs = spark.createDataFrame([(doc, text, 1) for doc, text in rows], "doc_id long, text string, places int")
    found = repeated_passages.without_repeated_passages(docs.repartition(3), window=window)
    assert found.columns == ["document", "text", "n_words", "n_removed"]
    got = sorted(((r.document.doc_id, r.n_words, r.n_removed, r.text) for r in found.collect()), key=repr)
    assert got == brute_force(rows, window)


def shared_passages(seed, words=400):
    """Made-up texts that share passages, some of them in the same surroundings."""
    draw = random.Random(seed)
    passages = [[f"p{i}w{draw.randrange(words)}" for _ in range(draw.randrange(5, 60))] for i in range(6)]
    rows = []
    for doc in draw.sample(range(1000), 60):
        parts = [draw.choice(passages) if draw.random() < 0.5 else [f"w{draw.randrange(30)}" for _ in range(draw.randrange(40))] for _ in range(4)]
        rows.append((doc, draw.choice([" ", "  ", "\n", " \t"]).join(w for part in parts for w in part)))
    return rows


@pytest.mark.parametrize("bucket_runs", [2000, 2])
def test_shared_passages(spark, monkeypatch, bucket_runs):
    monkeypatch.setattr(repeated_passages, "BUCKET_RUNS", bucket_runs)
    check(spark, shared_passages(bucket_runs), 12)


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(70))
    accented = " ".join(f"wört{i} x" for i in range(60))
    rows = [(None, None), (1, None), (2, ""), (3, " \n "), (4, text), (4, text), (5, "  " + text.replace(" ", "\n")), (None, text), (None, text), (4, text + " more"),
            (6, "same " * 700), (7, "same " * 49), (8, "same " * 50), (9, accented), (10, accented + " end"), (11, "x" * 300_000 + " " + text), (12, "a b c")]
    check(spark, rows, 50)
    check(spark, [], 50)


def test_runs_cover_each_window_once():
    import numpy as np
    import pyarrow as pa

    from crashlens.llm import words

    texts = ["one two " * 300, "", " ".join(f"w{i}" for i in range(120)), "short text"]
    for piece in words.pieces(pa.array(texts)):
        found = repeated_passages.runs(piece, 50)
        for number, text in enumerate(texts):
            own = found["text"] == number
            places = np.concatenate([[0], *(np.arange(a, a + n) + 1 for a, n in zip(found["start"][own], found["windows"][own]))])
            assert places.tolist() == list(range(max(len(text.split()) - 49, 0) + 1))
        assert found["windows"].max() <= repeated_passages.RUN_WINDOWS
