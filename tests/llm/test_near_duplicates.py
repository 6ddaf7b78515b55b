"""The shingle join against a brute-force comparison of all pairs."""

from itertools import combinations

import pytest

from crashlens.llm.near_duplicates import near_duplicate_components


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    """rows: (id, text); returns id -> (set size, component)."""
    sets = {i: shingles(text) for i, text in rows}
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def check(spark, rows):
    table = spark.createDataFrame([(i, text, "x", None) for i, text in rows], "doc_id long, text string, n string, id string")
    found = near_duplicate_components(table).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def sentence(*numbers):
    return " ".join(f"w{n}" for n in numbers)


def test_copies_chains_and_odd_texts(spark):
    base = list(range(100, 160))
    edited = [base[:i] + [900 + i] + base[i + 1:] for i in (3, 20, 40, 58)]
    chain = [[*range(1000 + 3 * i, 1060 + 3 * i)] for i in range(6)]
    passage = list(range(5000, 5030))
    rows = [sentence(*r) for r in [base, *edited, *chain]]
    rows += [sentence(*passage, *range(6000 + 20 * i, 6000 + 20 * i + 12)) for i in range(12)]
    rows += [sentence(*base).upper(), None, "", " \n\t", "one", "ONE", "one two three", "a a a a a a a a", "a a a a a",
             "é b c d e", "É b c d e", sentence(*range(9000, 9004)), sentence(*range(9000, 9009)), sentence(*range(9000, 9010))]
    check(spark, list(enumerate(rows)))


def test_many_small_edits_of_one_text_form_one_component(spark):
    base = list(range(120))
    rows = [sentence(*[10_000 + i if j == i % 120 else w for j, w in enumerate(base)]) for i in range(150)]
    check(spark, list(enumerate(rows)))


def test_empty_table(spark):
    check(spark, [])


def test_whole_small_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    check(spark, [tuple(r) for r in docs.collect()])


@pytest.mark.parametrize("text", [None, "w1 w2 w3 w4 w5 w6"])
def test_repeated_rows(spark, text):
    table = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    found = near_duplicate_components(table).collect()
    expected = {(1, 1), (2, 2 if text is None else 1), (None, None if text is None else 1)}
    assert len(found) == 4 and {(r.doc_id, r.component_id) for r in found} == expected
