"""Boilerplate removal against a plain Python version."""

from collections import defaultdict

from crashlens.llm.line_dedup import remove_boilerplate


def brute_force(rows, min_sites):
    sites, first = defaultdict(set), {}
    for doc_id, text, site in sorted(rows, key=lambda r: r[0]):
        for at, line in enumerate((text or "").split("\n")):
            if line.strip(" "):
                sites[line.strip(" ")].add(site)
                first.setdefault(line.strip(" "), (doc_id, at))
    result = {}
    for doc_id, text, _ in rows:
        kept = [line for at, line in enumerate((text or "").split("\n"))
                if not line.strip(" ") or len(sites[line.strip(" ")]) < min_sites or first[line.strip(" ")] == (doc_id, at)]
        result[doc_id] = None if text is None else "\n".join(kept)
    return result


def check(spark, rows, min_sites):
    table = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, n_removed int")
    found = remove_boilerplate(table, min_sites=min_sites).collect()
    assert len(found) == len(rows)
    assert {r.document.doc_id: r.text for r in found} == brute_force(rows, min_sites)
    for r in found:
        whole = [] if r.document.text is None else r.document.text.split("\n")
        left = brute_force(rows, min_sites)[r.document.doc_id]
        assert r.document.n_removed == 7 and r.n_lines == len(whole)
        if r.n_removed < r.n_lines:
            assert r.n_removed == len(whole) - (0 if left is None else len(left.split("\n")))


def test_spread_decides_and_the_first_occurrence_stays(spark):
    rows = [(i, f"Menu\nown line {i}\n\n  Menu \nseen on {i % 4} sites\nfooter {i // 5}", f"site{i % 9}") for i in range(40)]
    rows += [(100, None, "a"), (101, "", None), (102, "Menu", None), (103, "Menu\nMenu", "site1"), (104, "\n\n", "b")]
    for min_sites in (2, 3, 5, 9, 10):
        check(spark, rows, min_sites)


def test_empty_table(spark):
    check(spark, [], 2)


def test_large_spread_uses_sketches(spark):
    rows = [(i, f"everywhere\nnearly {i % 2}\nx{i}", f"s{i}") for i in range(300)]
    check(spark, rows, 150)
    check(spark, rows, 151)
    check(spark, rows, 300)


def test_long_passages_need_few_sites_even_if_one_site_holds_most_copies(spark):
    passage, medium, local = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("long", 60), ("medium", 30), ("local", 60)))
    unspaced = "\u6587" * 300
    sites = ["hot"] * 12 + ["a", "b", "c", "d", "e"]
    rows = [(i, f"{passage}\nshort line\n{medium}\n{unspaced}\nown {i}" + (f"\n{local}" if site == "hot" else ""), site) for i, site in enumerate(sites)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.document.doc_id: r.text.split("\n") for r in remove_boilerplate(table).collect()}
    assert found[0] == rows[0][1].split("\n")
    for i, site in enumerate(sites[1:], 1):
        assert found[i] == ["short line", f"own {i}"] + [local] * (site == "hot")
    few = {r.document.doc_id: r.text.split("\n") for r in remove_boilerplate(table.where("source in ('hot', 'a')")).collect()}
    assert few[12] == ["short line", medium, "own 12"]
