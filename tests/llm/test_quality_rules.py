"""Rule measures against a plain Python count, and host verdicts."""

import re
from collections import Counter

from crashlens.llm.quality_rules import host_verdicts, judged, measured


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + s for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for s in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


TEXTS = [None, "", " \n\t", "a b c a b c", "a a a a", "a a a", "é ü | ß\né ü | ß\n\n \n \né ü | ß ", "x" * 3000, "one\r\none\r\ntwo", "a\x0bb\x0cc d",
         "漢字 かな　交じり \x85 文", "w " * 30_000, "\n".join(f"line {i % 7} of {i % 3}" for i in range(100))]


def test_measures(spark, small_dir):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    table = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    rows = measured(table).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, chars, symbols, lines, dup_lines, repeats = expected(texts[r.document.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == (n_words, chars, symbols, lines, dup_lines, repeats)
        assert r.base_failed == (n_words < 50 or 100 * repeats > 50 * n_words) and r.document.n_words == 1


def test_suspicious_documents_go_only_on_distrusted_hosts(spark):
    clean, symbols = " ".join(f"word{i}" for i in range(80)), " ".join(f"word{i}###" for i in range(80))
    rows = [(i, symbols if i % 2 else clean, "bad") for i in range(40)] + [(100 + i, symbols if i == 0 else clean, "good") for i in range(200)]
    rows += [(400, symbols, None), (401, clean, None), (402, None, "good")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.document.doc_id: r.kept for r in judged(table, returned=["doc_id"]).collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] for i, text, _ in rows if text == clean)
    assert not any(kept[i] for i in range(1, 40, 2)) and kept[100] and not kept[402]
    hosts = {r.host: r for r in host_verdicts(measured(table)).collect()}
    assert hosts["bad"].distrusted and not hosts["good"].distrusted
    assert hosts["good"].failure_rate > 2 / 201 and hosts["bad"].failure_rate < 0.5 + 1e-9


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
