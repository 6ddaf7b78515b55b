"""Proportional shards: sizes, gapless slots and the mixture of every shard."""

from collections import Counter
from zlib import crc32

from crashlens.llm import sharding


def check(spark, rows, shards):
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, shard string")
    found = sharding.sharded_documents(table, shards).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    by_shard = {s: [r for r in found if r.shard == s] for s in range(shards)}
    sizes = [len(rs) for rs in by_shard.values()]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, crc32(texts[r.doc_id])) for r in found)
    mixture = Counter(r[2] or "" for r in rows)
    for members in by_shard.values():
        here = Counter(r.source for r in members)
        # Each end of a stretch rounds every source by up to half a row, and moves by the sum of these.
        assert all(abs(here[s] - n * len(members) / len(rows)) <= 1 + len(mixture) * n / len(rows) for s, n in mixture.items())


def test_every_shard_has_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 50)
    rows = [(i, f"text {i} é", "big" if i % 3 else f"s{i % 7}") for i in range(1000)]
    check(spark, rows, 16)
    check(spark, rows, 7)


def test_odd_rows(spark):
    check(spark, [(1, None, None), (1, None, None), (2, "", "a"), (3, "x" * 100_000, "a")], 3)
    check(spark, [], 4)


def test_shuffle_depends_on_the_seed_alone(spark):
    table = spark.createDataFrame([(i, str(i), "a") for i in range(200)], "doc_id long, text string, source string")
    one = sharding.sharded_documents(table, 4).collect()
    again = sharding.sharded_documents(table.repartition(7), 4).collect()
    other = sharding.sharded_documents(table, 4, seed=1).collect()
    assert sorted(one) == sorted(again) != sorted(other)
