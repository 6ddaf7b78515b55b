"""Packing: whole token streams, gapless sequences, least cost and little padding."""

import os
from collections import defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from crashlens.llm import packing


def tokenizer():
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    own.encode_special_tokens = True
    return own


def check(spark, texts, length=2048):
    rows = [(i, t, 3) for i, t in enumerate(texts)]
    found = packing.packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, length int"), length=length).collect()
    expected = [[*e.ids, 1] for e in tokenizer().encode_batch([t or "" for t in texts], add_special_tokens=False)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.length == len(r.ids) and r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes())
    for i, ids in enumerate(expected):
        parts = sorted(pieces[i], key=lambda r: r.start)
        assert [x for r in parts for x in r.ids] == ids and {r.doc_tokens for r in parts} == {len(ids)}
        assert [r.start for r in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
    for members in sequences.values():
        members.sort(key=lambda r: r.offset)
        assert [r.offset for r in members] == [sum(q.length for q in members[:k]) for k in range(len(members))]
        assert sum(r.length for r in members) <= length
    return sum(map(len, expected)), len(sequences)


def test_odd_texts(spark):
    check(spark, [None, "", " ", "one two. three", "~ a~b ~~", "<|endoftext|> x", "a b\tc d ΑΣ ΑΣ. ÉÅ", "x" * 9000, "no stop " * 3000, "1,2.3!?",
                  "a|b | || it's don't\x00x \x7f É É Σας İx  \r\n ʼn"], 64)
    check(spark, [])


def test_real_texts_leave_little_padding(spark, small_dir, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH_TOKENS", 20_000)
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect()]
    tokens, sequences = check(spark, texts)
    assert (sequences - 4) * 2048 < 1.03 * tokens


def test_cuts_have_the_least_cost():
    draw = np.random.default_rng(5)
    for _ in range(40):
        cuts = np.append(0, np.cumsum(draw.integers(1, 9, 9)))
        penalties = draw.integers(0, 9, 10)

        def cost(chosen):
            gaps = np.diff(cuts[list(chosen)])
            return sum(12 - gaps) + sum(penalties[list(chosen)[1:]]) if gaps.max() <= 12 else 10**9

        best = min(cost((0, *inner, 9)) for n in range(9) for inner in combinations(range(1, 9), n))
        found = np.searchsorted(cuts, packing.best_cuts(cuts, penalties, 12))
        assert cost(found) == best
