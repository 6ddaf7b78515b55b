"""Byte-level BPE ids against tiktoken, and the exact round trip."""

import hashlib

import pytest
import tiktoken

from crashlens.llm import byte_bpe


@pytest.fixture(scope="module")
def expected():
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(byte_bpe.rank_file()))}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


TEXTS = ["Hello world's  best\n\n text", "", None, " ", "   \t\n x", "naïve café 漢字かな交じり文 🤖🤖 ‍", "<|endoftext|> <unk> ▁ ▁x",
         "a" * 5000, "1234567890 !!!???", "\x00\x01\x7f", "一丁丂", "don't we'll I'D", "   x\r\n", "ab " * 20_000]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, expected):
    rows = list(enumerate(TEXTS * 2)) + [(None, "x")]
    table = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, n_tokens int")
    found = {r.doc_id: r for r in byte_bpe.round_trip_digests(table).collect()}
    ids = {r.doc_id: r.ids for r in byte_bpe.token_ids(table).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        right = expected.encode_ordinary(text or "")
        assert ids[i] == right and found[i].n_tokens == len(right)
        assert found[i].ids_sha256 == hashlib.sha256(" ".join(map(str, right)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_every_kind_of_character(expected):
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.rank_file()))
    texts = [f"a{chr(i)} b {chr(i)}c  {chr(i)}" for i in [*range(0x3100), *range(0x3100, 0x110000, 997)] if not 0xD800 <= i < 0xE000]
    assert list(coder.encode_all(texts)) == [expected.encode_ordinary(t) for t in texts]


def test_empty_table(spark):
    assert byte_bpe.round_trip_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []
