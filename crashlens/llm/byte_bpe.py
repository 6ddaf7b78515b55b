"""Byte-level BPE with sentencepiece, from a plain table of token ranks.

A rank file (one base64 token and its rank per line) becomes a sentencepiece
BPE model: every byte is written as one character, every token as a piece of
such characters, and a piece scores the higher the lower its rank.  The model
keeps texts as they are (identity normalisation), so it merges the same pairs
in the same order as the ranks prescribe.  Texts are first cut by the split
pattern; each distinct pre-token is encoded once and remembered.  Decoding maps
ids back to bytes.

Results for odd rows: a NULL text counts as empty and has no ids; special token
strings are ordinary text; texts of any length are read whole; repeated rows
come out repeated.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b stands in the model as the character with this code point plus b.
FIRST_CHARACTER = 0x4E00
#: Distinct pre-tokens a task remembers, and characters it encodes at a time.
REMEMBERED = 200_000
GROUP_CHARACTERS = 500_000

_CHARACTERS = [chr(FIRST_CHARACTER + b) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, ordered by rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} have gaps")
    return [token for _, token in ranked]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _message(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece i is token i; one unknown piece follows them."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_message(1, _message(1, "".join(_CHARACTERS[b] for b in token).encode()) + _varint(2 << 3 | 5)
                       + struct.pack("<f", -rank) + _number(3, normal)) for rank, token in enumerate(tokens)]
    pieces.append(_message(1, _message(1, b"<unk>") + _varint(2 << 3 | 5) + struct.pack("<f", 0) + _number(3, unknown)))
    trainer = _number(3, bpe) + _number(4, len(pieces)) + _number(40, len(tokens))
    # Identity normalisation: no added prefix, no removed and no escaped spaces.
    normalizer = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, normalizer)


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts of about half a million characters in sum."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > GROUP_CHARACTERS:
            yield group
            group, size = [], 0
    yield group


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> None:
        self.tokens = tokens
        self.decimal = [str(i) for i in range(len(tokens))]
        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.known: dict[str, list[int]] = {}

    def _learn(self, pretokens: Iterable[str]) -> None:
        new = [p for p in set(pretokens) if p not in self.known]
        mapped = [p.encode().decode("latin-1").translate(_FROM_LATIN) for p in new]
        self.known.update(zip(new, self.model.encode(mapped, num_threads=1)))

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each text; pre-tokens new to a group of texts are encoded together."""
        for group in _groups(texts):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            pretokens = [self.split(text) for text in group]
            self._learn(chain.from_iterable(pretokens))
            for text in pretokens:
                yield list(chain.from_iterable(map(self.known.__getitem__, text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_FROM_LATIN = dict(enumerate(_CHARACTERS))


@cache
def _coder(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


def _mapped(path: str, each: Callable[[ByteBpe, list[int]], tuple], names: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(path)
        for batch in batches:
            rows = [each(coder, ids) for ids in coder.encode_all(text or "" for text in batch["text"])]
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "id", batch["id"].array)
            yield out

    return run


def _digest(coder: ByteBpe, ids: list[int]) -> tuple[int, str, str]:
    decimal = " ".join(map(coder.decimal.__getitem__, ids))
    return len(ids), hashlib.sha256(decimal.encode()).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def token_ids(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``ids``, the token ids of every text."""
    run = _mapped(ranks or rank_file(), lambda _, ids: (ids,), ["ids"])
    return _texts(docs, id_col, text_col).mapInPandas(run, "id long, ids array<int>").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again: ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Equal digests of decoded and original bytes prove a lossless encoding.
    """
    run = _mapped(ranks or rank_file(), _digest, ["n_tokens", "ids_sha256", "decoded_sha256"])
    return (_texts(docs, id_col, text_col).mapInPandas(run, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_col))
