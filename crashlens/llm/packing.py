"""Packing of tokenised documents into training sequences of bounded length.

Documents keep their order.  Each partition is one stream of tokens, cut into
sequences of at most `length` tokens.  Dynamic programming chooses the cuts:
a cut between documents is free, one between sentences costs a little, one within
a sentence more, and every token of padding costs one.  The cheapest way to end a
sequence at a cut depends on the cuts at most `length` tokens before it; their
minimum moves forward in a monotone queue, so each cut is handled in constant time.

A stream is packed in stretches of about half a million tokens, and the last,
unfinished sequence of a stretch begins the next one: memory stays bounded, and
only the very last sequence of a partition can be short.

Results for odd rows: a NULL or empty text is a document of one token, its end
mark; texts longer than a sequence continue in the next one; repeated rows are
packed repeatedly.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from crashlens.llm import words
from crashlens.llm.storage import limit_batches

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
SENTENCE_PENALTY, TRUNCATION_PENALTY = 8, 64
STRETCH_TOKENS = 1 << 19
#: So many words are remembered since they were last used, and as many from before.
REMEMBERED_WORDS = 300_000
ENCODED_AT_ONCE = 500
SEPARATOR = "|"
GROUP_CHARACTERS = 1_000_000


def _tokenizer_of(path: str, plain: bool) -> Tokenizer:
    """The tokenizer of a file, without its cache, which only costs time where every word is encoded once.

    With `plain`, it is for printable lower-case ASCII words: these need no
    normalisation, and byte-level BPE writes their bytes as they are.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    if plain:
        config["normalizer"] = None
        config["pre_tokenizer"]["pretokenizers"] = [p for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] != "ByteLevel"]
    tokenizer = Tokenizer.from_str(json.dumps(config))
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    settings = {name: value for name, value in model.items() if name not in ("type", "merges") and value is not None}
    tokenizer.model = models.BPE(merges=merges, cache_capacity=0, **settings)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordTokenizer:
    """Token ids of whole texts; each distinct word is encoded once and remembered while it is in use.

    The tokenizer never merges across white space, so the ids of a text are
    those of its words in a row.  SEPARATOR must be one token when it stands alone.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer, self.plain_tokenizer = _tokenizer_of(path, plain=False), _tokenizer_of(path, plain=True)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.sentence_ends = np.array([i for i in map(self.tokenizer.token_to_id, [".</w>", "!</w>", "?</w>"]) if i is not None])
        (self.separator,) = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids

    def _encode(self, tokenizer: Tokenizer, new: list[str]) -> Iterator[bytes]:
        """The ids of some words without separators, read as one text: many small encodings take twice as long."""
        (encoded,) = tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(new)], add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        ends = [*(4 * np.flatnonzero(ids == self.separator)).tolist(), 4 * len(ids)]
        data, start = ids.tobytes(), 0
        for end in ends:
            yield data[start:end]
            start = end + 4

    def _learn(self, used: Iterable[str]) -> None:
        plain, others = [], []
        for word in set(used).difference(self.known):
            if word in self.earlier:
                self.known[word] = self.earlier[word]
            elif SEPARATOR in word:
                self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
            else:
                (plain if word.isascii() and word.isprintable() else others).append(word)
        for tokenizer, new in ((self.plain_tokenizer, plain), (self.tokenizer, others)):
            for at in range(0, len(new), ENCODED_AT_ONCE):  # an encoding takes far more memory than its ids
                some = new[at:at + ENCODED_AT_ONCE]
                self.known.update(zip(some, self._encode(tokenizer, some), strict=True))

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        group, size = [], 0
        for text in texts:
            group.append(text.encode().lower().decode().replace("\n", " ").split(" "))
            size += len(text)
            if size > GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.earlier = {}, self.known
        self._learn(word for text in group for word in text)
        for text in group:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, text)), np.uint32)


@cache
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def best_cuts(cuts: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Choose cuts from `cuts` (ascending, first 0, last the end) so that padding plus penalties is least."""
    at, cost = cuts.tolist(), penalties.tolist()
    total, before = [0] * len(at), [0] * len(at)
    queue, head = [0], 0  # numbers of cuts, ascending in total + position
    for j in range(1, len(at)):
        while at[j] - at[queue[head]] > length:
            head += 1
        i = queue[head]
        before[j] = i
        total[j] = total[i] + length - (at[j] - at[i]) + cost[j]
        key = total[j] + at[j]
        while len(queue) > head and total[queue[-1]] + at[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    chosen, j = [], len(at) - 1
    while j > 0:
        chosen.append(at[j])
        j = before[j]
    return [0, *reversed(chosen)]


class _Stream:
    """Documents waiting to be packed: (id, tokens before this part, tokens of the document, part)."""

    def __init__(self, sentence_ends: np.ndarray, length: int, first_sequence: int) -> None:
        self.sentence_ends, self.length, self.sequence = sentence_ends, length, first_sequence
        self.parts: list[tuple[object, int, int, np.ndarray]] = []
        self.size = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.parts.append((doc_id, 0, len(ids), ids))
        self.size += len(ids)

    def packed(self, last: bool) -> list[tuple]:
        """Pieces of all finished sequences; the rest stays unless the stream ends."""
        if not self.parts:
            return []
        ids = np.concatenate([p[3] for p in self.parts])
        begins = np.append(0, np.cumsum([len(p[3]) for p in self.parts]))
        penalties = np.full(len(ids) + 1, -1, np.int32)
        penalties[::max(self.length // 16, 1)] = TRUNCATION_PENALTY  # cuts within a sentence
        penalties[np.flatnonzero(np.isin(ids, self.sentence_ends)) + 1] = SENTENCE_PENALTY
        penalties[begins] = 0
        cuts = np.flatnonzero(penalties >= 0)
        windows = np.array(best_cuts(cuts, penalties[cuts], self.length))
        done = windows[-1] if last else windows[-2]
        edges = np.union1d(windows, begins)
        edges = edges[edges <= done]
        part = np.searchsorted(begins, edges[:-1], "right") - 1
        window = np.searchsorted(windows, edges[:-1], "right") - 1
        pieces = []
        for a, b, p, w in zip(edges[:-1].tolist(), edges[1:].tolist(), part.tolist(), window.tolist()):
            doc_id, start, doc_tokens, _ = self.parts[p]
            pieces.append((doc_id, start + a - int(begins[p]), doc_tokens, self.sequence + w, a - int(windows[w]), ids[a:b]))
        self.sequence += int(np.searchsorted(windows, done))
        kept = []
        for (doc_id, start, doc_tokens, tokens), begin in zip(self.parts, begins.tolist()):
            skipped = min(max(done - begin, 0), len(tokens))
            if skipped < len(tokens):
                kept.append((doc_id, start + int(skipped), doc_tokens, tokens[skipped:].copy()))
        self.parts, self.size = kept, sum(len(p[3]) for p in kept)
        return pieces


def _packed(path: str, length: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def frame(pieces: list[tuple]) -> pa.RecordBatch:
        doc_id, start, doc_tokens, sequence_id, offset, ids = zip(*pieces) if pieces else [()] * 6
        columns = {"id": doc_id, "start": start, "length": map(len, ids), "ids_crc32": (crc32(np.ascontiguousarray(i, "<u4")) for i in ids),
                   "doc_tokens": doc_tokens, "sequence_id": sequence_id, "offset": offset}
        found = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        if with_ids:
            offsets = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
            found["ids"] = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)))
        return pa.RecordBatch.from_pydict(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        stream = _Stream(tokenizer.sentence_ends, length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            texts = (text or "" for some in words.strings(batch.column(1)) for text in some)
            for doc_id, tokens in zip(batch.column(0).to_pylist(), tokenizer.encode_all(texts)):
                stream.add(doc_id, np.append(tokens, np.uint32(END_OF_DOCUMENT)))
                if stream.size >= STRETCH_TOKENS:
                    yield frame(stream.packed(last=False))
        rest = stream.packed(last=True)
        if rest:
            yield frame(rest)

    return run


def packed_sequences(docs: DataFrame, tokenizer_file: str | None = None, length: int = SEQUENCE_TOKENS, with_ids: bool = True,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` and ``length`` tell which tokens of the document it holds, ``sequence_id``
    and ``offset`` where they stand, ``ids`` (if wanted) the tokens themselves.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_packed(path, length, with_ids), schema + (", ids array<int>" if with_ids else "")).withColumnRenamed("id", id_col)
