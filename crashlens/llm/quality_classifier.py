"""Quality classifier: random-indexing word vectors and a small neural network.

Tokens are runs of letters and digits, and runs of symbols.  Random indexing gives
every token a sparse random index vector; the vector of a frequent token is the
mean of the index vectors that stand next to it in all documents, and any
other token is represented by its index vector.  A document is the mean and the
spread of its tokens' vectors.  A two-layer network turns that into a score, and a
temperature fitted on rows it was not trained on makes the score a probability.

The network is fitted on at most `max_rows` labelled rows, taken in the order of a
hash of their ids; nothing else is bounded.  Rows whose id has a CRC-32 of 2 modulo 4 are held out: they
never take part in the fit.  Every document is scored by its whole text, and by
nothing else.

Results for odd rows: a NULL or empty text has no tokens and gets the score of an
all-zero document; labels that are NULL or not 0 or 1 are ignored; repeated rows
get equal scores; without labelled rows of both kinds every score is the share of
good rows (one half if there are none).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm import words
from crashlens.llm.storage import written

MAX_ROWS = 12_000
GOOD_SCORE = 0.7
DIMENSIONS = 48
VOCABULARY = 4096
#: Tokens outside the vocabulary share this many index vectors.
INDEX_VECTORS = 4096
HIDDEN = 32
#: So many tables of context vectors are added up in one task, and at most so many reach the driver.
ADDED_TABLES = 16

_ASCII = np.arange(256) < 128
_ALNUM = np.array([chr(b).isalnum() for b in range(128)] + [True] * 128)
NOT_WORD = ~_ALNUM
NOT_SYMBOL = words.IS_SPACE | _ALNUM | ~_ASCII


def index_vectors() -> np.ndarray:
    """Sparse ternary vectors: a few entries of 1 and -1, the rest 0."""
    draw = np.random.default_rng(11)
    return draw.choice([-1.0, 0.0, 1.0], (INDEX_VECTORS, DIMENSIONS), p=[0.08, 0.84, 0.08]).astype(np.float32)


def tokens(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each token, in reading order."""
    runs = [texts.runs(gap) for gap in (NOT_WORD, NOT_SYMBOL)]
    starts, ends, owner = (np.concatenate(parts) for parts in zip(*runs))
    order = np.argsort(starts, kind="stable")
    return texts.hashes(starts[order], ends[order], lower=False), owner[order]


@dataclass
class QualityModel:
    """Token vectors and the fitted network."""

    vocabulary: np.ndarray
    vectors: np.ndarray  # of the vocabulary, then of the index
    layers: list[np.ndarray] = field(default_factory=list)
    centre: np.ndarray | None = None
    scale: np.ndarray | None = None
    temperature: float = 1.0
    constant: float | None = None

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The vector number of each token."""
        at = np.searchsorted(self.vocabulary, hashes)
        known = at < len(self.vocabulary)
        known[known] = self.vocabulary[at[known]] == hashes[known]
        return np.where(known, at, len(self.vocabulary) + (hashes % np.uint64(INDEX_VECTORS)).astype(np.int64))

    def pooled(self, texts: words.Texts) -> np.ndarray:
        """Mean and standard deviation of the token vectors of each text."""
        hashes, owner = tokens(texts)
        vectors = self.vectors[self.rows(hashes)]
        out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
        present, begins = np.unique(owner, return_index=True)
        if len(present):
            n = np.diff(np.append(begins, len(owner)))[:, None]
            mean = np.add.reduceat(vectors, begins) / n
            square = np.add.reduceat(vectors * vectors, begins) / n
            out[present] = np.concatenate([mean, np.sqrt(np.maximum(square - mean * mean, 0))], axis=1)
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        hidden = np.maximum((pooled - self.centre) / self.scale @ first + first_bias, 0)
        return (hidden @ second + second_bias)[:, 0]

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(pooled), self.constant)
        return _sigmoid(self.logits(pooled) / self.temperature)

    def fit(self, pooled: np.ndarray, good: np.ndarray, passes: int = 60, batch: int = 256, rate: float = 3e-3) -> QualityModel:
        """Train the network with Adam on four fifths of the rows and its temperature on the rest."""
        if len(set(good.tolist())) < 2 or len(good) < 10:
            self.constant = float(good.mean()) if len(good) else 0.5
            return self
        draw = np.random.default_rng(5)
        order = draw.permutation(len(good))
        spare, used = order[:len(good) // 5], order[len(good) // 5:]
        self.centre, self.scale = pooled[used].mean(axis=0), pooled[used].std(axis=0) + 1e-3
        self.layers = [draw.normal(0, (2 / pooled.shape[1]) ** 0.5, (pooled.shape[1], HIDDEN)), np.zeros(HIDDEN),
                       draw.normal(0, (1 / HIDDEN) ** 0.5, (HIDDEN, 1)), np.zeros(1)]
        momentum, size, step = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w) for w in self.layers], 0
        x_all = (pooled - self.centre) / self.scale
        for _ in range(passes):
            for at in range(0, len(used), batch):
                some = draw.choice(used, min(batch, len(used)), replace=False)
                x, y = x_all[some], good[some]
                first, first_bias, second, second_bias = self.layers
                hidden = np.maximum(x @ first + first_bias, 0)
                error = (_sigmoid((hidden @ second + second_bias)[:, 0]) - y)[:, None] / len(y)
                inner = (error @ second.T) * (hidden > 0)
                step += 1
                for i, gradient in enumerate([x.T @ inner, inner.sum(axis=0), hidden.T @ error, error.sum(axis=0)]):
                    gradient = gradient + 1e-4 * self.layers[i]
                    momentum[i] += 0.1 * (gradient - momentum[i])
                    size[i] += 0.001 * (gradient**2 - size[i])
                    self.layers[i] = self.layers[i] - rate * (momentum[i] / (1 - 0.9**step)) / (np.sqrt(size[i] / (1 - 0.999**step)) + 1e-8)
        logits = self.logits(pooled[spare])
        self.temperature = min(np.geomspace(0.3, 10, 60), key=lambda t: np.mean(np.logaddexp(0, np.where(good[spare] == 1, -logits, logits) / t)))
        return self


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens(texts)[0] for texts in words.pieces(batch.column(0))]
        found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["token", "n"])


def _contexts(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per partition: for each frequent token the sum of its neighbours' index vectors, and their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = QualityModel(vocabulary, np.zeros((0, DIMENSIONS)))
        index, total = np.pad(index_vectors(), ((0, 0), (0, 1)), constant_values=1), np.zeros((len(vocabulary), DIMENSIONS + 1))
        for batch in batches:
            for texts in words.pieces(batch.column(0)):
                hashes, owner = tokens(texts)
                rows, own = plain.rows(hashes), (hashes % np.uint64(INDEX_VECTORS)).astype(np.int64)
                for token, near in ((slice(1, None), slice(None, -1)), (slice(None, -1), slice(1, None))):
                    use = np.flatnonzero((owner[token] == owner[near]) & (rows[token] < len(vocabulary)))
                    use = use[np.argsort(rows[token][use], kind="stable")]
                    frequent, begins = np.unique(rows[token][use], return_index=True)
                    if len(frequent):
                        total[frequent] += np.add.reduceat(index[own[near][use]], begins)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for table in batch.column(0):
            values = np.frombuffer(table.as_buffer())
            total = values if total is None else total + values
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])


def word_vectors(texts: DataFrame) -> QualityModel:
    """The frequent tokens of all texts (one column) and their vectors."""
    frequent = (texts.mapInArrow(_token_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
                .orderBy(F.desc("n"), "token").limit(VOCABULARY).collect())
    vocabulary = np.sort(np.array([r.token for r in frequent], np.int64).view(np.uint64))
    tables = written(texts.mapInArrow(_contexts(vocabulary), "total binary"), "contexts")
    count = tables.count()
    while count > ADDED_TABLES:
        count = -(-count // ADDED_TABLES)
        tables = tables.repartition(count).mapInArrow(_added, "total binary")
    total = np.zeros((len(vocabulary), DIMENSIONS + 1))
    for row in tables.toLocalIterator():
        total += np.frombuffer(row.total).reshape(total.shape)
    return QualityModel(vocabulary, np.concatenate([total[:, :-1] / np.maximum(total[:, -1:], 1), index_vectors()]).astype(np.float32))


def _pooled(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.pieces(batch.column(0)):
                rows = [row.tobytes() for row in model.pooled(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column(1).slice(texts.first, len(texts))], ["pooled", "good"])

    return run


def held_out(id_col: str) -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_rows: int = MAX_ROWS) -> QualityModel:
    """Word vectors of all documents, and a network fitted on at most `max_rows` labelled rows that are not held out."""
    chosen = (labels.where(F.col(label_col).isin(0, 1) & ~held_out(id_col)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    model = word_vectors(docs.select(text_col))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
             .select("text", F.col("good").cast("int").alias("good")))
    rows = texts.mapInArrow(_pooled(model), "pooled binary, good int").collect()
    pooled = np.frombuffer(b"".join(r.pooled for r in rows), np.float32).reshape(-1, 2 * DIMENSIONS)
    good = np.array([r.good for r in rows], float)
    order = np.lexsort((*pooled.T[:3], good))  # the same rows in the same order, however they were partitioned
    return model.fit(pooled[order], good[order])


def _scored(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.pieces(batch.column(1)):
                scores = model.scores(model.pooled(texts)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(scores)], ["id", "score"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Per document: whether it is ``held_out``, its ``score`` (0 to 1) and ``predicted``, 1 for a score of at least 0.7."""
    model = train(docs, labels, id_col, text_col, label_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(_scored(model), "id long, score double")
            .select(F.col("id").alias(id_col), F.coalesce(held_out("id"), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))
