"""Exact top-k search by inner product over an impact-ordered index.

Vectors become integers (256 times each component, rounded down).  The index,
written once, keeps the components of each block of vectors as postings ordered
by descending impact: a segment holds those whose magnitude has the same number
of binary digits, with the length (Euclidean norm) of what each vector has left
after it.

A search adds up one segment at a time, for many queries at once.  What is still
to come for a vector is at most the query's length times the length left, so
after each segment the vectors that can still be among the best k are known.
Once they are few, they are scored exactly; if no bound comes in time, all
segments are read, and the result is exact as well.  Each query's k-th best score
so far is carried to the next blocks, which stop the earlier for it.

Queries and vectors meet block by block: every block of queries is searched
in every block of the index, and the best k of each are merged.

Results for odd rows: vectors that are NULL, empty, or hold a NULL or
non-finite component take no part; only vectors of equal length are compared;
repeated rows are found repeatedly, but searched for once; a vector is never
its own result.
Components may have magnitudes up to 2^20.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import written

SCALE = 256
BLOCK_ROWS = 4096
QUERY_ROWS = 512
#: Stop adding segments once at most this many vectors per query, times k, can be among the best, or this share of the block.
RESCORED_PER_RESULT = 8
RESCORED_SHARE = 0.02
#: A task remembers the best scores of this many blocks of queries; forgotten ones cost time, not results.
REMEMBERED = 1_000
#: Covers the rounding of lengths.
ROUNDING = 1 + 1e-9


def _blocks(rows: int, packed: Callable[[np.ndarray], dict[str, bytes]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pack valid vectors of equal length into blocks of at most `rows`."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, group in batch.groupby(batch["vector"].map(len)):
                values = np.floor(np.array(group["vector"].tolist(), np.float64) * SCALE).astype(np.int64)
                ids = group["id"].to_numpy(np.int64)
                for at in range(0, len(ids), rows):
                    yield pd.DataFrame([{"width": width, "ids": ids[at:at + rows].tobytes(), **packed(values[at:at + rows])}])

    return pack


@dataclass
class Postings:
    """The components of a block of vectors by descending impact."""

    #: Places (row * width + dimension) and values of all components but zeros.
    cells: np.ndarray
    values: np.ndarray
    #: Where each segment ends.
    ends: np.ndarray
    #: Per segment and vector, the length of the components in later segments.
    left: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Postings:
        cells = np.flatnonzero(vectors)
        digits = np.frexp(np.abs(vectors.ravel()[cells]).astype(np.float64))[1]
        order = np.argsort(-digits, kind="stable")
        cells, digits = cells[order], digits[order]
        values = vectors.ravel()[cells]
        ends = np.append(np.flatnonzero(np.diff(digits)) + 1, len(cells))
        squares = np.array([np.bincount(c // vectors.shape[1], v.astype(np.float64) ** 2, len(vectors))
                            for c, v in zip(np.split(cells, ends[:-1]), np.split(values, ends[:-1]))])
        left = np.zeros_like(squares)
        left[:-1] = np.cumsum(squares[:0:-1], axis=0)[::-1]
        return cls(cells, values, ends, np.sqrt(left))

    def packed(self) -> dict[str, bytes]:
        return {"cells": self.cells.astype(np.int32).tobytes(), "values": self.values.astype(np.int32).tobytes(),
                "ends": self.ends.astype(np.int64).tobytes(), "left": self.left.tobytes()}

    @classmethod
    def unpacked(cls, row) -> Postings:
        ends = np.frombuffer(row.ends, np.int64)
        return cls(np.frombuffer(row.cells, np.int32), np.frombuffer(row.values, np.int32), ends,
                   np.frombuffer(row.left, np.float64).reshape(len(ends), -1))

    def vectors(self, width: int, begin: int = 0, end: int | None = None) -> np.ndarray:
        """The vectors, with only the postings from `begin` to `end`."""
        dense = np.zeros(self.left.shape[1] * width)
        dense[self.cells[begin:end]] = self.values[begin:end]
        return dense.reshape(-1, width)

    def possible_results(self, queries: np.ndarray, excluded: np.ndarray, k: int, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs (query, vector) that can be among each query's k best.

        `excluded[q, v]` takes vector v out of the results of query q, and
        `reached` is the k-th best score that each query has in other blocks.
        """
        queries = queries.astype(np.float64)
        lengths = np.sqrt((queries ** 2).sum(axis=1)) * ROUNDING
        scores = np.where(excluded, -np.inf, 0.0)
        few = max(RESCORED_PER_RESULT * k * len(queries), RESCORED_SHARE * scores.size)
        k = min(k, scores.shape[1])
        begin, possible = 0, ~excluded
        for end, left in zip(self.ends.tolist(), self.left):
            scores += queries @ self.vectors(queries.shape[1], begin, end).T
            to_come = np.outer(lengths, left)
            sure = reached
            if np.isneginf(reached).any():
                sure = np.maximum(reached, np.partition(scores - to_come, -k, axis=1)[:, -k])
            possible = (scores + to_come >= sure[:, None]) & ~excluded
            if np.count_nonzero(possible) <= few:
                break
            begin = end
        return np.nonzero(possible)


def _searched(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch[batch["width"] == batch["query_width"]].itertuples():
                query_ids, ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                queries = np.frombuffer(row.queries, np.int64).reshape(-1, row.width)
                postings = Postings.unpacked(row)
                so_far = best.pop(row.query_ids, np.full((len(queries), k), -np.inf))
                which, rows = postings.possible_results(queries, query_ids[:, None] == ids[None, :], k, so_far[:, 0])
                vectors = postings.vectors(row.width).astype(np.int64)
                scores = np.einsum("ij,ij->i", queries[which], vectors[rows])
                order = np.lexsort((ids[rows], -scores, which))
                which, rows, scores = which[order], rows[order], scores[order]
                rank = np.arange(len(which)) - np.searchsorted(which, which)
                first = rank < k
                which, rows, scores, rank = which[first], rows[first], scores[first], rank[first]
                here = np.full((len(queries), k), -np.inf)
                here[which, rank] = scores
                best[row.query_ids] = np.sort(np.hstack([so_far, here]), axis=1)[:, k:]
                if len(best) > REMEMBERED:
                    best.pop(next(iter(best)))
                yield pd.DataFrame({"query_id": query_ids[which], "vec_id": ids[rows], "score": scores})

    return search


def top_k(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest integer inner product for every row where the SQL condition `is_query` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    index = written(valid.select(*columns).mapInPandas(
        _blocks(BLOCK_ROWS, lambda v: Postings.of(v).packed()),
        "width int, ids binary, cells binary, values binary, ends binary, left binary"), "vector-index")
    queries = (valid.where(is_query).select(*columns).groupBy("id").agg(F.min("vector").alias("vector"))
               .mapInPandas(_blocks(QUERY_ROWS, lambda v: {"vectors": v.tobytes()}), "width int, ids binary, vectors binary")
               .toDF("query_width", "query_ids", "queries"))
    # Not rows but whole blocks are combined here: every query is to be searched in all of the index.
    best = index.crossJoin(queries).mapInPandas(_searched(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
