"""Hard negatives for contrastive training, mined exactly with cover trees.

An anchor's positives are the most similar other rows of its own label.  Its hard
negatives are rows of other labels that are nearly as similar as a positive: their
score lies in a window below the positive's.  Scores are inner products of integer
vectors (256 times each component, rounded down).

The candidates lie in blocks, each with a cover tree.  One more component gives all
vectors of a block the same norm, so that they lie on a sphere and an inner product
with an anchor depends on the angle alone.  A node covers its members by a radius, an
angle that shrinks from level to level; with the node's centre it bounds all inner
products below the node from both sides.  A search opens the node with the highest
bound first, skips nodes whose bounds lie outside the window or below the best
scores found so far, and scores the vectors at the leaves exactly.  Many anchors
descend together, and take what they found in one block along to the next.

Results for odd rows: vectors that are NULL, empty, or hold a NULL or non-finite
component take no part, nor do rows without an id or a label; only vectors of equal
length are compared; repeated candidates are found repeatedly, but a repeated
anchor is searched for once and is never its own result.  Ties go to the smaller
id.  Scaled components may have magnitudes up to 2^20.  Other columns are not read.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import written
from crashlens.llm.vectors import integer_vectors

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
LOW_PCT, HIGH_PCT = 50, 95
BLOCK_ROWS = 2048
LEAF_ROWS = 32
#: Each level's covering radius is this share of the level above.
SHRINK = 0.8
#: What rounding may take from a bound, as a share of the product of norms.
ROUNDING = 1e-6
#: So many blocks of searches are kept open in a task; their results so far shorten the search of later blocks.
OPEN_SEARCHES = 64

ENTRY = np.dtype([("point", np.int32), ("child", np.int32), ("radius", np.float64)])
NO_SCORE = np.iinfo(np.int64).min


@dataclass
class Tree:
    """Vectors with the cover tree over them.

    Node i holds `entries[offsets[i]:offsets[i + 1]]`: the centres of its children with
    their covering radii, and single vectors, which have no child node (-1).
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray

    @property
    def norm(self) -> float:
        return float(np.sqrt((self.vectors**2).sum(axis=1).max(initial=0)))


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and entries of the tree over the norm-augmented vectors."""
    squares = (vectors**2).sum(axis=1)
    most = max(float(squares.max()), 1.0)
    added = np.sqrt(most - np.minimum(squares, most))
    angles = np.arccos(np.clip((vectors @ vectors.T + added[:, None] * added) / most, -1, 1))
    nodes, offsets, entries = [(np.arange(len(vectors)), np.pi)], [0], []
    for members, radius in nodes:  # grows while it is read
        groups = [members[i:i + 1] for i in range(len(members))]
        radius = min(radius, float(angles[members[0], members].max()))
        if len(members) > LEAF_ROWS and radius > ROUNDING:
            groups = members[None]
            while len(groups) == 1:
                radius *= SHRINK
                groups, rest = [], members
                while len(rest):
                    near = angles[rest[0], rest] <= radius
                    near[0] = True
                    groups.append(rest[near])
                    rest = rest[~near]
        for group in groups:
            inner = len(group) > 1
            entries.append((group[0], len(nodes) if inner else -1, angles[group[0], group].max() if inner else 0.0))
            if inner:
                nodes.append((group, radius))
        offsets.append(len(entries))
    return np.array(offsets, np.int32), np.array(entries, ENTRY)


@dataclass
class Searches:
    """Searches that run together: each wants the k best scores in [low, high] among rows of its own or of other labels."""

    keys: np.ndarray  # (anchor, positive, score of the positive)
    labels: np.ndarray
    windows: np.ndarray
    vectors: np.ndarray
    own_label: bool
    k: int
    scores: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.scores = np.full((len(self.keys), self.k), NO_SCORE)
        self.ids = np.full((len(self.keys), self.k), np.iinfo(np.int64).max)
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))

    def add(self, which: np.ndarray, scores: np.ndarray, tree: Tree, points: np.ndarray) -> None:
        """Take exact scores of some points, ascending by id, into the results of the searches `which`."""
        fits = (tree.labels[points] == self.labels[which][:, None]) == self.own_label
        fits &= (tree.ids[points] != self.keys[which, :1]) & (scores >= self.scores[which, -1:])
        fits &= (scores >= self.windows[which, :1]) & (scores <= self.windows[which, 1:])
        some = np.flatnonzero(fits.any(axis=1))
        if not len(some):
            return
        # One number orders by score and then by id; a block has fewer than 2^12 points.
        rank = np.where(fits[some], (scores[some].astype(np.int64) << 12) + np.arange(len(points))[::-1], NO_SCORE)
        k, which = min(self.k, len(points)), which[some]
        at = np.argpartition(rank, len(points) - k, axis=1)[:, -k:]
        found = np.take_along_axis(rank, at, axis=1) > NO_SCORE
        both = np.concatenate([self.scores[which], np.where(found, np.take_along_axis(scores[some], at, axis=1), 0).astype(np.int64)], axis=1)
        both[:, self.k:][~found] = NO_SCORE
        ids = np.concatenate([self.ids[which], np.where(found, tree.ids[points][at], np.iinfo(np.int64).max)], axis=1)
        best = np.lexsort((ids, -both.astype(np.float64)), axis=1)[:, :self.k]
        self.scores[which], self.ids[which] = np.take_along_axis(both, best, axis=1), np.take_along_axis(ids, best, axis=1)

    def descend(self, tree: Tree) -> int:
        """Search a tree, best bound first; returns how many vectors were scored as leaves."""
        reach = self.norms * tree.norm
        waiting = [(0.0, 0, np.arange(len(self.keys)), np.full(len(self.keys), np.inf))]
        scored = 0
        while waiting:
            _, node, which, bounds = heapq.heappop(waiting)
            which = which[bounds >= self.scores[which, -1]]
            entries = tree.entries[tree.offsets[node]:tree.offsets[node + 1]]
            if not len(which):
                continue
            scores = self.vectors[which] @ tree.vectors[entries["point"]].T
            leaf = entries["child"] < 0
            if leaf.any():
                points = entries["point"][leaf]
                order = np.argsort(points)
                self.add(which, scores[:, leaf][:, order], tree, points[order])
                scored += len(points)
            inner = entries[~leaf]
            if len(inner):
                far = reach[which][:, None]
                angles = np.arccos(np.clip(scores[:, ~leaf] / np.maximum(far, 1e-9), -1, 1))
                high = far * (np.cos(np.maximum(angles - inner["radius"], 0)) + ROUNDING)
                low = far * (np.cos(np.minimum(angles + inner["radius"], np.pi)) - ROUNDING)
                open_ = (high >= np.maximum(self.scores[which, -1:], self.windows[which, :1])) & (low <= self.windows[which, 1:])
                for number in np.flatnonzero(open_.any(axis=0)).tolist():
                    some = open_[:, number]
                    best = np.minimum(high[some, number], self.windows[which[some], 1]).max()
                    heapq.heappush(waiting, (-float(best), int(inner["child"][number]), which[some], high[some, number]))
        return scored


def _bytes(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for a in arrays]


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of candidates from rows (id, label, vector), each with its tree."""
    for batch in batches:
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        for rows, vectors in integer_vectors(batch.column(2), SCALE):
            for at in range(0, len(rows), BLOCK_ROWS):
                some = rows[at:at + BLOCK_ROWS]
                order = np.argsort(ids[some], kind="stable")
                block = vectors[at:at + BLOCK_ROWS][order].astype(np.float64)
                yield pa.RecordBatch.from_arrays(_bytes(ids[some][order], labels[some][order], block, *cover_tree(block)),
                                                 ["ids", "labels", "vectors", "offsets", "entries"])


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of searches from rows (anchor, positive, positive_score, label, low, high, vector)."""
    for batch in batches:
        columns = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(6)], axis=1).astype(np.int64)
        for rows, vectors in integer_vectors(batch.column(6), SCALE):
            for at in range(0, len(rows), BLOCK_ROWS):
                some = columns[rows[at:at + BLOCK_ROWS]]
                yield pa.RecordBatch.from_arrays(_bytes(some, vectors[at:at + BLOCK_ROWS].astype(np.float64)), ["searches", "wanted"])


def _search(own_label: bool, k: int):
    def finished(searches: Searches) -> pa.RecordBatch:
        which, place = np.nonzero(searches.scores > NO_SCORE)
        columns = [*searches.keys[which].T.copy(), searches.ids[which, place], searches.scores[which, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "positive", "positive_score", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running: dict[bytes, Searches] = {}
        for batch in batches:
            for row in range(len(batch)):
                ids, labels, vectors, offsets, entries, wanted_by, wanted = (batch.column(i)[row].as_buffer() for i in range(7))
                rows = np.frombuffer(wanted_by, np.int64).reshape(-1, 6)
                key = rows[:, :2].tobytes()
                if key not in running:
                    if len(running) >= OPEN_SEARCHES:
                        yield finished(running.pop(next(iter(running))))
                    queries = np.frombuffer(wanted, np.float64).reshape(len(rows), -1).copy()
                    running[key] = Searches(rows[:, :3].copy(), rows[:, 3].copy(), rows[:, 4:].copy(), queries, own_label, k)
                count = len(ids) // 8
                points = np.frombuffer(vectors, np.float64).reshape(count, -1)
                if points.shape[1] == running[key].vectors.shape[1]:
                    running[key].descend(Tree(np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64), points,
                                              np.frombuffer(offsets, np.int32), np.frombuffer(entries, ENTRY)))
        for searches in running.values():
            yield finished(searches)

    return run


def _best(index: DataFrame, searches: DataFrame, own_label: bool, k: int) -> DataFrame:
    """The k best results of each search, with their ``rank``."""
    blocks = searches.select("anchor", "positive", "positive_score", "label", "low", "high", "vector").mapInArrow(_grouped, "searches binary, wanted binary")
    # Not rows but whole blocks are combined here: every anchor is to be searched in all of the index.
    found = index.crossJoin(blocks).mapInArrow(_search(own_label, k), "anchor long, positive long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _hundredth(value: Column) -> Column:
    """A whole number divided by 100, rounded down."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("long")


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES, low_pct: int = LOW_PCT,
                   high_pct: int = HIGH_PCT, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every row where the SQL condition `is_anchor` holds, and each of its positives, the best negatives.

    A negative's score lies between `low_pct` and `high_pct` hundredths of the positive's.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    columns = [F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")]
    index = written(valid.select(*columns).mapInArrow(_indexed, "ids binary, labels binary, vectors binary, offsets binary, entries binary"), "cover-trees")
    anchors = written(valid.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                      .select(F.col("id").alias("anchor"), "row.label", "row.vector"), "anchors")
    any_score = anchors.withColumns({"positive": F.lit(0).cast("long"), "positive_score": F.lit(0).cast("long"),
                                     "low": F.lit(-2**62), "high": F.lit(2**62)})
    near = written(_best(index, any_score, True, positives).select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    windows = (near.distinct().join(anchors, "anchor").withColumns({"low": -_hundredth(-low_pct * score), "high": _hundredth(high_pct * score)})
               .where("low <= high"))
    return (_best(index, windows, False, negatives)
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                    F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
