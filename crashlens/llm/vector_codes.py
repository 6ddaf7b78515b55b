"""Compressed codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors become integers (4096 times each component, rounded down) and are cut into
equal consecutive parts.  The codebook of a part position starts as that part of the
vectors with the smallest ids.  Each round assigns every part to its nearest entry
and moves the entries to the mean of their parts.  Sums are exact integers, so
the codebooks do not depend on how the rows are partitioned.

Nearest entries are found by an equal-average search: the squared difference of two
vectors' component sums, divided by their dimension, never exceeds their squared
distance.  With the entries sorted by component sum, the search starts at the
part's own sum and moves outward until that bound exceeds the best distance found.

Results for odd rows: vectors that are NULL, empty, or hold a NULL or non-finite
component are left out, and so are those of another length than the vector with the
smallest id, or of a length that cannot be cut evenly.  A NULL id is coded like any
other but starts no codebook entry; repeated rows get equal codes; NULL labels
count as one label.  Without a vector that has an id the result is empty.
Scaled components may have magnitudes up to 2^24.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.hot_keys import joined_by_key
from crashlens.llm.storage import written
from crashlens.llm.vectors import integer_vectors

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest entry; ties go to the lower number."""
    width, sums = entries.shape[1], entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, own = sums[order], points.sum(axis=1)
    right = np.searchsorted(sums, own)
    left = right - 1
    best, which = np.full(len(points), np.iinfo(np.int64).max // width), np.full(len(points), len(entries))
    live = np.arange(len(points))
    while len(live):
        below, above = left[live], right[live]
        can_go_left, can_go_right = below >= 0, above < len(sums)
        gap_left = own[live] - sums[np.maximum(below, 0)]
        gap_right = sums[np.minimum(above, len(sums) - 1)] - own[live]
        go_left = can_go_left & (~can_go_right | (gap_left <= gap_right))
        gap = np.where(go_left, gap_left, gap_right)
        open_ = (can_go_left | can_go_right) & (gap * gap <= width * best[live])
        live, go_left = live[open_], go_left[open_]
        entry = order[np.where(go_left, left[live], right[live])]
        distance = ((points[live] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[live]) | ((distance == best[live]) & (entry < which[live]))
        best[live[better]], which[live[better]] = distance[better], entry[better]
        left[live[go_left]] -= 1
        right[live[~go_left]] += 1
    return which, best


def _assigned(codebooks: np.ndarray, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, vectors as (row, part, component), entry numbers and squared distances of the fitting vectors."""
    parts, _, width = codebooks.shape
    for rows, vectors in integer_vectors(column, SCALE):
        if vectors.shape[1] == parts * width:
            vectors = vectors.reshape(-1, parts, width)
            found = [nearest_entries(vectors[:, part], codebooks[part]) for part in range(parts)]
            yield rows, vectors, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _totals(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per partition: for each entry the sum of its parts and their number, as (slot, total)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, vectors, codes, _ in _assigned(codebooks, batch.column(0)):
                for part in range(parts):
                    np.add.at(total[part], codes[:, part], np.pad(vectors[:, part], ((0, 0), (0, 1)), constant_values=1))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"])

    return run


def _coded(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, codes, distances in _assigned(codebooks, batch.column(2)):
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array([bytes(c).hex() for c in codes.astype(np.uint8)]),
                     pa.array(distances.sum(axis=1))], ["id", "label", "code", "error"])

    return run


def first_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray | None:
    """The parts of the vectors with the smallest ids, as (part, entry, component), from rows (id, vector)."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("id").isNotNull() & (F.size("vector") > 0) & (F.size("vector") % parts == 0) & finite)
    smallest = usable.select("id", F.size("vector").alias("width")).orderBy("id", "width").first()
    if smallest is None:
        return None
    usable = usable.where(F.size("vector") == smallest.width)
    ids = [r.id for r in usable.select("id").distinct().orderBy("id").limit(entries).collect()]
    seeds = usable.where(F.col("id").isin(ids)).groupBy("id").agg(F.min("vector").alias("vector")).orderBy("id").collect()
    values = np.floor(np.array([s.vector for s in seeds], float) * SCALE).astype(np.int64)
    return values.reshape(len(seeds), parts, -1).transpose(1, 0, 2).copy()


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks as (part, entry, component), fitted on all rows (id, vector)."""
    codebooks = first_codebooks(vectors, parts, entries)
    for _ in range(rounds if codebooks is not None else 0):
        # At most parts * entries * (width + 1) sums come back.
        sums = vectors.select("vector").mapInArrow(_totals(codebooks), "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
        total = np.zeros(codebooks.size + codebooks.shape[0] * codebooks.shape[1], np.int64)
        total[[r.slot for r in sums]] = [r.total for r in sums]
        total = total.reshape(*codebooks.shape[:2], -1)
        used = total[..., -1] > 0
        codebooks[used] = total[used][:, :-1] // total[used][:, -1:]
    return codebooks


def codebooks_text(codebooks: np.ndarray) -> str:
    """All components by part, entry and position, joined by commas."""
    return ",".join(map(str, codebooks.ravel().tolist()))


def vector_codes(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Per vector its ``code`` (two hex digits a part), its ``error``, the ``label_error`` of its label, and a digest of the codebooks."""
    source = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    schema = T.StructType([source.schema["id"], source.schema["label"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    codebooks = fit_codebooks(source.select("id", "vector"), parts, entries, rounds)
    if codebooks is None:
        coded, digest = source.sparkSession.createDataFrame([], schema), ""
    else:
        coded, digest = source.mapInArrow(_coded(codebooks), schema), hashlib.sha256(codebooks_text(codebooks).encode()).hexdigest()
    coded = written(coded.withColumn("key", F.struct("label")), "codes")  # a struct, so that NULL labels are equal
    errors = written(coded.groupBy("key").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    return (joined_by_key(coded, errors, ["key"], "n")
            .select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
