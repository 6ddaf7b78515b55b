"""Removal of passages that an earlier document holds too, found by super-k-mers.

A window is a run of `window` consecutive words.  Every word covered by a window
whose words also stand in a document with a smaller id is removed.  Windows are
judged on the input, not on what is left of it.

1. The minimiser of a window is the smallest hash among its sequences of eight
   words.  Consecutive windows mostly share it, and form one run.  Equal windows
   have equal minimisers, so they always meet in the same bucket.
2. Equal runs of many documents count as one, held by the document with the smallest
   id; all others lose the whole run without any comparison.
3. A run whose minimiser occurs in another run, of another document, travels to the
   minimiser's bucket as one packed string.  There its windows are sorted, which
   shows for each one the smallest id that holds it.
4. A minimiser may stand in very many different runs, such as that of a common
   passage in ever new surroundings.  The windows of such a bucket are spread by
   their own hash, and aggregated before the shuffle.

Buckets compare 64-bit hashes of windows with a 64-bit minimiser in common.

Results for odd rows: a NULL text has no words; documents without an id count
as later than all others, and like documents with the same id they take
nothing from each other; repeated rows come out repeated.  The input's own
columns come back in the struct `document`, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm import words
from crashlens.llm.hot_keys import joined_by_key
from crashlens.llm.storage import written

WINDOW_WORDS = 50
MINIMISER_WORDS = 8
#: A run is cut after so many windows; only texts that repeat themselves have longer ones.
RUN_WINDOWS = 256
#: Buckets with more different runs than this are spread by window.
BUCKET_RUNS = 500
NO_ID = 2**63 - 1


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values."""
    count, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:count], values[width - span:][:count])


def runs(texts: words.Texts, window: int) -> dict[str, np.ndarray]:
    """All windows of some texts as runs: text number, first word there, number of windows, minimiser, hash of the words."""
    starts, ends, owner = texts.runs(words.IS_SPACE)
    hashes = texts.hashes(starts, ends, lower=False)
    size = min(MINIMISER_WORDS, window)
    if len(hashes) < window:
        none = np.zeros(0, np.int64)
        return {"text": none, "start": none, "windows": none, "minimiser": none, "content": none}
    grams, first = words.sequence_hashes(hashes, owner, size)
    least = np.full(len(hashes) - size + 1, np.iinfo(np.uint64).max)
    least[first] = grams
    least = _sliding_min(least, window - size + 1)
    at = np.flatnonzero(owner[:len(least)] == owner[window - 1:])
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (least[at[1:]] != least[at[:-1]])
    begins = np.flatnonzero(new)
    new |= (np.arange(len(at)) - begins[np.cumsum(new) - 1]) % RUN_WINDOWS == 0
    begins = np.flatnonzero(new)
    windows, at = np.diff(np.append(begins, len(at))), at[begins]
    return {"text": owner[at], "start": at - np.searchsorted(owner, owner[at]), "windows": windows, "minimiser": least[at].view(np.int64),
            "content": words.range_hashes(words.mix(hashes, 17), at, at + windows + window - 1).view(np.int64)}


def _runs(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in words.pieces(batch.column(2)):
                found = runs(texts, window)
                text = pa.array(texts.first + found.pop("text"))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(text), batch.column(1).take(text), *map(pa.array, found.values())],
                                                 ["id", "version", *found])

    return run


def _packed(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words of the wanted runs of each text, joined by one space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            sizes = np.append(0, np.cumsum(wanted.value_lengths().to_numpy(zero_copy_only=False)))
            minimiser, content, hot, start, windows = wanted.flatten().flatten()
            for texts in words.pieces(batch.column(1)):
                low, high = sizes[texts.first], sizes[texts.first + len(texts)]
                text = np.repeat(np.arange(len(texts)), np.diff(sizes[texts.first:texts.first + len(texts) + 1]))
                starts, ends, owner = texts.runs(words.IS_SPACE)
                filled = ~words.IS_SPACE[texts.data]
                kept = filled.copy()
                kept[1:] |= filled[:-1]  # one space after each word
                place = np.append(0, np.cumsum(kept))
                data = np.where(filled, texts.data, 32).astype(np.uint8)[kept].tobytes()
                first = np.searchsorted(owner, text) + start.to_numpy()[low:high]
                last = first + windows.to_numpy()[low:high] + window - 2
                packed = [data[a:b] for a, b in zip(place[starts[first]].tolist(), place[ends[last]].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(low, high - low) for c in (minimiser, content, hot)), batch.column(0).take(pa.array(texts.first + text)),
                     pa.array(packed, pa.binary()).cast(pa.string())], ["minimiser", "content", "hot", "id", "words"])

    return run


def _windows(column: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run number, place in the run and hash of every window of packed runs."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for texts in words.pieces(column):
        starts, ends, owner = texts.runs(words.IS_SPACE)
        at = np.flatnonzero(owner[:max(len(owner) - window + 1, 0)] == owner[window - 1:])
        parts.append((texts.first + owner[at], at - np.searchsorted(owner, owner[at]), texts.hashes(starts[at], ends[at + window - 1], lower=False)))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _sorted_buckets(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Which windows of each run stand in a document with a smaller id; rows come sorted by minimiser."""
    def judged(batch: pa.Table) -> pa.RecordBatch:
        run, place, hashes = _windows(batch["words"].combine_chunks(), window)
        ids, minimiser = batch["id"].to_numpy()[run], batch["minimiser"].to_numpy()[run]
        order = np.lexsort((ids, hashes, minimiser))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (minimiser[order][1:] != minimiser[order][:-1])
        least = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        later = np.sort(order[ids[order] > least])  # by run and place again
        edge = np.ones(len(later) + 1, bool)
        edge[1:-1] = (np.diff(run[later]) != 0) | (np.diff(place[later]) != 1)
        first, last = later[edge[:-1]], later[edge[1:]]
        found, begins = np.unique(run[first], return_index=True)
        stretches = pa.StructArray.from_arrays([pa.array(place[first]), pa.array(place[last])], ["first", "last"])
        places = pa.ListArray.from_arrays(pa.array(np.append(begins, len(first)), pa.int32()), stretches)
        return pa.RecordBatch.from_arrays([batch["minimiser"].combine_chunks().take(pa.array(found)), batch["content"].combine_chunks().take(pa.array(found)),
                                           places], ["minimiser", "content", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            minimiser = table["minimiser"].to_numpy()
            whole = int(np.searchsorted(minimiser, minimiser[-1]))  # the last bucket may go on in the next batch
            if whole:
                yield judged(table.slice(0, whole))
            rest = table.slice(whole)
        if rest is not None:
            yield judged(rest)

    return run


def _spread(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, place, hashes = _windows(batch.column("words"), window)
            at = pa.array(number)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(at) for c in ("minimiser", "content", "id")), pa.array(place),
                                              pa.array(hashes.view(np.int64))], ["minimiser", "content", "id", "place", "hash"])

    return run


def _in_hot_buckets(packed: DataFrame, window: int) -> DataFrame:
    """The same as `_sorted_buckets`, by aggregation over single windows."""
    windows = written(packed.mapInArrow(_spread(window), "minimiser long, content long, id long, place long, hash long"), "windows")
    least = windows.groupBy("minimiser", "hash").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("n"))
    shared = written(least.where("least != most").drop("most"), "shared-windows")
    return (joined_by_key(windows, shared, ["minimiser", "hash"], "n").where("id > least")
            .groupBy("minimiser", "content").agg(F.collect_set(F.struct(F.col("place").alias("first"), F.col("place").alias("last"))).alias("places")))


def repeated_windows(keyed: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """For rows (id, version, text): ``places`` holds, per id and version, the stretches of windows that a smaller id has too.

    A stretch is given by the first words of its first and its last window.
    """
    places_type = "array<struct<first: long, last: long>>"
    found = written(keyed.select("id", "version", "text").mapInArrow(
        _runs(window), "id long, version long, start long, windows long, minimiser long, content long"), "runs")
    different = written(found.groupBy("minimiser", "content").agg(
        F.min(F.struct("id", "version", "start", "windows")).alias("holder"), F.max("id").alias("last_id"), F.count("*").alias("n")), "different-runs")
    buckets = written(different.groupBy("minimiser").agg(F.count("*").alias("runs"), F.min("holder.id").alias("low"), F.max("holder.id").alias("high"))
                      .where("runs > 1 and low != high").select("minimiser", "runs"), "buckets")
    wanted = (joined_by_key(different.select("minimiser", "content", "holder"), buckets, ["minimiser"], "runs")
              .groupBy("holder.id", "holder.version").agg(F.collect_list(F.struct(
                  "minimiser", "content", (F.col("runs") > BUCKET_RUNS).alias("hot"), "holder.start", "holder.windows")).alias("wanted")))
    packed = written(keyed.join(wanted, ["id", "version"]).select("id", "text", "wanted").mapInArrow(
        _packed(window), "minimiser long, content long, hot boolean, id long, words string"), "packed-runs")
    later = (packed.where("not hot").repartition("minimiser").sortWithinPartitions("minimiser")
             .mapInArrow(_sorted_buckets(window), f"minimiser long, content long, places {places_type}")
             .unionByName(_in_hot_buckets(packed.where("hot"), window))
             .groupBy("minimiser", "content").agg(F.first("places").alias("places")))
    losing = written(different.join(later, ["minimiser", "content"], "left").where("last_id != holder.id or places is not null")
                     .select("minimiser", "content", "n", F.col("holder.id").alias("holder"), "places"), "losing-runs")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("windows") - 1).alias("last")))
    places = F.transform(F.when(F.col("id") > F.col("holder"), whole).otherwise(F.col("places")), lambda x: F.struct(
        (x["first"] + F.col("start")).alias("first"), (x["last"] + F.col("start")).alias("last")))
    return (joined_by_key(found, losing, ["minimiser", "content"], "n").withColumn("places", places).where("places is not null")
            .groupBy("id", "version").agg(F.flatten(F.collect_list("places")).alias("places")))


def _without(texts: words.Texts, first: np.ndarray, last: np.ndarray, text: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the words from `first` to `last`, joined by one space; their numbers of words, before and removed."""
    starts, _, owner = texts.runs(words.IS_SPACE)
    begin = np.searchsorted(owner, np.arange(len(texts) + 1))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, begin[text] + first, 1)
    np.add.at(change, begin[text] + last + 1, -1)
    kept = np.cumsum(change)[:-1] == 0
    filled = ~words.IS_SPACE[texts.data]
    word = np.zeros(len(texts.data), np.int64)
    word[starts] = 1
    chosen = filled.copy()
    chosen[filled] = kept[np.cumsum(word)[filled] - 1]
    later = np.flatnonzero(kept)
    later = later[np.append(False, owner[later][1:] == owner[later][:-1])[:len(later)]]
    chosen[starts[later] - 1] = True  # one space before each kept word but the first
    offsets = np.append(0, np.cumsum(chosen))[texts.offsets].astype(np.int64)
    data = np.where(filled, texts.data, 32).astype(np.uint8)[chosen]
    joined = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    n_words = np.diff(begin)
    return joined, n_words, n_words - np.bincount(owner[kept], minlength=len(texts))


def _remover(window: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def remove(column: pa.Array, places: pa.Array) -> pa.Array:
        sizes = np.append(0, np.cumsum(places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)
        first, last = (c.to_numpy() for c in places.flatten().flatten())
        parts = [(pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for texts in words.pieces(column):
            own = slice(sizes[texts.first], sizes[texts.first + len(texts)])
            text = np.repeat(np.arange(len(texts)), np.diff(sizes[texts.first:texts.first + len(texts) + 1]))
            parts.append(_without(texts, first[own], last[own] + window - 1, text))
        joined, n_words, n_removed = zip(*parts)
        return pa.StructArray.from_arrays([pa.concat_arrays(joined).cast(pa.string()), pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed))],
                                          ["text", "n_words", "n_removed"])

    return remove


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``document`` (its input row), ``text`` (the kept words, joined by one space), ``n_words``, ``n_removed``."""
    keyed = docs.select(F.struct("*").alias("document"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                        F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    remove = F.arrow_udf(_remover(window), "text string, n_words long, n_removed long")
    return (keyed.join(repeated_windows(keyed, window), ["id", "version"], "left")
            .select("document", remove("text", "places").alias("kept")).select("document", "kept.*"))
