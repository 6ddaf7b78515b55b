"""Near-duplicate documents by an exact Jaccard join of word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.8; linked documents form components.

1. Every text becomes a set of shingle hashes.  Equal sets form one class, so
   exact copies cost one row however many there are.
2. A set can only have a partner if at most a fifth of its shingles occur in no
   other set.  The shingles below a fixed hash value show this for most texts,
   which then leave the join.
3. The sets that remain are joined size-aware.  Two linked sets share at least
   two of their rarest shingles, so **small sets** meet in buckets of pairs of
   rare shingles.  For **large sets** the pairs would be too many, and they scan
   the inverted lists of their rare shingles instead.  The boundary between
   small and large is the size at which the two costs are lowest in sum.
4. Each bucket first compares its members with one of them.  Members that
   turn out to be in one component need no comparison with each other, so a
   bucket of thousands of copies costs one comparison per copy.  The second
   step compares what is left: all members of different components.

Results for odd rows: a NULL text or one without words has an empty set and is
linked with nothing; a text with fewer than five words has its whole word
sequence as its only shingle; repeated rows come out repeated; a NULL id
never names a component.  Columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm import words
from crashlens.llm.components import components
from crashlens.llm.hot_keys import joined_by_key
from crashlens.llm.storage import written

SHINGLE_WORDS = 5
SIMILARITY_PCT = 80
#: Share of the hash range whose shingles are looked up to drop texts without a partner.
PROBE_SHARE = 0.3
#: Up to this many ids are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def shingle_sets(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text: (hashes, offsets), sorted within a text."""
    starts, ends, owner = texts.runs(words.IS_SPACE)
    hashes = texts.hashes(starts, ends, lower=True)
    shingles, first = words.sequence_hashes(hashes, owner, SHINGLE_WORDS)
    owners = owner[first]
    counts = np.bincount(owner, minlength=len(texts))
    for text in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        short = hashes[np.searchsorted(owner, text):][:counts[text]]
        whole, _ = words.sequence_hashes(short, np.zeros(len(short), int), len(short))
        shingles, owners = np.append(shingles, words.mix(whole, len(short))), np.append(owners, text)
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    if len(shingles):
        new = np.append(True, (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1]))
        shingles, owners = shingles[new], owners[new]
    return shingles, np.searchsorted(owners, np.arange(len(texts) + 1))


def _arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(np.uint64(0), np.cumsum(values))
    return (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: size of its set, two hashes of the whole set, and the probed shingles."""
    limit = np.uint64(int(PROBE_SHARE * 2**64))
    for batch in batches:
        for texts in words.pieces(batch.column(1)):
            shingles, offsets = shingle_sets(texts)
            low = shingles < limit
            low_offsets = np.append(0, np.cumsum(low))[offsets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(texts.first, len(texts)), pa.array(np.diff(offsets), pa.int64()),
                pa.array(_sums(words.mix(shingles, 11), offsets)), pa.array(_sums(words.mix(shingles, 13), offsets)),
                _arrays(shingles[low], low_offsets)], ["id", "n", "key_a", "key_b", "probes"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in words.pieces(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)), _arrays(*shingle_sets(texts))], ["id", "shingles"])


def _with_possible_partner(described: DataFrame) -> DataFrame:
    """One id per distinct set that may have a partner, with the set's size."""
    probes = described.where("n > 0").select("id", "n", "key_a", F.size("probes").alias("probed"), F.explode("probes").alias("shingle"))
    shared = (probes.groupBy("shingle").agg(F.min("key_a").alias("low"), F.max("key_a").alias("high"))
              .where("low != high").select("shingle"))
    found = (probes.select("id", "shingle").join(shared.hint("shuffle_hash"), "shingle")
             .groupBy("id").agg(F.count("*").alias("found")))
    # At most n - ceil(0.8 n) shingles of a linked set are missing in its partner.
    may_miss = F.expr(f"n - (n * {SIMILARITY_PCT} + 99) div 100")
    return (described.where("n > 0").select("id", "n", "key_a", "key_b", F.size("probes").alias("probed"))
            .join(found, "id", "left")
            .where(F.col("probed") - F.coalesce("found", F.lit(0)) <= may_miss)
            .groupBy("key_a", "key_b").agg(F.min("id").alias("id"), F.first("n").alias("n"))
            .select("id", "n"))


def _rare_first(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Shared shingles of each remaining set, rarest first, and how many of them must be looked up."""
    few = kept.count() <= BROADCAST_IDS
    kept_ids = F.broadcast(kept) if few else kept
    sets = written(docs.join(kept_ids.select("id"), "id", "left_semi").mapInArrow(_whole_sets, "id long, shingles array<long>"), "sets")
    each = sets.select("id", F.explode("shingles").alias("shingle"))
    frequent = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    return (each.join(frequent.hint("shuffle_hash"), "shingle")
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("shared"))
            .join(kept, "id")
            .withColumn("lookups", F.expr(f"size(shared) - (n * {SIMILARITY_PCT} + 99) div 100 + 1"))
            .where("lookups > 0")
            .select("id", "n", "lookups", F.col("shared.shingle").alias("shingles"),
                    # A list is as long as its shingle is frequent; that of a pair is taken to be half as long as its rarer one's.
                    F.expr("aggregate(slice(shared, 1, cast(lookups as int)), named_struct('sum', 0L, 'left', lookups), (s, x) -> "
                           "named_struct('sum', s.sum + s.left * x.df, 'left', s.left - 1), s -> s.sum / 2)").alias("pair_cost"),
                    F.expr("aggregate(slice(shared, 1, cast(lookups as int)), 0L, (s, x) -> s + x.df)").alias("scan_cost")))


def _largest_small_set(sets: DataFrame) -> int:
    """The boundary: sets up to this size enumerate pairs, larger ones scan lists."""
    costs = (sets.groupBy(F.floor(F.log2("n") * 4).alias("step"))
             .agg(F.max("n").alias("n"), F.sum("pair_cost").alias("pairs"), F.sum("scan_cost").alias("scans"))
             .orderBy("step").collect())
    choices = [(sum(c.scans for c in costs), 0)]
    for i, cost in enumerate(costs):
        choices.append((sum(c.pairs for c in costs[:i + 1]) + sum(c.scans for c in costs[i + 1:]), cost.n))
    return min(choices)[1]


def _buckets(sets: DataFrame, boundary: int) -> DataFrame:
    """Inverted lists of rare shingles, and of pairs of them for small sets.

    Rows are (bucket, id, n, large, left); ``large`` is NULL in lists of pairs,
    and ``left`` counts the set's shared shingles from the bucket's first one on.
    """
    rare = F.expr("slice(shingles, 1, cast(lookups as int))")
    rare_and_next = F.expr("slice(shingles, 1, cast(lookups as int) + 1)")
    large, left = F.col("n") > boundary, (F.size("shingles") - F.col("at")).alias("left")
    lists = (sets.select("id", "n", "shingles", F.posexplode(rare).alias("at", "bucket"))
             .select("bucket", "id", "n", large.alias("large"), left))
    pairs = (sets.where(~large).select("id", "n", "shingles", F.posexplode(rare_and_next).alias("at", "one"), rare_and_next.alias("all"))
             .select(F.explode(F.transform(F.expr("slice(all, at + 2, size(all))"), lambda x: F.xxhash64("one", x))).alias("bucket"),
                     "id", "n", F.lit(None).cast("boolean").alias("large"), left))
    return lists.unionByName(pairs)


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * common >= SIMILARITY_PCT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def _similar_size(n: str, m: str):
    return (F.col(n) * 100 >= F.col(m) * SIMILARITY_PCT) & (F.col(m) * 100 >= F.col(n) * SIMILARITY_PCT)


def _with_one_member(buckets: DataFrame) -> DataFrame:
    """Pair every member of a bucket with one member, a large set in an inverted list."""
    heads = (buckets.groupBy("bucket").agg(F.min(F.struct(~F.coalesce("large", F.lit(True)), "id", "n")).alias("head"), F.count("*").alias("size"))
             .where("size > 1 and not head.col1").select("bucket", F.col("head.id").alias("b"), F.col("head.n").alias("m")))
    return (buckets.join(heads, "bucket").where((F.col("id") != F.col("b")) & _similar_size("n", "m"))
            .select(F.col("id").alias("a"), "b").distinct())


def _between_components(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """Pair the members of a bucket that are not yet in one component.

    The largest component of a bucket stands on one side only: its members
    are compared with the others, never with each other.  If a bucket is the
    first that two sets share, they have at most ``left`` shingles in common;
    where that is too few, the pair is left to an earlier bucket or has no link.
    """
    members = written(buckets.join(found, buckets.id == found.node, "left")
                      .select("bucket", "id", "n", "large", "left", F.coalesce("component", "id").alias("component")), "members")
    mixed = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.coalesce("large", F.lit(True))).alias("useful")).where("low != high and useful").select("bucket")
    members = members.join(mixed, "bucket")
    main = (members.groupBy("bucket", "component").count()
            .groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("main"))
            .select("bucket", F.col("main.component").alias("main")))
    members = members.join(main, "bucket")
    others = members.where("component != main").select(
        "bucket", F.col("id").alias("b"), F.col("n").alias("m"), F.col("left").alias("b_left"), F.col("large").alias("b_large"),
        F.col("component").alias("b_component"))
    enough = F.least("left", "b_left") * (100 + SIMILARITY_PCT) >= SIMILARITY_PCT * (F.col("n") + F.col("m"))
    return (members.join(others, "bucket")
            .where((F.col("component") != F.col("b_component")) & enough & _similar_size("n", "m")
                   & ((F.col("component") == F.col("main")) | (F.col("id") < F.col("b")))
                   & F.coalesce(F.col("large") | F.col("b_large"), F.lit(True)))
            .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable by links, the document's own
    included.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = written(docs.mapInArrow(_describe, "id long, n long, key_a long, key_b long, probes array<long>"), "described")
    kept = written(_with_possible_partner(described), "kept")
    sets = written(_rare_first(docs, kept), "rare")
    buckets = written(_buckets(sets, _largest_small_set(sets)), "buckets")
    first = written(_links(_with_one_member(buckets), sets), "first-links")
    second = written(_links(_between_components(buckets, components(first)), sets), "second-links")
    joined = components(first.union(second))
    classes = described.where("n > 0").groupBy("key_a", "key_b").agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))
    named = written(classes.join(joined, classes.class_id == joined.node, "left").select(
        "key_a", "key_b", "copies", F.coalesce("component", "class_id").alias("component")), "classes")
    found = joined_by_key(described.where("n > 0").select("id", "n", "key_a", "key_b"), named, ["key_a", "key_b"], "copies")
    return (found.select("id", "n", "component").union(described.where("n = 0").select("id", "n", "id"))
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
