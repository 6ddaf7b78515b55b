"""Removal of boilerplate lines that many sites carry.

Menus, notices and licence footers stand on many sites; a line that spreads
over at least `min_sites` distinct sites is boilerplate.  Short lines can recur
by chance, long ones hardly: from SHORT_WORDS words on the required spread falls
with the length, down to LONG_SITES sites for passages of LONG_WORDS words or more.
The spread of every line is counted with HyperLogLog sketches, which merge by aggregation; lines
whose estimate is too close to the threshold to decide are counted exactly.
The first occurrence of a boilerplate line (smallest id, then topmost) stays,
so no content is lost; all later ones go.

Lines are compared without surrounding spaces.  Blank lines are never removed.
Results for odd rows: a NULL text stays NULL and has no lines; documents
without a site count as one site of their own; repeated rows keep and lose the
same lines.  The input's own columns come back in the struct `document`, so
their names cannot clash with the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.hot_keys import joined_by_key
from crashlens.llm.storage import written

MIN_SITES = 10
LONG_SITES = 2
SHORT_WORDS, LONG_WORDS = 10, 50
#: So many characters count as a word at least, for scripts without spaces.
WORD_CHARS = 6
#: log2 of the sketch size; the relative error of an estimate is about 1.04 / 2^(SKETCH_BITS / 2).
SKETCH_BITS = 10
#: Estimates within this share of the threshold are counted exactly: four standard errors.
UNSURE = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def required_sites(line: Column, min_sites: int = MIN_SITES) -> Column:
    """On how many sites a line must stand to be boilerplate."""
    n_words = F.greatest(F.regexp_count(line, F.lit(r"\S+")), F.length(line) / WORD_CHARS)
    length = F.least(F.greatest(n_words - SHORT_WORDS, F.lit(0)) / (LONG_WORDS - SHORT_WORDS), F.lit(1.0))
    return (min_sites - F.floor(length * max(min_sites - LONG_SITES, 0))).cast("int")


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """The lines found on at least `required` sites and their ``n_rows``, from rows (line, site, required)."""
    spread = written(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
                                               F.max("required").alias("required"), F.count("*").alias("n_rows"))
                     .where(F.col("sites") >= F.col("required") * (1 - UNSURE)), "line-spread")
    sure = F.col("sites") > F.col("required") * (1 + UNSURE)
    exact = (joined_by_key(lines.select("line", "site"), spread.where(~sure).select("line", "required", "n_rows"), ["line"], "n_rows").distinct()
             .groupBy("line", "required", "n_rows").count().where(F.col("count") >= F.col("required")))
    return spread.where(sure).select("line", "n_rows").union(exact.select("line", "n_rows"))


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """One row per document: ``document`` (its input row), ``text`` without the removed lines, ``n_lines``, ``n_removed``."""
    keyed = docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.xxhash64(text_col).alias("version"))
    lines = written(
        keyed.select("id", "version", F.col(f"document.{id_col}").alias("order"), F.xxhash64(f"document.{site_col}").alias("site"),
                     F.posexplode(F.split("text", "\n")).alias("at", "content"))
        .where(F.trim("content") != "")
        .select("id", "version", "order", "site", "at", F.xxhash64(F.trim("content")).alias("line"),
                required_sites(F.trim("content"), min_sites).alias("required")), "lines")
    found = written(boilerplate_lines(lines), "boilerplate")
    repeated = written(joined_by_key(lines, found, ["line"], "n_rows").drop("n_rows"), "repeated-lines")
    place = F.struct("order", "version", "at")
    first = written(repeated.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n_rows")), "first-places")
    removed = (joined_by_key(repeated, first, ["line"], "n_rows").where(~place.eqNullSafe(F.col("first")))
               .groupBy("id", "version").agg(F.sort_array(F.collect_set("at")).alias("removed")))
    # The kept lines are the stretches between removed ones.
    kept = F.expr("""flatten(transform(concat(removed, array(size(lines))), (stop, i) ->
        slice(lines, if(i = 0, 0, removed[greatest(i - 1, 0)] + 1) + 1, stop - if(i = 0, 0, removed[greatest(i - 1, 0)] + 1))))""")
    return (keyed.join(removed, ["id", "version"], "left").withColumn("lines", F.split("text", "\n"))
            .select("document", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
                    F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed")))
