"""Feature rows, category indexes and description terms for the severity models.

Every function here is a DataFrame transformation built from JVM-side
expressions or Spark ML transformers; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.columns import decimal_or_null, null_if_empty
from crashlens.schema import (
    CATEGORY_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_NUMERIC,
    INDEXED_FEATURES,
    MEASURE_FEATURES,
)

# Tokens are the runs of ASCII letters, digits and underscores of the
# lower-cased description; everything else separates them.
TOKEN_GAP_PATTERN = "[^a-zA-Z0-9_]"

# Size of the description vocabulary: the most frequent terms.
VOCABULARY_SIZE = 10_000

# Default sampling and split of the training rows.
SAMPLE_FRACTION = 0.02
SEED = 42
TRAIN_WEIGHT = 0.7

# The category index column each indexed feature gets.
INDEX_COLUMN = {
    "street": "street_index",
    "city": "city_index",
    "state": "state_index",
    "country": "country_index",
    "weather_condition": "weather_index",
}


def feature_rows(raw: DataFrame, *keep: str) -> DataFrame:
    """``id``, the 15 model columns of raw text rows with numbers parsed, and the columns in ``keep``."""
    cols = []
    for c in FEATURE_COLUMNS:
        if c in FEATURE_NUMERIC:
            cols.append(decimal_or_null(F.col(c)).alias(c))
        else:
            cols.append(null_if_empty(F.col(c)).alias(c))
    return raw.select("id", *cols, *keep)


def row_place() -> Column:
    """Names a row by its file and position there, however the file is split into partitions."""
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")


def seeded_draw(purpose: str, seed: int) -> Column:
    """A number in [0, 1) per row, fixed by its ``place``, the seed and what it is drawn for."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(purpose), F.lit(seed), "place"), 11) / F.lit(float(2**53))


def is_filled(c: str, numeric: bool) -> Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if numeric else col.isNotNull()


def complete(rows: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Rows with no NULL and no NaN in any of ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_filled(c, c in FEATURE_NUMERIC)
    return rows.where(cond)


def scorable(rows: DataFrame) -> DataFrame:
    """Rows a model can score: every feature filled except, perhaps, severity."""
    return complete(rows, tuple(c for c in FEATURE_COLUMNS if c != "severity"))


def sample_rows(rows: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``, by its ``place``."""
    return rows.where(seeded_draw("sample", seed) < fraction)


def with_split(rows: DataFrame, train_weight: float = TRAIN_WEIGHT, seed: int = SEED) -> DataFrame:
    """Add ``split``: ``train`` with probability ``train_weight``, else ``test``.

    The draw depends on the row's ``place`` and not on partitions, and is
    independent of the draw that sampled the row.
    """
    return rows.withColumn(
        "split", F.when(seeded_draw("split", seed) < train_weight, F.lit("train")).otherwise(F.lit("test")))


def category_values(rows: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """``feature, value`` for each row and categorical column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in columns])
    return rows.select(F.inline(pairs))


def category_index(rows: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """``feature, value, n, category_index``: most frequent value first.

    Ties go to the smaller value in code-point order, as Spark's
    ``StringIndexer`` orders them.  The counts are aggregated map-side before
    the shuffle.  The rank is then built in three levels so that no window
    holds all values of a column (streets number in the millions): the
    values with a higher count come first (a running sum over the distinct
    counts, which are few); among equal counts, whole buckets of values with
    a smaller first character come next (a running sum over bucket sizes);
    the window that ranks single values is partitioned by feature, count and
    first character.
    """
    counts = category_values(rows, columns).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n")).withColumn("_first", F.substring("value", 1, 1))
    levels = counts.groupBy("feature", "n").agg(F.count(F.lit(1)).alias("_level_size"))
    higher = Window.partitionBy("feature").orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("feature", "n", F.coalesce(F.sum("_level_size").over(higher), F.lit(0))
                           .alias("_above_level"))
    buckets = counts.groupBy("feature", "n", "_first").agg(F.count(F.lit(1)).alias("_bucket_size"))
    smaller = Window.partitionBy("feature", "n").orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("feature", "n", "_first", F.coalesce(F.sum("_bucket_size").over(smaller), F.lit(0))
                             .alias("_before_bucket"))
    within = Window.partitionBy("feature", "n", "_first").orderBy(F.col("value").asc())
    ranked = counts.select("feature", "value", "n", "_first", (F.row_number().over(within) - 1).alias("_in_bucket"))
    index = F.col("_above_level") + F.col("_before_bucket") + F.col("_in_bucket")
    return (ranked.join(levels, ["feature", "n"]).join(buckets, ["feature", "n", "_first"])
            .select("feature", "value", "n", index.cast("int").alias("category_index")))


def apply_category_index(rows: DataFrame, index: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Add ``<feature>_index`` columns from a fitted ``category_index`` table.

    A value absent from the fitted table gets the number of fitted values of
    its column, the one extra index.  Each column is an equi-join on the
    value; Spark broadcasts an index that fits its threshold and shuffles
    otherwise, so a large street index never goes through the driver.
    """
    sizes = index.groupBy("feature").agg(F.count(F.lit(1)).alias("_size"))
    out = rows
    for c in columns:
        name = INDEX_COLUMN[c]
        fitted = index.where(F.col("feature") == c).select(
            F.col("value").alias(f"_{c}_value"), F.col("category_index").alias(f"_{c}_idx"))
        # One row per column: joined on the column name, it is broadcast.
        unseen = sizes.where(F.col("feature") == c).select(
            F.col("feature").alias("_feature"), F.col("_size").cast("int").alias(f"_{c}_size"))
        out = (out.join(fitted, out[c] == fitted[f"_{c}_value"], "left")
               .withColumn("_feature", F.lit(c))
               .join(F.broadcast(unseen), "_feature", "left")
               .withColumn(name, F.coalesce(F.col(f"_{c}_idx"), F.col(f"_{c}_size")))
               .drop("_feature", f"_{c}_value", f"_{c}_idx", f"_{c}_size"))
    return out


def assemble(indexed: DataFrame) -> DataFrame:
    """``id, severity, features``: the eight measures then four category indexes."""
    parts = [F.col(c).cast("double") for c in MEASURE_FEATURES]
    parts += [F.col(INDEX_COLUMN[c]).cast("double") for c in INDEXED_FEATURES]
    return indexed.select("id", "severity", F.array(*parts).alias("features"))


def tokenizer(input_col: str = "description", output_col: str = "tokens") -> RegexTokenizer:
    """Lower-case, then split at every character outside ``[a-zA-Z0-9_]``."""
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=TOKEN_GAP_PATTERN,
                          gaps=True, minTokenLength=1, toLowercase=True)


def stop_word_remover(input_col: str = "tokens", output_col: str = "terms") -> StopWordsRemover:
    """Spark's default English stop-word list (181 words), matched ignoring case."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False)


def tokenize(rows: DataFrame) -> DataFrame:
    """``id, tokens`` for rows with a non-empty description."""
    described = rows.where(F.col("description").isNotNull() & (F.col("description") != ""))
    return tokenizer().transform(described.select("id", "description")).select("id", "tokens")


def remove_stop_words(tokens: DataFrame) -> DataFrame:
    """``id, terms``: the tokens without stop words, order and repeats kept."""
    return stop_word_remover().transform(tokens).select("id", "terms")


def vocabulary(terms: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` terms with the highest total count: ``term, total``.

    Counted with a map-side partial aggregate; the top ``size`` are taken by
    a distributed top-k, so the result is bounded by ``size`` rows.
    """
    totals = terms.select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("total"))
    return totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(size)


def term_counts(terms: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """``id, term, n`` per row and vocabulary term present in it.

    Occurrences are counted inside each row (descriptions are short), so the
    per-row counting needs no shuffle; the vocabulary, at most ``size`` rows,
    is broadcast into a semi-join.
    """
    per_row = terms.select(
        "id",
        F.inline(F.transform(
            F.array_distinct("terms"),
            lambda t: F.struct(
                t.alias("term"),
                F.size(F.filter("terms", lambda x: x == t)).cast("long").alias("n")),
        )),
    )
    vocab = vocabulary(terms, size).select("term")
    return per_row.join(F.broadcast(vocab), "term", "left_semi").select("id", "term", "n")
