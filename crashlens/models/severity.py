"""The two severity classifiers: a random forest on measures and categories, and
a logistic regression on description terms.

Both are Spark ML pipelines saved as one ``PipelineModel`` each, so a scorer
(batch or stream) loads a single folder and applies every fitted stage:
indexers and assembler with the forest, tokenizer, stop-word remover and term
counts with the regression.  Training rows are a seeded sample of the
complete feature rows, split 70/30; the sample is written to a table first so
that the split, the fit and the evaluation all see the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.models import features
from crashlens.schema import INDEXED_FEATURES, MEASURE_FEATURES
from crashlens.session import new_work_dir

FOREST = "forest"
TEXT = "text"

# Forest settings: 20 trees of depth at most 5, split by Gini impurity.
FOREST_TREES = 20
FOREST_DEPTH = 5
# Text model settings: unregularised multinomial regression, 100 iterations.
TEXT_ITERATIONS = 100

PREDICTION_COLUMNS = ("id", "severity", "prediction")


@dataclass
class TrainingRun:
    """A fitted model, where it was saved, and its held-out predictions."""

    kind: str
    model: PipelineModel
    path: str
    held_out: DataFrame


def training_rows(spark: SparkSession, complete_rows: DataFrame, fraction: float = features.SAMPLE_FRACTION,
                  seed: int = features.SEED) -> DataFrame:
    """The sampled, split rows, written once and read back.

    ``complete_rows`` carry their ``place`` in the export; without it, equal
    rows are drawn together.  Writing cuts the lineage: the passes of a fit
    read the few sampled rows only.
    """
    path = new_work_dir(spark, "training-rows")
    if "place" not in complete_rows.columns:
        complete_rows = complete_rows.withColumn("place", F.xxhash64(*complete_rows.columns))
    split = features.with_split(features.sample_rows(complete_rows, fraction, seed), seed=seed).drop("place")
    split.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _indexers() -> list[StringIndexer]:
    # Most frequent value first, ties in code-point order; an unseen value
    # (or NULL) gets the one extra index.
    return [
        StringIndexer(inputCol=c, outputCol=features.INDEX_COLUMN[c], handleInvalid="keep",
                      stringOrderType="frequencyDesc")
        for c in INDEXED_FEATURES
    ]


def labelled(rows: DataFrame) -> DataFrame:
    """Rows whose severity is a whole number from 0 on; a model cannot learn from any other."""
    return rows.where((F.col("severity") == F.floor("severity")) & (F.col("severity") >= 0))


def fit_forest(train: DataFrame, seed: int = features.SEED) -> PipelineModel:
    """Indexers, assembler and forest fitted on the `labelled` rows of ``train``, as one model.

    The category indexes are marked categorical, so the forest needs at
    least as many bins as the largest category set; ``maxBins`` is set from
    the fitted indexers instead of a fixed large number.
    """
    train = labelled(train)
    indexers = Pipeline(stages=_indexers()).fit(train)
    widest = max(len(stage.labelsArray[0]) for stage in indexers.stages)
    assembler = VectorAssembler(
        inputCols=[*MEASURE_FEATURES, *[features.INDEX_COLUMN[c] for c in INDEXED_FEATURES]],
        outputCol="features")
    forest = RandomForestClassifier(
        labelCol="severity", featuresCol="features", numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH,
        impurity="gini", maxBins=max(32, widest + 2), seed=seed)
    fitted = forest.fit(assembler.transform(indexers.transform(train)))
    return PipelineModel(stages=[*indexers.stages, assembler, fitted])


def words() -> PipelineModel:
    """Tokenizer and stop-word remover, ``description`` to ``terms``; they learn nothing from rows."""
    return PipelineModel(stages=[features.tokenizer("description", "tokens"), features.stop_word_remover("tokens", "terms")])


def fit_term_counts(train: DataFrame) -> CountVectorizerModel:
    """Raw counts of the most frequent ``terms``."""
    return CountVectorizer(inputCol="terms", outputCol="term_counts", vocabSize=features.VOCABULARY_SIZE, minDF=1.0).fit(train)


def fit_regression(train: DataFrame, penalty: float = 0.0) -> LogisticRegressionModel:
    """Logistic regression on ``term_counts``; ``penalty`` is the strength of a squared-weight penalty."""
    return LogisticRegression(labelCol="severity", featuresCol="term_counts", family="multinomial",
                              regParam=penalty, maxIter=TEXT_ITERATIONS).fit(train)


def fit_text(train: DataFrame, penalty: float = 0.0) -> PipelineModel:
    """Term counts and logistic regression fitted on the `labelled` rows of ``train``, as one model."""
    split = words()
    worded = split.transform(labelled(train))
    counts = fit_term_counts(worded)
    return PipelineModel(stages=[*split.stages, counts, fit_regression(counts.transform(worded), penalty)])


def predict(model: PipelineModel, rows: DataFrame, keep=("id",)) -> DataFrame:
    """``keep`` columns, ``severity`` and ``prediction`` as integers."""
    scored = model.transform(rows)
    return scored.select(
        *keep, F.col("severity").cast("int").alias("severity"),
        F.col("prediction").cast("int").alias("prediction"))


def train(spark: SparkSession, kind: str, complete_rows: DataFrame, path: str | None = None,
          fraction: float = features.SAMPLE_FRACTION, seed: int = features.SEED) -> TrainingRun:
    """Sample, split, fit, save and evaluate one model.

    The model is saved to ``path`` (a fresh folder under the checkpoint root
    by default), and its held-out accuracy and weighted F1 beside it, in
    ``<path>-held-out``.
    """
    rows = training_rows(spark, complete_rows, fraction, seed)
    train_part = rows.where(F.col("split") == "train").drop("split")
    test_part = rows.where(F.col("split") == "test").drop("split")
    model = fit_forest(train_part, seed) if kind == FOREST else fit_text(train_part)
    path = path or new_work_dir(spark, f"severity-{kind}")
    model.write().overwrite().save(path)
    held_out = predict(model, test_part)
    metrics(held_out).coalesce(1).write.mode("overwrite").parquet(f"{path}-held-out")
    return TrainingRun(kind, model, path, held_out)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def class_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by`` columns, ``n_labelled``, ``accuracy`` and ``weighted_f1`` over the rows with a severity.

    Only the counts per pair of severity and prediction leave the rows, at most one
    row per pair of classes and group; every later step works on those counts.
    """
    pairs = predictions.where("severity is not null").groupBy(*by, "severity", "prediction").agg(F.count(F.lit(1)).alias("n"))
    # Each pair counts for its actual and for its predicted class, so that the rows are predicted only once.
    hit = F.when(F.col("severity") == F.col("prediction"), F.col("n")).otherwise(0)
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("severity").alias("label"), F.col("n").alias("actual"), none.alias("predicted"), hit.alias("tp")),
        F.struct(F.col("prediction").alias("label"), none.alias("actual"), F.col("n").alias("predicted"), none.alias("tp")))
    per_label = (pairs.select(*by, F.inline(sides)).groupBy(*by, "label")
                 .agg(*[F.sum(c).alias(c) for c in ("actual", "predicted", "tp")]).where("actual > 0"))
    # F1 = 2PR/(P+R) = 2 tp / (actual + predicted); 0 when there are no hits.
    f1 = 2.0 * F.col("tp") / (F.col("actual") + F.col("predicted"))
    return per_label.groupBy(*by).agg(
        F.sum("actual").alias("n_labelled"),
        (F.sum("tp") / F.sum("actual")).alias("accuracy"),
        (F.sum(f1 * F.col("actual")) / F.sum("actual")).alias("weighted_f1"),
    )


def metrics(predictions: DataFrame) -> DataFrame:
    """``metric, value, n_test``: accuracy and weighted F1 of ``predictions``."""
    each = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("accuracy", "weighted_f1")])
    return class_scores(predictions).select(F.inline(each), F.col("n_labelled").alias("n_test"))


def daily_quality(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Per arrival day and model: the rows scored, those with a severity, and the quality over these.

    ``predictions`` has ``arrival_time``, ``severity`` and a column of predictions per model.
    """
    by = ["day", "model"]
    each = predictions.select(F.to_date("arrival_time").alias("day"), "severity", F.inline(F.array(
        *[F.struct(F.lit(m).alias("model"), F.col(m).alias("prediction")) for m in models])))
    counts = each.groupBy(*by).agg(F.count(F.lit(1)).alias("n_scored"), F.count("severity").alias("n_labelled"))
    return counts.join(class_scores(each, by).drop("n_labelled"), by, "left").select(*by, "n_scored", "n_labelled", "accuracy", "weighted_f1")
