"""Choosing a severity model by cross-validation.

Rows are dealt into folds by a seeded hash of their whole content, so identical
rows share a fold and no model is tested on a row it was fitted on.  Every candidate
sees the same folds, and predicts each row with features and weights fitted on
the other folds.  Descriptions are split into terms once, and counted once per fold for
both text models.  Several fits run at a time, as one alone leaves cores idle.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.models import features, severity
from crashlens.session import stored

FOLDS = 3
#: The text candidates with the strength of their squared-weight penalty.
PENALTIES = {"text": 0.0, "text_l2": 0.01}
#: How many folds' candidates are fitted at a time.
PARALLEL_FITS = 4


def _parts(rows: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """The rows to learn from and those to predict."""
    return severity.labelled(rows.where(F.col("fold") != fold)), rows.where(F.col("fold") == fold)


def _forest_predictions(dealt: DataFrame, fold: int) -> list[DataFrame]:
    train, test = _parts(dealt, fold)
    return [severity.predict(severity.fit_forest(train), test, ()).withColumn("candidate", F.lit("forest"))]


def _text_predictions(dealt: DataFrame, fold: int) -> list[DataFrame]:
    counts = severity.fit_term_counts(_parts(dealt, fold)[0])
    # Without its metadata, which would repeat the vocabulary in every file.
    vector = F.col("term_counts").alias("term_counts", metadata={})
    train, test = _parts(stored(counts.transform(dealt).select("severity", "fold", vector), "term-counts"), fold)
    return [severity.predict(severity.fit_regression(train, penalty), test, ()).withColumn("candidate", F.lit(name))
            for name, penalty in PENALTIES.items()]


def with_fold(rows: DataFrame, folds: int = FOLDS, seed: int = features.SEED) -> DataFrame:
    return rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(folds)))


def cross_validated(rows: DataFrame, folds: int = FOLDS, seed: int = features.SEED) -> DataFrame:
    """``candidate, n_rows, accuracy, weighted_f1, chosen``: the quality of each candidate over all rows.

    Rows are not predicted if the other folds hold none to learn from; without any rows there is no candidate.
    """
    dealt = stored(severity.words().transform(with_fold(rows, folds, seed)).drop("description", "tokens"), "folds")
    parts = [dealt.where("false").select(F.col("severity").cast("int"), F.lit(0).alias("prediction"), F.lit("").alias("candidate"))]
    learnable = [fold for fold in range(folds) if not _parts(dealt, fold)[0].isEmpty()]
    fits = [(predictions, fold) for predictions in (_text_predictions, _forest_predictions) for fold in learnable]
    with ThreadPool(PARALLEL_FITS) as pool:
        run = inheritable_thread_target(rows.sparkSession)(lambda fit: fit[0](dealt, fit[1]))
        parts += [part for found in pool.map(run, fits, chunksize=1) for part in found]
    scores = stored(severity.class_scores(reduce(DataFrame.unionByName, parts), ["candidate"]), "cross-validation")
    best = scores.orderBy(F.desc("weighted_f1"), "candidate").first()
    chosen = F.col("candidate") == (best.candidate if best else None)
    return scores.select("candidate", F.col("n_labelled").alias("n_rows"), "accuracy", "weighted_f1", chosen.alias("chosen"))


def fit_chosen(rows: DataFrame, scores: DataFrame) -> PipelineModel:
    """The chosen candidate, fitted on all rows."""
    name = scores.where("chosen").first().candidate
    return severity.fit_forest(rows) if name == "forest" else severity.fit_text(rows, PENALTIES[name])
