"""Jobs that prepare features, train the severity models and score tables.

Training jobs save their fitted pipeline under the session's checkpoint
folder (or a path given) and return the held-out predictions; scoring jobs
take a saved model path, and train one first when none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.models import features, selection, severity
from crashlens.plans.feed import distinct_records
from crashlens.plans.quality import raw_accidents
from crashlens.schema import INDEXED_FEATURES
from crashlens.session import checkpoint_root, new_work_dir, stored
from crashlens.sources import feed as feed_source
from crashlens.streaming.store import read_if_written


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id`` and the 15 model columns of every export row, numbers parsed."""
    return features.feature_rows(raw_accidents(spark, data_dir))


def complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with all 15 columns filled."""
    return features.complete(feature_rows(spark, data_dir))


def placed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows with their ``place`` in the export, from which seeded draws are made."""
    placed = raw_accidents(spark, data_dir).withColumn("place", features.row_place())
    return features.complete(features.feature_rows(placed, "place"))


def sample_training_rows(spark: SparkSession, data_dir: str, fraction: float = features.SAMPLE_FRACTION,
                         seed: int = features.SEED) -> DataFrame:
    """The seeded Bernoulli sample of complete rows that training starts from."""
    return features.sample_rows(placed_rows(spark, data_dir), fraction, seed).drop("place")


def split_train_test(spark: SparkSession, data_dir: str, train_weight: float = features.TRAIN_WEIGHT,
                     seed: int = features.SEED) -> DataFrame:
    """Complete rows, each marked ``train`` or ``test`` by a seeded draw."""
    return features.with_split(placed_rows(spark, data_dir), train_weight, seed).drop("place")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical column, each value's count and index, most frequent first."""
    return features.category_index(complete_feature_rows(spark, data_dir))


def index_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes of scorable feed records, fitted on the export.

    Values the export never holds get the extra index of their column.
    """
    fitted = stored(features.category_index(complete_feature_rows(spark, data_dir)), "category-index")
    records = features.scorable(feed_source.decode_feature_records(distinct_records(spark, data_dir)))
    indexed = features.apply_category_index(records, fitted)
    return indexed.select("topic_partition", "record_offset",
                          *[features.INDEX_COLUMN[c] for c in features.CATEGORY_COLUMNS])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, severity, features``: the forest's 12 numbers for each complete row."""
    rows = complete_feature_rows(spark, data_dir)
    fitted = stored(features.category_index(rows, INDEXED_FEATURES), "category-index")
    return features.assemble(features.apply_category_index(rows, fitted, INDEXED_FEATURES))


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of every non-empty description."""
    return features.tokenize(feature_rows(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description tokens without English stop words."""
    return features.remove_stop_words(tokenize_descriptions(spark, data_dir))


def description_term_counts(spark: SparkSession, data_dir: str,
                            size: int = features.VOCABULARY_SIZE) -> DataFrame:
    """Per row, the count of each vocabulary term in its description."""
    return features.term_counts(remove_stop_words(spark, data_dir), size)


def train_model(spark: SparkSession, data_dir: str, kind: str, path: str | None = None) -> severity.TrainingRun:
    return severity.train(spark, kind, placed_rows(spark, data_dir), path or model_path(spark, data_dir, kind))


def model_path(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Where the model of a data folder is saved under the checkpoint root.

    The name holds a digest of the export's files with their sizes and times, so
    that a changed export gets a new model.
    """
    files = raw_accidents(spark, data_dir).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    digest = files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0] or 0
    return f"{checkpoint_root(spark)}/crashlens/models/{kind}-{digest % 2**64:016x}"


def saved_model_path(spark: SparkSession, data_dir: str, kind: str) -> str:
    """The saved model of ``data_dir``, whichever process trained it; trained now if there is none."""
    path = model_path(spark, data_dir, kind)
    if read_if_written(spark, f"{path}-held-out") is None:  # written last
        train_model(spark, data_dir, kind, path)
    return path


def train_severity_forest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train and save the forest; return ``id, severity, prediction`` of held-out rows."""
    return train_model(spark, data_dir, severity.FOREST, path).held_out


def train_severity_text_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train and save the description model; return held-out predictions."""
    return train_model(spark, data_dir, severity.TEXT, path).held_out


def _predict_batch(spark: SparkSession, data_dir: str, kind: str, model_path: str | None) -> DataFrame:
    model = severity.load(model_path or saved_model_path(spark, data_dir, kind))
    return severity.predict(model, complete_feature_rows(spark, data_dir))


def predict_severity_forest_batch(spark: SparkSession, data_dir: str,
                                  model_path: str | None = None) -> DataFrame:
    """Score every complete export row with the saved forest."""
    return _predict_batch(spark, data_dir, severity.FOREST, model_path)


def predict_severity_text_batch(spark: SparkSession, data_dir: str,
                                model_path: str | None = None) -> DataFrame:
    """Score every complete export row with the saved description model."""
    return _predict_batch(spark, data_dir, severity.TEXT, model_path)


def severity_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy and weighted F1 of both models, freshly trained."""
    parts = []
    for kind in (severity.FOREST, severity.TEXT):
        run = train_model(spark, data_dir, kind)
        parts.append(severity.metrics(run.held_out).select(
            F.lit(kind).alias("model"), "metric", "value", "n_test"))
    return parts[0].unionByName(parts[1])


def select_severity_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Compare the severity models by cross-validation; fit the best on all complete rows and save it."""
    rows = stored(complete_feature_rows(spark, data_dir), "complete-rows")
    scores = selection.cross_validated(rows)
    if not scores.isEmpty():
        selection.fit_chosen(rows, scores).write().overwrite().save(path or new_work_dir(spark, "severity-model"))
    return scores
