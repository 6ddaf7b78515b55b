"""Score the accident feed as a stream with saved severity models.

The models are loaded once, when the job is made, and applied in
``foreachBatch``.  A micro-batch that runs again replaces its own predictions,
and a record that an earlier micro-batch scored is skipped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.models import features, severity
from crashlens.schema import FEED_KEY, FEED_SCHEMA
from crashlens.sources import feed as feed_source
from crashlens.streaming.store import BatchTable, days_of, with_arrival_day


def score(models: dict[str, PipelineModel], feed: DataFrame) -> DataFrame:
    """The scorable records of ``feed`` with one column of predictions per model.

    A record is scorable if it has 47 fields and every feature but severity.
    """
    rows = features.scorable(feed_source.decode_feature_records(feed, "arrival_time"))
    inputs = rows.columns
    for column, model in models.items():
        rows = model.transform(rows).select(*inputs, F.col("prediction").cast("int").alias(column))
        inputs = rows.columns
    return rows.select(*FEED_KEY, "arrival_time", "id", F.col("severity").cast("int").alias("severity"), *models)


class ScoringJob:
    """A stream that writes the predictions of saved models per micro-batch."""

    def __init__(self, spark: SparkSession, model_paths: dict[str, str], work_dir: str):
        """``model_paths`` maps each column of predictions to its saved model."""
        self.spark = spark
        self.models = {column: severity.load(path) for column, path in model_paths.items()}
        self.work_dir = work_dir.rstrip("/")
        self.scored = BatchTable(spark, f"{self.work_dir}/predictions")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = with_arrival_day(feed_source.deduplicate_records(batch)).persist()
        new = self.scored.new_records(records, batch_id, days_of(records))
        self.scored.write(with_arrival_day(score(self.models, new)), batch_id)
        records.unpersist()

    def predictions(self) -> DataFrame:
        """Key, arrival time, ``id``, ``severity`` and the predictions of every scored record."""
        rows = self.scored.rows()
        if rows is None:
            return score(self.models, self.spark.createDataFrame([], FEED_SCHEMA))
        return rows.select(*FEED_KEY, "arrival_time", "id", "severity", *self.models)

    def start(self, feed: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        writer = feed.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.work_dir}/checkpoint")
        return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()
