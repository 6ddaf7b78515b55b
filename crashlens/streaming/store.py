"""Tables that a stream writes, in folders ``arrival_day=<day>/batch_id=<id>``.

When Spark runs a micro-batch again after a failure (same id, same input), it
replaces its own folders instead of adding rows.  The arrival day comes first, so
that a micro-batch opens and lists the folders of its own days only, however long
the job has run.  A record that is read twice keeps its arrival time, so copies
are found there too.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crashlens.schema import FEED_KEY

ARRIVAL_DAY = "arrival_day"


def read_if_written(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException:
        return None


def with_arrival_day(records: DataFrame, time_col: str = "arrival_time") -> DataFrame:
    return records.withColumn(ARRIVAL_DAY, F.to_date(time_col))


def days_of(records: DataFrame) -> list[dt.date | None]:
    """The arrival days of some records of one micro-batch."""
    return [r[0] for r in records.select(ARRIVAL_DAY).distinct().collect()]


class BatchTable:
    """A Parquet table whose rows have an arrival day and the id of the micro-batch that wrote them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows in place of those it wrote before."""
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(ARRIVAL_DAY, "batch_id").parquet(self.root))

    def rows(self, days: list[dt.date | None] | None = None, upto: int | None = None) -> DataFrame | None:
        """All rows, or those of some days and of micro-batches up to ``upto``; None if nothing is written there."""
        if days is None:
            found = read_if_written(self.spark, self.root)
        else:
            folders = [f"{self.root}/{ARRIVAL_DAY}={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days]
            parts = [part for folder in folders if (part := read_if_written(self.spark, folder, basePath=self.root)) is not None]
            found = reduce(DataFrame.unionByName, [part.withColumn(ARRIVAL_DAY, F.col(ARRIVAL_DAY).cast("date")) for part in parts]) if parts else None
        return found if found is None or upto is None else found.where(F.col("batch_id") <= upto)

    def new_records(self, records: DataFrame, batch_id: int, days: list[dt.date | None]) -> DataFrame:
        """``records`` without those that an earlier micro-batch wrote."""
        earlier = self.rows(days, batch_id - 1)
        if earlier is None:
            return records
        return records.join(earlier.select(*FEED_KEY), list(FEED_KEY), "left_anti")
