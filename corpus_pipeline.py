"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; `run` writes
it as Parquet and reads it again as the next stage's documents.  All stages but
the last return the columns of `documents`.

Results for odd rows, in any stage: a NULL or empty text has no words, so the
first stage rejects it, and later stages leave it as it is or, in packing, make it
one end mark.  Of repeated rows one is left after the near-duplicate stage.
Columns that the stages do not know come through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.line_dedup import remove_boilerplate
from crashlens.llm.near_duplicates import BROADCAST_IDS, near_duplicate_components
from crashlens.llm.packing import packed_sequences
from crashlens.llm.quality_rules import judged
from crashlens.llm.secrets import redacted
from crashlens.llm.storage import written
from crashlens.session import table_path


def _with_text(docs: DataFrame) -> DataFrame:
    """Bring the length column, if there is one, in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    return judged(docs).where("kept").select("document.*")


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines; a document of which no word is left goes."""
    cleaned = remove_boilerplate(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return _with_text(cleaned.select(*(F.col("text" if c == "text" else f"document.`{c}`").alias(c) for c in docs.columns)))


def _few(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Documents without an id are compared too, under a number above all usual ids
    that their text gives them.
    """
    own_number = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    keyed = docs.select(F.struct("*").alias("document"), "text", F.coalesce("doc_id", own_number).alias("key"))
    found = written(near_duplicate_components(keyed, "key"), "groups")
    kept = keyed.join(_few(found.where("component_id != key").select("key")), "key", "left_anti")
    repeated = written(found.where("n_shingles > 0 and component_id = key").groupBy("key").count().where("count > 1").select("key"), "repeated")
    if not repeated.isEmpty():
        repeated = _few(repeated)
        kept = (kept.join(repeated, "key", "left_anti")
                .unionByName(kept.join(repeated, "key", "left_semi").dropDuplicates(["key", "text"])))
    return kept.select("document.*")


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a mark."""
    return _with_text(redacted(docs))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
