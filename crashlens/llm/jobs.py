"""Corpus jobs over a data folder: each reads its tables and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    byte_bpe,
    licenses,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secrets,
    sharding,
    vector_codes,
    vector_search,
)
from crashlens.session import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, named by its smallest id."""
    return near_duplicates.near_duplicate_components(_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that many sources share."""
    found = line_dedup.remove_boilerplate(_table(spark, data_dir, "documents"))
    return found.select("document.doc_id", "text", "n_lines", "n_removed")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every 50th vector id."""
    return vector_search.top_k(_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts that all have the corpus's mixture of sources."""
    return (sharding.sharded_documents(_table(spark, data_dir, "documents"), shards=16)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's token ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality_classifier.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which part of each document stands where in which training sequence."""
    return packing.packed_sequences(_table(spark, data_dir, "documents"), with_ids=False)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    found = quality_rules.judged(_table(spark, data_dir, "documents"), returned=["doc_id"])
    return found.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "suspicious")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document."""
    return secrets.secret_spans(_table(spark, data_dir, "documents"))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences every document names or quotes."""
    return licenses.license_scan(_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one holds already, and a digest of the rest."""
    found = repeated_passages.without_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """An eight-byte code for every vector, and what the code loses."""
    return vector_codes.vector_codes(_table(spark, data_dir, "embeddings"))
