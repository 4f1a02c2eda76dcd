"""The corpus operators applied to the stored tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm import (bpe, decontamination, jaccard_join, language_id, lexical_search, license_scan, line_dedup, toxicity, url_filter,
                          vector_dedup, whitening)
from authlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents"))
    return bpe.with_digests(bpe.decode_documents(encoded))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many words, and of which items."""
    found = decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    documents = _table(spark, data_dir, "documents")
    held_out = _held_out(4, 2)
    models = language_id.fit(documents.where(~held_out))
    return language_id.identify(documents, models).withColumn("held_out", held_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the others."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _held_out(5, 0)
    model = toxicity.fit(documents, labels.where(~held_out))
    return toxicity.score(documents, model).withColumn("held_out", held_out)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part, dealt by a checksum of its id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return line_dedup.remove_shared_lines(_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point in nearly the same direction."""
    return vector_dedup.similar_vectors(_table(spark, data_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings' first 16 uncorrelated components of variance one."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
