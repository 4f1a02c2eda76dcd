"""Preparing a text corpus for training: filter, de-duplicate, decontaminate, encode.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the last returns their token ids.  ``run`` stores every stage's result in the
shared work folder and reads it again, so a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.llm import bpe, decontamination, jaccard_join, line_dedup, toxicity
from authlens.session import new_work_dir
from authlens.sources.tables import table_path

#: A document that shares more than this part of its text is left to the removal of near-duplicates.
MOST_REMOVED = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity.without_toxic(docs, model)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that recur on many sites.

    Those made up mostly of such lines are copies; they stay whole, so the next stage can recognise them.
    """
    return line_dedup.without_shared_lines(docs, MOST_REMOVED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; those made up of them go."""
    clean = decontamination.remove_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return line_dedup.with_length(clean, docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, the text they decode to, and their digests."""
    return bpe.with_digests(bpe.decode_documents(bpe.encode_documents(docs)), "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
