"""Continuous ingest of log files landing in a folder.

Each micro-batch takes the new files (the file source records which files it
has handed out in the stream's checkpoint, so each file is processed once,
also across restarts), reads each in the encoding it was written in, parses
them with the same rules as the batch extraction and appends their events;
files that are not well-formed add no rows, are logged and are listed in a side
table.  Spark's file source does not list names starting with '_' or '.'; a
folder that arrives as rows of a table may hold files of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens import schemas
from authlens.session import ship_package
from authlens.sources import xml_logs
from authlens.sources.encodings import document_text
from authlens.sources.event_store import log_rejected
from authlens.streaming.batch_state import BatchState

REJECTED = schemas.T.StructType([schemas.T.StructField("path", schemas.T.StringType()),
                                 schemas.T.StructField("file_id", schemas.T.LongType())])


_FILES = "path string, modificationTime timestamp, length long, content binary"
_FILE_ROWS = "file_id long, path string, modified_at timestamp, content binary"


def read_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 20) -> DataFrame:
    """New files of ``landing`` as rows shaped like the log-folder table."""
    ship_package(spark)
    raw = (spark.readStream.format("binaryFile").schema(_FILES)
           .option("maxFilesPerTrigger", files_per_batch).load(landing.rstrip("/")))
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        document_text("content").alias("content"))


def read_table_stream(spark: SparkSession, landing: str, tables_per_batch: int | None = 1) -> DataFrame:
    """Log files that arrive as rows (``file_id``, ``path``, ``modified_at``, ``content`` in bytes) of Parquet files.

    Paths stay as stored, whatever characters they hold.  ``landing`` may be a pattern.
    Without ``tables_per_batch`` a micro-batch takes every Parquet file that is there.
    """
    ship_package(spark)
    reader = spark.readStream.schema(_FILE_ROWS)
    if tables_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", tables_per_batch)
    rows = reader.parquet(landing)
    return rows.withColumn("content", document_text("content"))


def ingest_handler(state_root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        state = BatchState(batch.sparkSession, state_root)
        parsed = xml_logs.parse_files(xml_logs.folder_files(batch)).persist()
        state.write("rejected", batch_id, parsed.where(~F.col("well_formed")).select("path", "file_id"))
        events = xml_logs.classify(xml_logs.canonical_events(xml_logs.scan_events(parsed)).select(
            "path", "position", "timestamp", "event_id", "username", "ip",
            xml_logs.derived_status_col("status", "event_id").alias("status"), "raw_event"))
        state.write("events", batch_id, events)
        log_rejected(batch.sparkSession.read.parquet(state.path("rejected", batch_id)))
        parsed.unpersist()
    return handle


def ingested_events(spark: SparkSession, state_root: str) -> DataFrame:
    return BatchState(spark, state_root).read("events", schemas.EXTRACTED_EVENTS)


def rejected_files(spark: SparkSession, state_root: str) -> DataFrame:
    return BatchState(spark, state_root).read("rejected", REJECTED)
