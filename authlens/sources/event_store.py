"""The stored event table: partitioned writes, idempotent merges and incremental extraction.

Every write goes through Spark's commit protocol, so a table folder holds a
``_SUCCESS`` marker only when it is complete; readers here never read a
folder without it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens import schemas
from authlens.sources import files as fsx
from authlens.sources import xml_logs

log = logging.getLogger(__name__)

RUN_PREFIX = "run-"


def write_partitioned_by_date(events: DataFrame, path: str) -> None:
    """Write events with ``event_date`` (UTC date of timestamp), partitioned by it.

    Replaces the whole table.  Rows without a timestamp form their own
    (default) partition.
    """
    out = events.withColumn("event_date", F.to_date("timestamp"))
    # Each day goes to a few tasks, so a day has a few files and not one from every task.
    salt = F.pmod(F.xxhash64(*events.columns), F.lit(16))
    out.repartition("event_date", salt).write.mode("overwrite").partitionBy("event_date").parquet(path)


def read_partitioned_by_date(spark: SparkSession, path: str, schema: T.StructType, first_day: str | None = None,
                             last_day: str | None = None) -> DataFrame:
    """Read the date-partitioned table of rows with ``schema``; day bounds prune whole partitions."""
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField("event_date", T.DateType())])).parquet(path)
    if first_day is not None:
        df = df.where(F.col("event_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        df = df.where(F.col("event_date") <= F.lit(last_day).cast("date"))
    return df


def merge_batch(spark: SparkSession, store_path: str, batch: DataFrame, key: str = "seq") -> int:
    """Insert the batch's events whose ``key`` is not stored yet; re-deliveries are ignored.

    Each new key is inserted once however often it repeats in the batch.  The
    new rows are appended as new files of the same table, so merging the same
    batch again adds nothing.  Returns the number of rows inserted.
    """
    stored_keys = spark.read.parquet(store_path).select(key)
    fresh = batch.dropDuplicates([key]).join(stored_keys, key, "left_anti")
    staged = f"{store_path.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    # Materialise the new rows before appending, so the anti-join never reads
    # files that this same append is writing.
    fresh.write.mode("overwrite").parquet(staged)
    new_rows = spark.read.parquet(staged)
    n = new_rows.count()
    if n:
        new_rows.write.mode("append").parquet(store_path)
    fsx.remove(spark, staged)
    return n


def log_rejected(rejected: DataFrame) -> None:
    """Log the path of every rejected file."""
    for row in rejected.toLocalIterator():
        log.warning("skipped, not well-formed: %s", row.path)


def extract_and_store(files: DataFrame, table_path: str) -> DataFrame:
    """Extract a log folder into the classified event table and store it.

    The table replaces an earlier one only when it has rows.  Each rejected
    file is logged, and all are written beside the table as
    ``<table>_rejected``.  Returns the extracted rows read back.
    """
    spark = files.sparkSession
    parsed = xml_logs.parse_files(xml_logs.folder_files(files)).cache()
    rejected = parsed.where(~F.col("well_formed")).select("path", "file_id")
    events = xml_logs.classify(_ingest_parsed(parsed))
    found = not events.isEmpty()
    if found:
        events.write.mode("overwrite").parquet(table_path)
    rejected.write.mode("overwrite").parquet(table_path.rstrip("/") + "_rejected")
    log_rejected(spark.read.parquet(table_path.rstrip("/") + "_rejected"))
    parsed.unpersist()
    if not found:
        return spark.createDataFrame([], schemas.EXTRACTED_EVENTS)
    return spark.read.schema(schemas.EXTRACTED_EVENTS).parquet(table_path)


def _ingest_parsed(parsed: DataFrame) -> DataFrame:
    from authlens.functions.events import derived_status_col
    canon = xml_logs.canonical_events(xml_logs.scan_events(parsed))
    return canon.select("path", "position", "timestamp", "event_id", "username", "ip",
                        derived_status_col("status", "event_id").alias("status"), "raw_event")


def load_or_extract(files: DataFrame, table_path: str) -> DataFrame:
    """The stored event table if a complete one exists, else extract, store and return it.

    No staleness check: a complete table is returned as stored.
    """
    spark = files.sparkSession
    if fsx.is_complete(spark, table_path):
        return spark.read.schema(schemas.EXTRACTED_EVENTS).parquet(table_path)
    return extract_and_store(files, table_path)


def _completed_runs(spark: SparkSession, root: str) -> list[str]:
    runs = [d for d in fsx.list_dirs(spark, root) if d.startswith(RUN_PREFIX)]
    return [f"{root.rstrip('/')}/{d}" for d in runs if fsx.is_complete(spark, f"{root.rstrip('/')}/{d}")]


_MANIFEST_COLUMNS = ["kind", *[f.name for f in schemas.EXTRACTED_EVENTS.fields]]


def read_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The event rows of every completed run (incomplete runs are ignored)."""
    runs = _completed_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], schemas.EXTRACTED_EVENTS)
    return (spark.read.parquet(*runs).where(F.col("kind") == "event")
            .select(*[f.name for f in schemas.EXTRACTED_EVENTS.fields]))


def incremental_extract(files: DataFrame, root: str) -> int:
    """Extract only files no completed run has processed; append their events as a new run.

    A run writes its events and one manifest row per processed file (rejected
    files included) into one folder, committed atomically by Spark.  A run
    stopped part-way leaves no marker, is ignored and is redone next time, so
    no file is lost or repeated.  Returns the number of files processed.
    """
    spark = files.sparkSession
    runs = _completed_runs(spark, root)
    selected = xml_logs.folder_files(files)
    if runs:
        done = spark.read.parquet(*runs).where(F.col("kind") == "file").select("path").distinct()
        selected = selected.join(done, "path", "left_anti")
    parsed = xml_logs.parse_files(selected).cache()
    n_files = parsed.count()
    if n_files == 0:
        parsed.unpersist()
        return 0
    events = xml_logs.classify(_ingest_parsed(parsed)).withColumn("kind", F.lit("event"))
    manifest = parsed.select(F.lit("file").alias("kind"), "path")
    for f in schemas.EXTRACTED_EVENTS.fields:
        if f.name != "path":
            manifest = manifest.withColumn(f.name, F.lit(None).cast(f.dataType))
    out = events.select(*_MANIFEST_COLUMNS).unionByName(manifest.select(*_MANIFEST_COLUMNS))
    out.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{RUN_PREFIX}{uuid.uuid4().hex}")
    parsed.unpersist()
    return n_files
