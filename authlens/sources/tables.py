"""Readers for the stored tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens import schemas
from authlens.session import ship_package
from authlens.sources.encodings import document_text


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    # Minutes, hours and dates are UTC throughout.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(data_dir, name))
    # Cast to the declared types: stored instants may carry no zone, and a
    # declared schema keeps every job independent of how a file was written.
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def logon_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed logon event table: seq, timestamp, event_id, username, ip, status, raw_event."""
    return _read(spark, data_dir, "logon_events", schemas.LOGON_EVENTS)


def event_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """A log folder as a table: file_id, path (relative), modified_at, content."""
    return _read(spark, data_dir, "event_xml", schemas.EVENT_XML)


def geo_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered address-prefix location table."""
    return _read(spark, data_dir, "geo_prefixes", schemas.GEO_PREFIXES)


def event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A folder of exported log files in the shape of :func:`event_xml`, decoded from their raw bytes."""
    ship_package(spark)
    files = spark.read.parquet(table_path(data_dir, "event_files")).withColumn("content", document_text("content"))
    return files.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.EVENT_XML.fields])
