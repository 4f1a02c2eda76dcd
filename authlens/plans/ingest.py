"""Ingest queries over a data folder's ``event_xml`` table (a log folder as a table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.session import checkpointed
from authlens.sources import tables, xml_logs
from authlens.sources.event_store import log_rejected


def _folder_events(spark: SparkSession, data_dir: str) -> DataFrame:
    files = xml_logs.folder_files(tables.event_xml(spark, data_dir))
    return xml_logs.scan_events(xml_logs.parse_files(files))


def system_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event code and creation-time text (and instant) of every event in the folder."""
    return xml_logs.system_fields(_folder_events(spark, data_dir))


def eventdata_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, address and status from the named Data values of every event."""
    return xml_logs.eventdata_aliases(_folder_events(spark, data_dir))


def child_tag_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and address after the plain child-element fallback."""
    return xml_logs.child_tag_fallback(_folder_events(spark, data_dir))


def raw_event_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's exact source text."""
    return _folder_events(spark, data_dir).select("path", "position", "raw_event")


def canonical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed six-column rows before status derivation."""
    return xml_logs.canonical_events(_folder_events(spark, data_dir))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation-time text and its UTC instant for every event."""
    return xml_logs.system_fields(_folder_events(spark, data_dir)).select(
        "path", "position", "time_text", "timestamp")


def normalize_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address text of each event and its canonical form."""
    return xml_logs.ip_texts(_folder_events(spark, data_dir))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per read file: accepted, events, and counts of missing fields."""
    return xml_logs.ingest_quality(tables.event_xml(spark, data_dir))


def log_directory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's six-column event table with path and position."""
    return xml_logs.ingest_folder(tables.event_xml(spark, data_dir))


def xml_event_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Event element of every well-formed .xml document, with its source text."""
    return xml_logs.xml_documents_scan(tables.event_xml(spark, data_dir))


def rootless_fragment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events of decoded EVTX text files."""
    return xml_logs.fragment_files_ingest(tables.event_xml(spark, data_dir))


def malformed_file_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The read files that are not well-formed, each logged by its path."""
    rejected = checkpointed(xml_logs.rejected_files(tables.event_xml(spark, data_dir)))
    log_rejected(rejected)
    return rejected
