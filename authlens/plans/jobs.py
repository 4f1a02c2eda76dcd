"""Jobs with sinks: extraction, CSV files, stored tables and the report/dashboard refresh.

Query functions take ``(spark, data_dir)``; output goes to a fresh folder
under the session's shared root (its checkpoint directory), so repeated runs
never clash.  The ``*_to`` functions take explicit locations.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.functions import events as ev
from authlens.operators import aggregates, anomaly, bursts, geo, reports
from authlens.session import new_work_dir
from authlens.sources import csv_io, event_store, reparse, tables, xml_logs



def extract_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the log folder into the classified event table, store it and return it."""
    files = tables.event_xml(spark, data_dir)
    return event_store.extract_and_store(files, new_work_dir(spark, "events"))


def extract_encoded_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a folder of exported files in mixed encodings, store the event table and return it."""
    return event_store.extract_and_store(tables.event_files(spark, data_dir), new_work_dir(spark, "encoded-events"))


def parsed_events_csv_to(files: DataFrame, csv_path: str) -> DataFrame:
    """Parse a log folder, write the six parsed columns as one headed CSV, read it back."""
    spark = files.sparkSession
    parsed = xml_logs.ingest_folder(files).select(*[f.name for f in csv_io.PARSED_CSV_SCHEMA.fields])
    csv_io.write_csv(parsed, csv_path)
    return csv_io.read_csv(spark, csv_path, csv_io.PARSED_CSV_SCHEMA)


def parsed_events_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's parsed events written as CSV and read back."""
    return parsed_events_csv_to(tables.event_xml(spark, data_dir), new_work_dir(spark, "parsed-csv"))


def alerts_csv_to(events: DataFrame, csv_path: str) -> DataFrame:
    """Write the alert table as CSV (JSON lists), replacing the file; return it read back."""
    csv_io.write_alerts_csv(bursts.bruteforce_alerts(ev.with_arrival_order(events)), csv_path)
    return csv_io.read_alerts_csv(events.sparkSession, csv_path)


def alerts_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table of logon_events written as CSV and read back."""
    return alerts_csv_to(tables.logon_events(spark, data_dir), new_work_dir(spark, "alerts-csv"))


def bruteforce_detection_to(files: DataFrame, out_dir: str) -> DataFrame:
    """Extract and store the folder's events, detect bursts and store the alerts (CSV).

    Returns the alert table.  Copies of a file contribute their failures again.
    """
    events = event_store.extract_and_store(files, f"{out_dir}/events")
    alerts = bursts.bruteforce_alerts(ev.with_arrival_order(events))
    alerts = alerts.persist(StorageLevel.MEMORY_AND_DISK)
    csv_io.write_alerts_csv(alerts, f"{out_dir}/alerts_csv")
    return alerts


def bruteforce_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Command-line detection job over the folder of ``event_xml``."""
    return bruteforce_detection_to(tables.event_xml(spark, data_dir), new_work_dir(spark, "detect"))


def anomaly_detection_to(files: DataFrame, out_dir: str,
                         window_minutes: float = anomaly.REPORT_WINDOW_MINUTES,
                         contamination: float = anomaly.REPORT_CONTAMINATION) -> DataFrame:
    """Extract and store the events, score the last two hours and return the flagged addresses."""
    events = event_store.extract_and_store(files, f"{out_dir}/events")
    return anomaly.flagged(anomaly.anomalous_ips(events, window_minutes, contamination))


def anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Command-line anomaly job over the folder of ``event_xml``."""
    return anomaly_detection_to(tables.event_xml(spark, data_dir), new_work_dir(spark, "anomaly"))


def load_or_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events when complete, else extracted and stored (first run here)."""
    table = new_work_dir(spark, "stored-events")
    files = tables.event_xml(spark, data_dir)
    event_store.load_or_extract(files, table)
    return event_store.load_or_extract(files, table)


def partitioned_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """logon_events with event_type and event_date, stored by date and read back."""
    path = new_work_dir(spark, "by-date")
    events = ev.classify_event_type(tables.logon_events(spark, data_dir)).select(
        "seq", "timestamp", "event_id", "event_type", "username", "ip", "status", "raw_event")
    event_store.write_partitioned_by_date(events, path)
    return event_store.read_partitioned_by_date(spark, path, events.schema).select(
        "seq", "timestamp", "event_id", "event_type", "username", "ip", "status", "raw_event",
        "event_date")


def reparse_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table rebuilt from the XML text kept with each event, and which fields changed."""
    return reparse.rebuild_event_table(tables.logon_events(spark, data_dir), new_work_dir(spark, "reparsed")).drop("raw_event")


def _write_tables(named: dict[str, DataFrame], out_dir: str) -> DataFrame:
    spark = next(iter(named.values())).sparkSession
    counts = []
    for name, df in named.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_report_tables_to(files: DataFrame, prefixes: DataFrame, out_dir: str) -> DataFrame:
    """Load or extract the events once, recompute and write every report table.

    Returns (table_name, row_count) for the eight tables written.
    """
    events = event_store.load_or_extract(files, f"{out_dir}/events")
    # The tables need no event's own text, by far the largest column.
    events = ev.with_arrival_order(events).drop("raw_event").persist(StorageLevel.MEMORY_AND_DISK)
    alerts = bursts.bruteforce_alerts(events).persist(StorageLevel.MEMORY_AND_DISK)
    scored = anomaly.anomalous_ips(events, anomaly.REPORT_WINDOW_MINUTES,
                                   anomaly.REPORT_CONTAMINATION).persist(StorageLevel.MEMORY_AND_DISK)
    named = {
        "alerts": alerts,
        "anomalies": scored,
        "failures_by_ip": aggregates.failures_by_ip(events),
        "failures_per_minute": aggregates.failures_per_minute(events),
        "kpis": aggregates.report_kpis(events),
        "attacker_positions": geo.attacker_positions(events, prefixes),
        "alert_rows": reports.alert_report_rows(alerts),
        "anomaly_rows": reports.anomaly_report_rows(scored),
    }
    return _write_tables(named, out_dir)


def refresh_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refresh over the folder of ``event_xml``."""
    return refresh_report_tables_to(tables.event_xml(spark, data_dir), tables.geo_prefixes(spark, data_dir),
                                    new_work_dir(spark, "report"))


def dashboard_tables_refresh_to(files: DataFrame, prefixes: DataFrame, out_dir: str) -> DataFrame:
    """Dashboard start-up/refresh: write the six dashboard tables and return their row counts."""
    events = event_store.load_or_extract(files, f"{out_dir}/events")
    # The tables need no event's own text, by far the largest column.
    events = ev.with_arrival_order(events).drop("raw_event").persist(StorageLevel.MEMORY_AND_DISK)
    alerts = bursts.bruteforce_alerts(events).persist(StorageLevel.MEMORY_AND_DISK)
    named = {
        "kpis": aggregates.dashboard_kpis(events, alerts.agg(F.count(F.lit(1)).alias("alerts"))),
        "alerts": alerts,
        "anomalies": anomaly.anomalous_ips(events, anomaly.REPORT_WINDOW_MINUTES,
                                           anomaly.REPORT_CONTAMINATION),
        "failures_by_ip": aggregates.failures_by_ip(events),
        "failures_per_minute": aggregates.failures_per_minute(events),
        "first_events": geo.attacker_first_events(events, prefixes),
    }
    return _write_tables(named, out_dir)


def dashboard_tables_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard refresh over the folder of ``event_xml`` and the prefix table."""
    return dashboard_tables_refresh_to(tables.event_xml(spark, data_dir), tables.geo_prefixes(spark, data_dir),
                                       new_work_dir(spark, "dashboard"))


def alert_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's alert section as text rows."""
    return reports.alert_report_rows(bursts.bruteforce_alerts(tables.logon_events(spark, data_dir)))


def anomaly_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's anomaly section as text rows (120 minutes, 0.1)."""
    scored = anomaly.anomalous_ips(tables.logon_events(spark, data_dir), anomaly.REPORT_WINDOW_MINUTES,
                                   anomaly.REPORT_CONTAMINATION)
    return reports.anomaly_report_rows(scored)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events behind a ten-minute watermark over event time, in arrival (seq) order."""
    from authlens.operators import lateness
    return lateness.late_events(tables.logon_events(spark, data_dir))


def incremental_files_to(files: DataFrame, root: str) -> DataFrame:
    """Process the folder's not-yet-processed files into the run table and return all rows."""
    event_store.incremental_extract(files, root)
    return event_store.read_incremental(files.sparkSession, root)



# Reference SQL (DuckDB dialect) for the jobs whose result can be stated in SQL.

LATE_EVENT_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT seq, timestamp FROM logon_events),
w AS (SELECT seq, timestamp,
             max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS watermark
      FROM d)
SELECT seq, timestamp, watermark,
       (epoch_us(watermark) - epoch_us(timestamp)) / 1000000.0 AS lateness_seconds
FROM w WHERE timestamp IS NOT NULL AND timestamp < watermark
"""

PARTITIONED_EVENT_STORE_SQL = """
SELECT seq, timestamp, event_id,
       CASE WHEN event_id = 4625 THEN 'failed_login'
            WHEN event_id = 4624 THEN 'successful_login' ELSE 'other' END AS event_type,
       username, ip, status, raw_event, CAST(timestamp AS DATE) AS event_date
FROM logon_events
"""
