"""Aggregate queries over a data folder's ``logon_events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.functions import events as ev
from authlens.operators import aggregates, sketches
from authlens.sources import tables


def trailing_lookback(spark: SparkSession, data_dir: str, window_minutes: float | None = 60) -> DataFrame:
    """Failures of the last hour before the newest failure."""
    kept = aggregates.trailing_lookback(tables.logon_events(spark, data_dir), window_minutes)
    return kept.select("seq", "timestamp", "username", "ip")


def ip_failure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-address failures, distinct accounts and failures per minute (no look-back)."""
    return aggregates.ip_failure_features(ev.failed_logins(tables.logon_events(spark, data_dir)))


def failures_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per address, ranked busiest first."""
    return aggregates.failures_by_ip(tables.logon_events(spark, data_dir))


def top_failing_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten addresses with the most failures."""
    return aggregates.top_failing_ips(tables.logon_events(spark, data_dir))


def failures_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per minute over the whole span, empty minutes as zero."""
    return aggregates.failures_per_minute(tables.logon_events(spark, data_dir))


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals: events, failures, unique addresses, unique accounts."""
    return aggregates.report_kpis(tables.logon_events(spark, data_dir))


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered event."""
    return aggregates.deduplicate_events(tables.logon_events(spark, data_dir))


def classify_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, event_id and event_type of every row."""
    return ev.classify_event_type(tables.logon_events(spark, data_dir)).select("seq", "event_id", "event_type")


def derive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """seq, event_id and the recorded or derived status of every row."""
    return ev.derive_status(tables.logon_events(spark, data_dir)).select("seq", "event_id", "status")


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each query returns; the tests compare the Spark plans with them.

TRAILING_LOOKBACK_SQL = """
WITH latest AS (SELECT max(timestamp) AS l FROM logon_events WHERE event_id = 4625)
SELECT seq, timestamp, username, ip
FROM logon_events, latest
WHERE event_id = 4625 AND timestamp >= l - INTERVAL 60 MINUTE
"""

IP_FAILURE_FEATURES_SQL = """
SELECT ip, count(*) AS total_failures, count(DISTINCT username) AS distinct_user_count,
       CASE WHEN max(timestamp) IS NULL THEN NULL
            ELSE count(*) / greatest(1.0, (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 60000000.0)
       END AS failures_per_min
FROM logon_events WHERE event_id = 4625
GROUP BY ip
"""

FAILURES_BY_IP_SQL = """
SELECT ip, count(*) AS failures,
       row_number() OVER (ORDER BY count(*) DESC, ip) AS rank_no
FROM logon_events WHERE event_id = 4625
GROUP BY ip
"""

TOP_FAILING_IPS_SQL = """
SELECT rank_no, ip, failures FROM (
  SELECT ip, count(*) AS failures,
         row_number() OVER (ORDER BY count(*) DESC, ip) AS rank_no
  FROM logon_events WHERE event_id = 4625
  GROUP BY ip) WHERE rank_no <= 10
"""

FAILURES_PER_MINUTE_SQL = """
WITH f AS (SELECT date_trunc('minute', timestamp) AS m FROM logon_events
           WHERE event_id = 4625 AND timestamp IS NOT NULL),
span AS (SELECT min(m) AS lo, max(m) AS hi FROM f),
axis AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM span WHERE lo IS NOT NULL)
SELECT axis.minute, count(f.m) AS failures
FROM axis LEFT JOIN f ON f.m = axis.minute
GROUP BY axis.minute
"""

REPORT_KPIS_SQL = """
SELECT count(*) AS total_events, count_if(event_id = 4625) AS total_failures,
       count(DISTINCT ip) AS unique_ips, count(DISTINCT username) AS unique_users
FROM logon_events
"""

DEDUPLICATE_EVENTS_SQL = """
SELECT DISTINCT seq, timestamp, event_id, username, ip, status, raw_event FROM logon_events
"""

CLASSIFY_EVENT_TYPE_SQL = """
SELECT seq, event_id,
       CASE WHEN event_id = 4625 THEN 'failed_login'
            WHEN event_id = 4624 THEN 'successful_login' ELSE 'other' END AS event_type
FROM logon_events
"""

DERIVE_STATUS_SQL = """
SELECT seq, event_id,
       CASE WHEN status <> '' THEN status
            WHEN event_id = 4625 THEN 'Failure'
            WHEN event_id = 4624 THEN 'Success' ELSE 'Unknown' END AS status
FROM logon_events
"""


def approx_ip_failure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-address features with a sketched distinct-account count."""
    return sketches.approx_ip_failure_features(tables.logon_events(spark, data_dir))


def approx_report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals with sketched unique counts."""
    return sketches.approx_report_kpis(tables.logon_events(spark, data_dir))


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with at least 1% of all failed logins (one bounded-memory pass)."""
    return sketches.approx_heavy_hitter_ips(tables.logon_events(spark, data_dir))


def approx_failure_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99, 0.999 of failures per minute across addresses."""
    feats = aggregates.ip_failure_features(ev.failed_logins(tables.logon_events(spark, data_dir)))
    return sketches.approx_quantiles(feats, "failures_per_min")


def account_spray_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts failing from five or more addresses within one hour (slow sprays)."""
    return aggregates.account_spray_report(tables.logon_events(spark, data_dir))


ACCOUNT_SPRAY_REPORT_SQL = """
SELECT username, date_trunc('hour', timestamp) AS hour, count(*) AS failures,
       count(DISTINCT ip) AS distinct_ips
FROM logon_events
WHERE event_id = 4625 AND timestamp IS NOT NULL AND username <> ''
GROUP BY username, date_trunc('hour', timestamp)
HAVING count(DISTINCT ip) >= 5
"""
