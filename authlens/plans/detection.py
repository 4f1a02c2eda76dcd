"""Detection queries over a data folder's ``logon_events`` table.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.functions import events as ev
from authlens.operators import aggregates, bursts
from authlens.operators.numbering import ordered_row_number
from authlens.session import checkpointed
from authlens.sources import tables

PAGE_SIZE = 10


def failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed-login rows (code 4625), copies and null times kept."""
    events = tables.logon_events(spark, data_dir)
    return ev.failed_logins(events).select("seq", "timestamp", "username", "ip", "status")


def failures_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures numbered overall and per address in (time, seq) order."""
    return aggregates.failures_in_time_order(tables.logon_events(spark, data_dir))


def ip_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address alerts: 5 failures within 2 minutes, each alert consuming its failures."""
    return bursts.ip_bursts(tables.logon_events(spark, data_dir))


def username_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account alerts: 5 failures within 10 minutes across any addresses."""
    return bursts.username_bursts(tables.logon_events(spark, data_dir))


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert's distinct accounts (address alerts) or addresses (account alerts)."""
    return bursts.alert_context(tables.logon_events(spark, data_dir))


def bruteforce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full alert table with sample lists."""
    return bursts.bruteforce_alerts(tables.logon_events(spark, data_dir))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert counts for thresholds 3, 5, 10 and windows of 1, 2, 5, 10 minutes, per rule kind."""
    return bursts.threshold_sweep(tables.logon_events(spark, data_dir))


def page_of_alerts(alerts: DataFrame, page: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    """Alerts numbered by (flag_type, flag_value, alert_no); only the requested page is kept."""
    first, last = page * size + 1, (page + 1) * size
    alerts = checkpointed(alerts)
    numbered = ordered_row_number(
        alerts, "row_no", [F.col("flag_type"), F.col("flag_value"), F.col("alert_no")], keep_range=(first, last))
    return numbered.select("row_no", *alerts.columns)


def alerts_page(spark: SparkSession, data_dir: str, page: int = 0) -> DataFrame:
    """One dashboard page (ten rows) of the alert table."""
    return page_of_alerts(bursts.bruteforce_alerts(tables.logon_events(spark, data_dir)), page)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard cards: events, failed logins, unique addresses, number of alerts."""
    events = tables.logon_events(spark, data_dir)
    return aggregates.dashboard_kpis(events, bursts.alert_total(events))


# Reference SQL (DuckDB dialect, tables as views under their names).  The
# consuming rule is a recursive walk: from each key's first candidate, take
# the smallest candidate at least k rows later, until none is left.

def _burst_walk_sql(flag_type: str, key: str, value: str, k: int, window_seconds: int,
                    source: str = "logon_events", name: str | None = None) -> str:
    return _walk_body(flag_type, key, value, k, window_seconds, source).replace(
        "_{KIND}", "_" + (name or flag_type))


def _walk_body(flag_type: str, key: str, value: str, k: int, window_seconds: int, source: str) -> str:
    return f"""
f_{{KIND}} AS (
  SELECT {key} AS key, timestamp AS t, seq, {value} AS value FROM {source}
  WHERE event_id = 4625 AND timestamp IS NOT NULL AND {key} <> ''),
n_{{KIND}} AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY t, seq) AS rn,
         lag(t, {k - 1}) OVER (PARTITION BY key ORDER BY t, seq) AS first_t
  FROM f_{{KIND}}),
c_{{KIND}} AS (
  SELECT * FROM n_{{KIND}}
  WHERE first_t IS NOT NULL AND t - first_t <= INTERVAL {window_seconds} SECOND),
acc_{{KIND}}(key, rn) AS (
  SELECT key, min(rn) FROM c_{{KIND}} GROUP BY key
  UNION ALL
  SELECT a.key, (SELECT min(c.rn) FROM c_{{KIND}} c WHERE c.key = a.key AND c.rn >= a.rn + {k})
  FROM acc_{{KIND}} a
  WHERE EXISTS (SELECT 1 FROM c_{{KIND}} c WHERE c.key = a.key AND c.rn >= a.rn + {k})),
alerts_{{KIND}} AS (
  SELECT '{flag_type}' AS flag_type, a.key AS flag_value,
         row_number() OVER (PARTITION BY a.key ORDER BY a.rn) AS alert_no,
         c.first_t AS first_seen, c.t AS last_seen, {k} AS count
  FROM acc_{{KIND}} a JOIN c_{{KIND}} c ON c.key = a.key AND c.rn = a.rn),
samples_{{KIND}} AS (
  SELECT alert_no, flag_value, list(value ORDER BY t, seq) AS samples FROM (
    SELECT al.alert_no, al.flag_value, n.value, n.t, n.seq,
           row_number() OVER (PARTITION BY al.flag_value, al.alert_no, n.value ORDER BY n.t, n.seq) AS first_k
    FROM alerts_{{KIND}} al JOIN n_{{KIND}} n
      ON n.key = al.flag_value AND n.t BETWEEN al.first_seen AND al.last_seen)
  WHERE first_k = 1
  GROUP BY alert_no, flag_value)"""


_IP_WALK = _burst_walk_sql("ip", "ip", "username", 5, 120)
_USER_WALK = _burst_walk_sql("username", "username", "ip", 5, 600)

IP_BURSTS_SQL = f"""
WITH RECURSIVE {_IP_WALK}
SELECT flag_type, flag_value, alert_no, first_seen, last_seen, count FROM alerts_ip
"""

USERNAME_BURSTS_SQL = f"""
WITH RECURSIVE {_USER_WALK}
SELECT flag_type, flag_value, alert_no, first_seen, last_seen, count FROM alerts_username
"""

BRUTEFORCE_ALERTS_SQL = f"""
WITH RECURSIVE {_IP_WALK}, {_USER_WALK},
alerts AS (
  SELECT a.*, [a.flag_value] AS sample_ips, s.samples AS sample_users
  FROM alerts_ip a JOIN samples_ip s USING (alert_no, flag_value)
  UNION ALL
  SELECT a.*, s.samples AS sample_ips, [a.flag_value] AS sample_users
  FROM alerts_username a JOIN samples_username s USING (alert_no, flag_value))
SELECT * FROM alerts
"""

ALERT_CONTEXT_SQL = f"""
WITH RECURSIVE {_IP_WALK}, {_USER_WALK},
alerts AS (
  SELECT a.*, [a.flag_value] AS sample_ips, s.samples AS sample_users
  FROM alerts_ip a JOIN samples_ip s USING (alert_no, flag_value)
  UNION ALL
  SELECT a.*, s.samples AS sample_ips, [a.flag_value] AS sample_users
  FROM alerts_username a JOIN samples_username s USING (alert_no, flag_value))
SELECT flag_type, flag_value, alert_no, sample_ips, sample_users FROM alerts
"""

ALERTS_PAGE_SQL = f"""
WITH RECURSIVE {_IP_WALK}, {_USER_WALK},
alerts AS (
  SELECT a.*, [a.flag_value] AS sample_ips, s.samples AS sample_users
  FROM alerts_ip a JOIN samples_ip s USING (alert_no, flag_value)
  UNION ALL
  SELECT a.*, s.samples AS sample_ips, [a.flag_value] AS sample_users
  FROM alerts_username a JOIN samples_username s USING (alert_no, flag_value)),
numbered AS (
  SELECT row_number() OVER (ORDER BY flag_type, flag_value, alert_no) AS row_no, * FROM alerts)
SELECT * FROM numbered WHERE row_no BETWEEN 1 AND 10
"""

DASHBOARD_KPIS_SQL = f"""
WITH RECURSIVE {_IP_WALK}, {_USER_WALK}
SELECT count(*) AS total_events, count_if(event_id = 4625) AS failed_logins,
       count(DISTINCT ip) AS unique_ips,
       (SELECT count(*) FROM alerts_ip) + (SELECT count(*) FROM alerts_username) AS alerts
FROM logon_events
"""

def _utc_text_sql(col: str) -> str:
    return (f"strftime({col}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({col}) % 1000000 <> 0 "
            f"THEN '.' || lpad(CAST(epoch_us({col}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || '+00:00'")


def _quoted_sql(col: str) -> str:
    return f"array_to_string(list_transform({col}, lambda x: chr(39) || x || chr(39)), ', ')"


ALERT_REPORT_ROWS_SQL = f"""
WITH RECURSIVE {_IP_WALK}, {_USER_WALK},
alerts AS (
  SELECT a.*, [a.flag_value] AS sample_ips, s.samples AS sample_users
  FROM alerts_ip a JOIN samples_ip s USING (alert_no, flag_value)
  UNION ALL
  SELECT a.*, s.samples AS sample_ips, [a.flag_value] AS sample_users
  FROM alerts_username a JOIN samples_username s USING (alert_no, flag_value)),
rows AS (
  SELECT row_number() OVER (ORDER BY flag_type, flag_value, alert_no) AS row_no,
         flag_type AS type, flag_value AS value,
         {_utc_text_sql("first_seen")} AS first_seen, {_utc_text_sql("last_seen")} AS last_seen,
         CAST(count AS VARCHAR) AS count,
         'IPs:[' || {_quoted_sql("sample_ips")} || '] Users:[' || {_quoted_sql("sample_users")} || ']' AS samples
  FROM alerts)
SELECT * FROM rows
UNION ALL
SELECT 1, '-', '-', '-', '-', '-', 'No alerts detected' WHERE NOT EXISTS (SELECT 1 FROM rows)
"""

def _sweep_sql() -> str:
    parts, walks = [], []
    for flag_type, key, value in (("ip", "ip", "username"), ("username", "username", "ip")):
        for k in (3, 5, 10):
            for minutes in (1, 2, 5, 10):
                name = f"{flag_type}_{k}_{minutes}"
                walks.append(_burst_walk_sql(flag_type, key, value, k, minutes * 60, name=name))
                parts.append(f"SELECT '{flag_type}' AS flag_type, {k} AS threshold, {minutes} AS window_minutes, "
                             f"(SELECT count(*) FROM alerts_{name}) AS alerts")
    return "WITH RECURSIVE " + ",".join(walks) + "\n" + "\nUNION ALL\n".join(parts)


ALERT_THRESHOLD_SWEEP_SQL = _sweep_sql()

FAILED_LOGINS_SQL = """
SELECT seq, timestamp, username, ip, status FROM logon_events WHERE event_id = 4625
"""

FAILURES_IN_TIME_ORDER_SQL = """
WITH f AS (SELECT seq, timestamp, ip, username,
                  row_number() OVER (PARTITION BY seq) AS copy_no
           FROM logon_events WHERE event_id = 4625)
SELECT seq, timestamp, ip, username,
       row_number() OVER (ORDER BY timestamp NULLS LAST, seq, copy_no) AS order_no,
       row_number() OVER (PARTITION BY ip ORDER BY timestamp NULLS LAST, seq, copy_no) AS ip_order_no
FROM f
"""
