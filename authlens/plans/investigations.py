"""Queries for following up attacks: what the alerts belong to, and who may have got in.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authlens.operators import accounts, blocklist, bursts, campaigns, rate_changes, trailing, travel
from authlens.plans.detection import _IP_WALK, _USER_WALK
from authlens.plans.locations import _LOCATED
from authlens.session import new_work_dir
from authlens.sources import tables


def logins_after_bruteforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins to accounts with five or more failures in the ten minutes before."""
    return trailing.logins_after_bruteforce(tables.logon_events(spark, data_dir))


def attack_campaigns_to(events: DataFrame, table_path: str) -> DataFrame:
    """Store every alert with the first alert of its campaign, and return the campaigns."""
    assigned = campaigns.assign_campaigns(bursts.bruteforce_alerts(events))
    assigned.write.mode("overwrite").parquet(table_path)
    return campaigns.campaign_table(events.sparkSession.read.parquet(table_path))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brute-force alerts as a few incidents."""
    return attack_campaigns_to(tables.logon_events(spark, data_dir), new_work_dir(spark, "campaigns"))


def first_seen_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins from an address that is new to the account."""
    return accounts.first_seen_sources(tables.logon_events(spark, data_dir))


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tried names one edit away from a real account."""
    return accounts.lookalike_accounts(tables.logon_events(spark, data_dir))


def failure_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When attacks from an address grew, eased or resumed."""
    return rate_changes.failure_rate_changes(tables.logon_events(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins too far from the account's previous one to be one person travelling."""
    return travel.impossible_travel(tables.logon_events(spark, data_dir), tables.geo_prefixes(spark, data_dir))


def network_blocklist_to(events: DataFrame, table_path: str) -> DataFrame:
    """Store the networks to block in place of an earlier list, and return them."""
    blocklist.network_blocklist(events).write.mode("overwrite").parquet(table_path)
    return events.sparkSession.read.parquet(table_path)


def network_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The networks to block at the firewall that hold no trusted address."""
    return network_blocklist_to(tables.logon_events(spark, data_dir), new_work_dir(spark, "blocklist"))


# Reference SQL (DuckDB dialect, tables as views under their names).

LOGINS_AFTER_BRUTEFORCE_SQL = """
WITH e AS (SELECT DISTINCT seq, timestamp, event_id, username, ip FROM logon_events
           WHERE timestamp IS NOT NULL AND username <> '')
SELECT l.seq, l.timestamp, l.username, l.ip, count(*) AS failures,
       count_if(f.ip = l.ip AND l.ip <> '') AS same_ip_failures, min(f.timestamp) AS first_failure
FROM e l JOIN e f ON f.username = l.username AND f.timestamp BETWEEN l.timestamp - INTERVAL 10 MINUTE AND l.timestamp
WHERE l.event_id = 4624 AND f.event_id = 4625 AND (f.timestamp < l.timestamp OR f.seq < l.seq)
GROUP BY ALL HAVING count(*) >= 5
"""

ATTACK_CAMPAIGNS_SQL = f"""
WITH RECURSIVE {_IP_WALK}, {_USER_WALK},
alerts AS (
  SELECT row_number() OVER (ORDER BY first_seen, flag_type, flag_value, alert_no) AS id, * FROM (
    SELECT a.*, [a.flag_value] AS sample_ips, s.samples AS sample_users
    FROM alerts_ip a JOIN samples_ip s USING (alert_no, flag_value)
    UNION ALL
    SELECT a.*, s.samples AS sample_ips, [a.flag_value] AS sample_users
    FROM alerts_username a JOIN samples_username s USING (alert_no, flag_value))),
linked AS (
  SELECT a.id AS a, b.id AS b FROM alerts a JOIN alerts b
    ON a.flag_type = b.flag_type AND a.flag_value = b.flag_value
   AND a.first_seen <= b.last_seen + INTERVAL 10 MINUTE AND b.first_seen <= a.last_seen + INTERVAL 10 MINUTE
  UNION
  SELECT unnest([a.id, b.id]), unnest([b.id, a.id]) FROM alerts a JOIN alerts b
    ON a.flag_type = 'ip' AND b.flag_type = 'username' AND a.first_seen <= b.last_seen AND b.first_seen <= a.last_seen
   AND list_contains(a.sample_users, b.flag_value) AND list_contains(b.sample_ips, a.flag_value)),
reached(start, id) AS (
  SELECT id, id FROM alerts UNION SELECT r.start, l.b FROM reached r JOIN linked l ON l.a = r.id),
assigned AS (SELECT id, min(start) AS campaign FROM reached GROUP BY id)
SELECT f.flag_type, f.flag_value, f.alert_no, min(a.first_seen) AS first_seen, max(a.last_seen) AS last_seen, count(*) AS alerts,
       len(list_filter(list_distinct(flatten(list(a.sample_ips))), lambda x: x <> '')) AS ips,
       len(list_filter(list_distinct(flatten(list(a.sample_users))), lambda x: x <> '')) AS users
FROM assigned g JOIN alerts a ON a.id = g.id JOIN alerts f ON f.id = g.campaign GROUP BY ALL
"""

FIRST_SEEN_SOURCES_SQL = """
WITH l AS (SELECT DISTINCT seq, timestamp, username, ip FROM logon_events
           WHERE event_id = 4624 AND timestamp IS NOT NULL AND username <> '' AND ip <> ''),
f AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY username, ip ORDER BY timestamp, seq) = 1)
SELECT seq, timestamp, username, ip, row_number() OVER (PARTITION BY username ORDER BY timestamp, seq) - 1 AS known_ips
FROM f QUALIFY known_ips > 0
"""

# DuckDB measures edits in bytes, so this lists pairs of ASCII names only.
LOOKALIKE_ACCOUNTS_SQL = """
WITH e AS (SELECT DISTINCT seq, event_id, ip, translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
           FROM logon_events WHERE username <> ''),
a AS (SELECT DISTINCT name FROM e WHERE event_id = 4624),
t AS (SELECT name, count(*) AS failures, count(DISTINCT ip) FILTER (ip <> '') AS ips FROM e
      WHERE event_id = 4625 AND name NOT IN (SELECT name FROM a) GROUP BY name)
SELECT t.name AS tried, a.name AS account, failures, ips FROM t JOIN a
  ON abs(length(t.name) - length(a.name)) <= 1 AND levenshtein(t.name, a.name) = 1
WHERE strlen(t.name) = length(t.name) AND strlen(a.name) = length(a.name)
"""

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {_LOCATED.replace("WHERE event_id = 4625 AND (", "WHERE (")},
e AS (SELECT DISTINCT e.seq, e.timestamp, e.username, e.ip, loc.l.lat AS lat, loc.l.lon AS lon
      FROM logon_events e JOIN loc ON loc.ip = e.ip
      WHERE event_id = 4624 AND timestamp IS NOT NULL AND username <> ''),
p AS (SELECT *, lag(seq) OVER w AS previous_seq, lag(ip) OVER w AS previous_ip, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
             (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 3.6e9 AS hours
      FROM e WINDOW w AS (PARTITION BY username ORDER BY timestamp, seq)),
d AS (SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lat0) / 2) ** 2
             + cos(radians(lat)) * cos(radians(lat0)) * sin(radians(lon - lon0) / 2) ** 2))) AS km FROM p WHERE previous_seq IS NOT NULL)
SELECT seq, timestamp, username, ip, previous_seq, previous_ip, km, hours FROM d WHERE km >= 100 AND km > 900 * hours
"""
