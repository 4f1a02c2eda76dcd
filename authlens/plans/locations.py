"""Location queries: failures and alerts placed by the address-prefix table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.operators import bursts, geo
from authlens.sources import tables


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failure with country, region, city, lat and lon of its address."""
    return geo.geo_enrich(tables.logon_events(spark, data_dir), tables.geo_prefixes(spark, data_dir))


def attacker_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map point per distinct failing address."""
    return geo.attacker_positions(tables.logon_events(spark, data_dir), tables.geo_prefixes(spark, data_dir))


def attacker_first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failing address's first delivered failure, with location."""
    return geo.attacker_first_events(tables.logon_events(spark, data_dir),
                                     tables.geo_prefixes(spark, data_dir))


def failures_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures and failing addresses per place."""
    return geo.failures_by_location(tables.logon_events(spark, data_dir),
                                    tables.geo_prefixes(spark, data_dir))


def alerts_with_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address alerts with the flagged address's location."""
    alerts = bursts.rule_alerts(tables.logon_events(spark, data_dir), "ip")
    return geo.alerts_with_locations(alerts, tables.geo_prefixes(spark, data_dir))


def alert_geo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address alerts per day, country and region, to see where bursts come from over time."""
    alerts = bursts.rule_alerts(tables.logon_events(spark, data_dir), "ip", with_samples=False)
    located = geo.alerts_with_locations(alerts.withColumn("sample_users", F.array()), tables.geo_prefixes(spark, data_dir))
    return geo.alert_geo_summary(located)


# Reference SQL (DuckDB dialect).  Stored addresses are canonical text, so the
# validity test only needs the dotted IPv4, expanded IPv6 and mapped forms.
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_V4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_LOCATED = f"""
valid AS (
  SELECT DISTINCT ip FROM logon_events
  WHERE event_id = 4625 AND (regexp_full_match(ip, '{_V4}')
     OR regexp_full_match(ip, '([0-9a-f]{{4}}:){{7}}[0-9a-f]{{4}}')
     OR regexp_full_match(ip, '(0000:){{5}}ffff:{_V4}'))),
loc AS (
  SELECT v.ip, arg_min({{'country': g.country, 'region': g.region, 'city': g.city,
                         'lat': g.lat, 'lon': g.lon}}, g.priority) AS l
  FROM valid v JOIN geo_prefixes g ON starts_with(v.ip, g.prefix)
  GROUP BY v.ip)"""
_PLACE = """
  CASE WHEN loc.ip IS NULL THEN 'Unknown' ELSE loc.l.country END AS country,
  CASE WHEN loc.ip IS NULL THEN 'Unknown' ELSE loc.l.region END AS region,
  CASE WHEN loc.ip IS NULL THEN 'Unknown' ELSE loc.l.city END AS city,
  CASE WHEN loc.ip IS NULL THEN 0.0 ELSE loc.l.lat END AS lat,
  CASE WHEN loc.ip IS NULL THEN 0.0 ELSE loc.l.lon END AS lon"""

GEO_ENRICH_SQL = f"""
WITH {_LOCATED}
SELECT f.seq, f.ip, f.username, f.timestamp, {_PLACE}
FROM logon_events f LEFT JOIN loc ON loc.ip = f.ip
WHERE f.event_id = 4625
"""

ATTACKER_POSITIONS_SQL = f"""
WITH {_LOCATED},
ips AS (SELECT DISTINCT ip FROM logon_events WHERE event_id = 4625),
placed AS (SELECT ips.ip, {_PLACE} FROM ips LEFT JOIN loc ON loc.ip = ips.ip)
SELECT ip, lon, lat FROM placed
"""

ATTACKER_FIRST_EVENTS_SQL = f"""
WITH {_LOCATED},
firsts AS (
  SELECT ip, arg_min({{'u': username, 't': timestamp}}, seq) AS f
  FROM logon_events WHERE event_id = 4625 GROUP BY ip)
SELECT firsts.ip, firsts.f.u AS username, firsts.f.t AS timestamp, {_PLACE}
FROM firsts LEFT JOIN loc ON loc.ip = firsts.ip
"""

FAILURES_BY_LOCATION_SQL = f"""
WITH {_LOCATED},
placed AS (
  SELECT f.ip, {_PLACE}
  FROM logon_events f LEFT JOIN loc ON loc.ip = f.ip WHERE f.event_id = 4625)
SELECT country, region, city, count(*) AS failures, count(DISTINCT ip) AS distinct_ips
FROM placed GROUP BY country, region, city
"""


def _alerts_with_locations_sql() -> str:
    from authlens.plans.detection import _IP_WALK
    located = _LOCATED.replace("WHERE event_id = 4625 AND (", "WHERE (")
    return f"""
WITH RECURSIVE {_IP_WALK}, {located}
SELECT a.flag_value, a.alert_no, a.first_seen, a.last_seen, s.samples AS sample_users,
       {_PLACE}
FROM alerts_ip a JOIN samples_ip s USING (alert_no, flag_value)
LEFT JOIN loc ON loc.ip = a.flag_value
"""


ALERTS_WITH_LOCATIONS_SQL = _alerts_with_locations_sql()


def _alert_geo_summary_sql() -> str:
    from authlens.plans.detection import _IP_WALK
    located = _LOCATED.replace("WHERE event_id = 4625 AND (", "WHERE (")
    return f"""
WITH RECURSIVE {_IP_WALK}, {located},
placed AS (
  SELECT a.flag_value, CAST(a.last_seen AS DATE) AS day, {_PLACE}
  FROM alerts_ip a LEFT JOIN loc ON loc.ip = a.flag_value)
SELECT day, country, region, count(*) AS alerts, count(DISTINCT flag_value) AS addresses
FROM placed GROUP BY day, country, region
"""


ALERT_GEO_SUMMARY_SQL = _alert_geo_summary_sql()
