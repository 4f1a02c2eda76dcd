"""Locations for source addresses from an ordered address-prefix table.

A prefix matches when it is a leading part of the address text (plain,
case-sensitive); the matching row with the lowest priority wins.  Blank or
invalid addresses and addresses without a match are 'Unknown' at (0.0, 0.0).

Plan: the distinct valid addresses are expanded once per distinct prefix
length and equi-joined with the prefix table on (length, prefix text), so
the lookup is a hash join rather than a scan of the table per address.  The
prefix table is broadcast only after its row count is checked; the distinct
lengths (at most the longest address text, 45) come back in the same small
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.events import failed_logins
from authlens.functions.ips import is_valid_ip

UNKNOWN = "Unknown"
# Prefix tables up to this many rows are broadcast; larger ones are shuffled.
MAX_BROADCAST_PREFIXES = 200_000
LOCATION_COLUMNS = ["country", "region", "city", "lat", "lon"]


# The longest address text (an IPv4-mapped IPv6 address) has 45 characters;
# longer prefixes can never match.
MAX_ADDRESS_LENGTH = 45


def ip_locations(ips: DataFrame, prefixes: DataFrame,
                 max_broadcast_rows: int = MAX_BROADCAST_PREFIXES) -> DataFrame:
    """For a table of distinct ``ip`` values, the located ones: ip, matched, country, region, city, lat, lon.

    Addresses without a location are absent; :func:`with_location` gives them
    the unknown defaults.
    """
    pref = prefixes.select(F.length("prefix").alias("plen"), "prefix", "priority", *LOCATION_COLUMNS)
    # One small aggregate row: the table's size (checked before broadcasting)
    # and its distinct prefix lengths (at most MAX_ADDRESS_LENGTH values).
    info = pref.agg(F.count(F.lit(1)).alias("n"),
                    F.collect_set(F.when(F.col("plen") <= MAX_ADDRESS_LENGTH, F.col("plen"))).alias("lens")).first()
    if info["n"] <= max_broadcast_rows:
        pref = F.broadcast(pref)
    lengths = sorted(int(v) for v in info["lens"])
    valid = ips.select("ip").where(is_valid_ip(F.col("ip")))
    if not lengths:
        # An empty prefix table locates nothing.
        lengths = [0]
    # One probe per (address, distinct prefix length): an equi-join key.
    probes = (valid.select("ip", F.explode(F.array(*[F.lit(v) for v in lengths])).alias("plen"))
              .where(F.length("ip") >= F.col("plen"))
              .select("ip", "plen", F.expr("substring(ip, 1, plen)").alias("prefix")))
    matches = probes.join(pref, ["plen", "prefix"], "inner")
    best = matches.groupBy("ip").agg(
        F.min_by(F.struct(*LOCATION_COLUMNS), F.col("priority")).alias("loc"))
    return best.select("ip", F.lit(True).alias("matched"), *[F.col("loc." + c).alias(c) for c in LOCATION_COLUMNS])


def with_location(df: DataFrame, locations: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Attach location columns to ``df`` by address; unknown defaults where nothing matched."""
    loc = locations.withColumnRenamed("ip", "_loc_ip")
    joined = df.join(loc, df[ip_col] == loc["_loc_ip"], "left")
    m = F.coalesce(F.col("matched"), F.lit(False))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        F.when(m, F.col("country")).otherwise(F.lit(UNKNOWN)).alias("country"),
        F.when(m, F.col("region")).otherwise(F.lit(UNKNOWN)).alias("region"),
        F.when(m, F.col("city")).otherwise(F.lit(UNKNOWN)).alias("city"),
        F.when(m, F.col("lat")).otherwise(F.lit(0.0)).alias("lat"),
        F.when(m, F.col("lon")).otherwise(F.lit(0.0)).alias("lon"))
    return out


def geo_enrich(events: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every failure with its address's location."""
    fails = failed_logins(events).select("seq", "ip", "username", "timestamp")
    locs = ip_locations(fails.select("ip").distinct(), prefixes)
    return with_location(fails, locs)


def attacker_positions(events: DataFrame, prefixes: DataFrame) -> DataFrame:
    """One map point (ip, lon, lat) per distinct failing address."""
    ips = failed_logins(events).select("ip").distinct()
    return with_location(ips, ip_locations(ips, prefixes)).select("ip", "lon", "lat")


def attacker_first_events(events: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per failing address: its first delivered failure (smallest seq) with location."""
    fails = failed_logins(events)
    first = fails.groupBy("ip").agg(
        F.min_by(F.struct("username", "timestamp"), F.col("seq")).alias("f"))
    first = first.select("ip", "f.username", "f.timestamp")
    return with_location(first, ip_locations(first.select("ip"), prefixes))


def failures_by_location(events: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Failures and distinct failing addresses per (country, region, city)."""
    counts = failed_logins(events).groupBy("ip").agg(F.count(F.lit(1)).alias("failures"))
    located = with_location(counts, ip_locations(counts, prefixes))
    return located.groupBy("country", "region", "city").agg(
        F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("distinct_ips"))


def alerts_with_locations(alerts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Address alerts with the location of the flagged address."""
    ip_alerts = alerts.where(F.col("flag_type") == "ip").select(
        "flag_value", "alert_no", "first_seen", "last_seen", "sample_users")
    ips = ip_alerts.select(F.col("flag_value").alias("ip")).distinct()
    return with_location(ip_alerts, ip_locations(ips, prefixes), ip_col="flag_value")


def alert_geo_summary(located_alerts: DataFrame) -> DataFrame:
    """Address alerts per UTC day and place: day, country, region, alerts, addresses."""
    return located_alerts.groupBy(F.to_date("last_seen").alias("day"), "country", "region").agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.count_distinct("flag_value").cast("long").alias("addresses"))
