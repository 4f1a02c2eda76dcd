"""Logins that one person cannot have made, as the places lie too far apart for the time between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.events import SUCCESSFUL_LOGON
from authlens.operators.geo import ip_locations
from authlens.operators.numbering import with_nearest

EARTH_RADIUS_KM = 6371.0
#: About the speed of an airliner.
FASTEST_KM_PER_HOUR = 900.0
#: Locations of addresses are rough, so shorter distances say nothing.
LEAST_KM = 100.0


def great_circle_km(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Distance along the surface between two points given in degrees."""
    half_lat, half_lon = F.radians(lat_2 - lat_1) / 2, F.radians(lon_2 - lon_1) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_travel(events: DataFrame, prefixes: DataFrame, km_per_hour: float = FASTEST_KM_PER_HOUR,
                      least_km: float = LEAST_KM, ranges: int | None = None) -> DataFrame:
    """Successful logins too far from the account's previous one to be reached at ``km_per_hour``.

    Logins without a time, an account or a known location are passed over, so
    a login is compared with the last one before it that has all three (by
    time, then ``seq``).  Accounts are compared as exact text, and copies of
    an event (one ``seq``) count once.  An account's first login gives no row.
    """
    logins = (events.where((F.col("event_id") == SUCCESSFUL_LOGON) & F.col("timestamp").isNotNull() & (F.col("username") != ""))
              .select("seq", "timestamp", "username", "ip").dropDuplicates(["seq"]))
    places = ip_locations(logins.select("ip").distinct(), prefixes).select("ip", "lat", "lon")
    located = logins.join(places, "ip")
    login = F.struct("username", "timestamp", "seq", "ip", "lat", "lon")
    compared = with_nearest(located, login, ["username", "timestamp", "seq"], before="previous", ranges=ranges)
    hours = (F.unix_micros("timestamp") - F.unix_micros("previous.timestamp")) / F.lit(3.6e9)
    return (compared.where(F.col("username") == F.col("previous.username"))
            .select("seq", "timestamp", "username", "ip", F.col("previous.seq").alias("previous_seq"), F.col("previous.ip").alias("previous_ip"),
                    great_circle_km(F.col("previous.lat"), F.col("previous.lon"), F.col("lat"), F.col("lon")).alias("km"), hours.alias("hours"))
            .where((F.col("km") >= least_km) & (F.col("km") > km_per_hour * F.col("hours"))))
