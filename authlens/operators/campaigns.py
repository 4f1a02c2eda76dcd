"""Brute-force alerts grouped into attack campaigns.

Two alerts belong together when one key raised both within ten minutes, or
when an address alert and an account alert overlap in time and each names the
other's key in its sample list.  Links are found without pairing all overlapping
alerts: consecutive alerts of one key are joined by their numbers, and
an alert is linked to only one of the other kind that is still running when it
starts.  Further ones running at that moment belong to one key and so are
linked with each other already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.operators.components import connected_components
from authlens.operators.numbering import range_buckets
from authlens.session import checkpointed

CAMPAIGN_GAP_SECONDS = 600


def _links_of_one_key(alerts: DataFrame, gap_seconds: float) -> DataFrame:
    """Consecutive alerts of a key with at most the gap between them."""
    later = alerts.select("flag_type", "flag_value", (F.col("alert_no") - 1).alias("alert_no"),
                          F.col("id").alias("b"), F.unix_micros("first_seen").alias("next_us"))
    near = F.col("next_us") - F.unix_micros("last_seen") <= int(round(gap_seconds * 1_000_000))
    return alerts.join(later, ["flag_type", "flag_value", "alert_no"]).where(near).select(F.col("id").alias("a"), "b")


def _links_between_kinds(alerts: DataFrame, ranges: int | None = None) -> DataFrame:
    """Address and account alerts that name each other and share an instant."""
    own = [F.unix_micros("first_seen").alias("first_us"), F.unix_micros("last_seen").alias("last_us"), "id", "flag_type"]
    named = (alerts.where("flag_type = 'ip'").select(F.col("flag_value").alias("ip"), F.explode("sample_users").alias("user"), *own)
             .unionByName(alerts.where("flag_type = 'username'").select(F.explode("sample_ips").alias("ip"), F.col("flag_value").alias("user"), *own)))
    order = ["first_us", "flag_type", "id"]
    placed = range_buckets(named, [F.col(c) for c in ("ip", "user", *order)], ranges)
    ends = {kind: F.max(F.when(F.col("flag_type") == kind, F.struct("last_us", "id"))) for kind in ("ip", "username")}
    # The alert of each kind that runs longest among those before: in its own range, and in the pair's ranges before.
    in_range = Window.partitionBy("_range", "ip", "user").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    in_earlier = Window.partitionBy("ip", "user").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (placed.groupBy("_range", "ip", "user").agg(*[end.alias(f"last_{kind}") for kind, end in ends.items()])
               .select("_range", "ip", "user", *[F.max(f"last_{kind}").over(in_earlier).alias(f"earlier_{kind}") for kind in ends])
               .where("earlier_ip is not null or earlier_username is not null"))
    running = (placed.select("*", *[end.over(in_range).alias(f"near_{kind}") for kind, end in ends.items()])
               .join(earlier, ["_range", "ip", "user"], "left"))
    other = F.when(F.col("flag_type") == "ip", F.greatest("near_username", "earlier_username")).otherwise(F.greatest("near_ip", "earlier_ip"))
    return running.select(F.col("id").alias("a"), "first_us", other.alias("other")).where("other.last_us >= first_us").select("a", F.col("other.id").alias("b"))


def assign_campaigns(alerts: DataFrame, gap_seconds: float = CAMPAIGN_GAP_SECONDS, ranges: int | None = None) -> DataFrame:
    """``alerts`` with ``campaign``, a number shared by all alerts connected over any number of links.

    The result is stored, so its numbers stay the same however often it is read.
    """
    alerts = checkpointed(alerts.withColumn("id", F.monotonically_increasing_id()))
    links = _links_of_one_key(alerts, gap_seconds).unionByName(_links_between_kinds(alerts, ranges))
    found = connected_components(links).select(F.col("node").alias("id"), "component")
    return checkpointed(alerts.join(found, "id", "left").withColumn("campaign", F.coalesce("component", "id")).drop("id", "component"))


def campaign_table(assigned: DataFrame) -> DataFrame:
    """One row per campaign: its first alert's key and number, its time range, and how much it holds.

    ``ips`` and ``users`` count the distinct values in the alerts' sample
    lists; '' is none.  The first alert is that with the smallest first_seen,
    flag_type, flag_value and alert_no.
    """
    first = F.min(F.struct("first_seen", "flag_type", "flag_value", "alert_no"))
    rows = assigned.groupBy("campaign").agg(first.alias("first"), F.max("last_seen").alias("last_seen"), F.count(F.lit(1)).alias("alerts"))
    values = (assigned.select("campaign", F.lit("ip").alias("kind"), F.explode("sample_ips").alias("value"))
              .unionByName(assigned.select("campaign", F.lit("user").alias("kind"), F.explode("sample_users").alias("value"))))
    counts = values.where("value <> ''").distinct().groupBy("campaign").agg(
        F.count_if(F.col("kind") == "ip").alias("ips"), F.count_if(F.col("kind") == "user").alias("users"))
    return rows.join(counts, "campaign", "left").select(
        "first.flag_type", "first.flag_value", "first.alert_no", "first.first_seen", "last_seen", "alerts",
        F.coalesce("ips", F.lit(0)).cast("long").alias("ips"), F.coalesce("users", F.lit(0)).cast("long").alias("users"))
