"""Failure aggregates: look-back, per-address features, charts' data and headline totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.events import FAILED_LOGON, failed_logins
from authlens.operators.numbering import (bucket_of, bucketed_ranges, bucketed_row_number, expand_weighted,
                                          ordered_row_number, time_order_buckets)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def trailing_lookback(events: DataFrame, window_minutes: float | None = 60) -> DataFrame:
    """Failures at or after ``latest - window``; ``latest`` is the newest failure overall.

    Rows without a timestamp are dropped.  ``None`` or 0 turns the filter off
    (all failures, null times included).  The anchor is one aggregated value;
    as a literal bound the filter reaches the Parquet scan.
    """
    fails = failed_logins(events)
    if not window_minutes:
        return fails
    latest = fails.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if latest is None:
        return fails.where(F.lit(False))
    cutoff_us = latest - int(round(window_minutes * MICROS_PER_MINUTE))
    return fails.where(F.col("timestamp") >= F.timestamp_micros(F.lit(cutoff_us)))


def ip_failure_features(fails: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per address: failures, distinct accounts and failures per minute of activity span.

    With ``within``, columns such as a period, each of their values is treated alone.

    ``failures_per_min`` is total / max(1, minutes from first to last timed
    failure), null when no failure of the address has a time.  The grouping
    aggregates partially before the shuffle, so a hot address costs no more
    than a cold one.
    """
    agg = fails.groupBy(*within, "ip").agg(
        F.count(F.lit(1)).alias("total_failures"),
        F.count_distinct("username").alias("distinct_user_count"),
        F.min(F.unix_micros("timestamp")).alias("_first"),
        F.max(F.unix_micros("timestamp")).alias("_last"))
    span_min = (F.col("_last") - F.col("_first")) / F.lit(float(MICROS_PER_MINUTE))
    return agg.select(
        *within, "ip", F.col("total_failures").cast("long"), F.col("distinct_user_count").cast("long"),
        F.when(F.col("_last").isNotNull(),
               F.col("total_failures") / F.greatest(span_min, F.lit(1.0))).alias("failures_per_min"))


def failures_by_ip(events: DataFrame) -> DataFrame:
    """Failures per address with rank_no (busiest first, then address in binary order).

    The ranking is cut into ranges of (count, address) so that no single task
    sorts all addresses, or all those with one failure.
    """
    counts = failed_logins(events).groupBy("ip").agg(F.count(F.lit(1)).cast("long").alias("failures"))
    ranked = ordered_row_number(
        counts, "rank_no", [F.col("failures").desc(), F.col("ip").asc()])
    return ranked.select("ip", "failures", "rank_no")


def top_failing_ips(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` addresses with most failures (ties by address), as a distributed top-k."""
    counts = failed_logins(events).groupBy("ip").agg(F.count(F.lit(1)).cast("long").alias("failures"))
    top = counts.orderBy(F.col("failures").desc(), F.col("ip").asc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("failures").desc(), F.col("ip").asc()))
                      .cast("long").alias("rank_no"), "ip", "failures")


def failures_per_minute(events: DataFrame) -> DataFrame:
    """Failures per UTC minute from the first to the last timed failure, empty minutes as 0.

    The minute axis is generated in two levels (days, then the minutes of each
    day) so no single array or task holds the whole span.
    """
    fails = failed_logins(events).where(F.col("timestamp").isNotNull())
    per_min = fails.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).cast("long").alias("failures"))
    span = per_min.agg(F.min(F.unix_micros("minute")).alias("lo"), F.max(F.unix_micros("minute")).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(bucket_of(F.col("lo"), MICROS_PER_DAY),
                                         bucket_of(F.col("hi"), MICROS_PER_DAY))).alias("day"))
    days = days.repartition(F.col("day"))
    minutes = days.select(F.explode(F.sequence(
        F.greatest(F.col("lo"), F.col("day") * MICROS_PER_DAY),
        F.least(F.col("hi"), F.col("day") * MICROS_PER_DAY + (MICROS_PER_DAY - MICROS_PER_MINUTE)),
        F.lit(MICROS_PER_MINUTE))).alias("m_us"))
    axis = minutes.select(F.timestamp_micros("m_us").alias("minute"))
    return (axis.join(per_min, "minute", "left")
            .select("minute", F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures")))


def report_kpis(events: DataFrame) -> DataFrame:
    """One row: total_events, total_failures, unique_ips, unique_users (over all rows)."""
    return events.agg(
        F.count(F.lit(1)).cast("long").alias("total_events"),
        F.count_if(F.col("event_id") == FAILED_LOGON).cast("long").alias("total_failures"),
        F.count_distinct("ip").cast("long").alias("unique_ips"),
        F.count_distinct("username").cast("long").alias("unique_users"))


def dashboard_kpis(events: DataFrame, alert_total: DataFrame) -> DataFrame:
    """One row: total_events, failed_logins, unique_ips and ``alerts`` from ``alert_total`` (one row)."""
    totals = events.agg(
        F.count(F.lit(1)).cast("long").alias("total_events"),
        F.count_if(F.col("event_id") == FAILED_LOGON).cast("long").alias("failed_logins"),
        F.count_distinct("ip").cast("long").alias("unique_ips"))
    alerts = alert_total.select("alerts").first()[0]
    return totals.withColumn("alerts", F.lit(alerts or 0).cast("long"))


def failures_in_time_order(events: DataFrame) -> DataFrame:
    """Failures numbered in (timestamp, nulls last, seq) order overall and per address.

    Copies of one event (same seq) are identical, so they are counted first
    and numbered as one row standing for its copies; the copies are expanded
    again in bounded blocks.  However many copies an event has, no window
    holds more than the distinct events of one minute.
    """
    fails = failed_logins(events)
    events_once = fails.groupBy("seq", "timestamp", "ip", "username").agg(
        F.count(F.lit(1)).cast("long").alias("_copies"))
    order = [F.col("timestamp").asc_nulls_last(), F.col("seq").asc()]
    numbered = bucketed_ranges(events_once, "_first", [], time_order_buckets(), order, "_copies")
    numbered = bucketed_ranges(numbered, "_ip_first", ["ip"], time_order_buckets(), order, "_copies")
    copies = expand_weighted(numbered, "_copies", "_j")
    return copies.select("seq", "timestamp", "ip", "username",
                         (F.col("_first") + F.col("_j")).alias("order_no"),
                         (F.col("_ip_first") + F.col("_j")).alias("ip_order_no"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per delivered event (``seq``); re-delivered copies are identical and dropped."""
    return events.dropDuplicates(["seq"])


def account_spray_report(events: DataFrame, min_addresses: int = 5) -> DataFrame:
    """Accounts failing from at least ``min_addresses`` distinct addresses within one UTC hour.

    Slow password sprays stay under the burst rules' rate; counting distinct
    sources per account and hour exposes them.  Rows: username, hour,
    failures, distinct_ips.  Blank accounts and failures without a time are left out.
    """
    fails = failed_logins(events).where(F.col("timestamp").isNotNull() & (F.col("username") != ""))
    per_hour = fails.groupBy("username", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.count_distinct("ip").cast("long").alias("distinct_ips"))
    return per_hour.where(F.col("distinct_ips") >= min_addresses)
