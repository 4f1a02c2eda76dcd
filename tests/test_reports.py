"""Ranks, pages and text tables against rows written by hand (all values are made up for the tests)."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from authlens.operators import aggregates, reports
from authlens.operators.numbering import range_buckets
from authlens.plans.detection import page_of_alerts
from events_builder import event, frame

NOON = datetime(2025, 11, 30, 12, 0, 0, tzinfo=timezone.utc)
ALERTS = ("flag_type string, flag_value string, alert_no long, first_seen timestamp, last_seen timestamp, "
          "count int, sample_ips array<string>, sample_users array<string>")


def alert(kind, value, number):
    start = NOON + timedelta(minutes=number)
    return (kind, value, number, start, start + timedelta(seconds=30, microseconds=250), 5, [value], ["ana", "bo"])


@pytest.fixture
def many_ranges(spark):
    """Keep small ranges apart, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_busy_address_is_cut_into_ranges(spark, many_ranges):
    rows = [alert("ip", "198.51.100.7", n) for n in range(1, 901)] + [alert("ip", f"2001:{n}", 1) for n in range(100)]
    order = [F.col("flag_type"), F.col("flag_value"), F.col("alert_no")]
    sizes = [r["count"] for r in range_buckets(spark.createDataFrame(rows, ALERTS), order).groupBy("_range").count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 300


def test_pages_follow_the_whole_order(spark, many_ranges):
    rows = [alert("username", "ana", 1)] + [alert("ip", "198.51.100.7", n) for n in range(40, 0, -1)]
    alerts = spark.createDataFrame(rows, ALERTS)
    second = sorted((r.row_no, r.flag_value, r.alert_no) for r in page_of_alerts(alerts, page=1).collect())
    assert second == [(n, "198.51.100.7", n) for n in range(11, 21)]
    assert [(r.row_no, r.flag_value) for r in page_of_alerts(alerts, page=4).collect()] == [(41, "ana")]


def test_alert_rows_as_text(spark):
    alerts = spark.createDataFrame([alert("username", "ana", 1), alert("ip", "192.0.2.9", 2)], ALERTS)
    assert [tuple(r) for r in reports.alert_report_rows(alerts).orderBy("row_no").collect()] == [
        (1, "ip", "192.0.2.9", "2025-11-30 12:02:00+00:00", "2025-11-30 12:02:30.000250+00:00", "5",
         "IPs:['192.0.2.9'] Users:['ana', 'bo']"),
        (2, "username", "ana", "2025-11-30 12:01:00+00:00", "2025-11-30 12:01:30.000250+00:00", "5",
         "IPs:['ana'] Users:['ana', 'bo']")]
    assert [tuple(r) for r in reports.alert_report_rows(alerts.limit(0)).collect()] == [
        (1, "-", "-", "-", "-", "-", "No alerts detected")]


def test_anomaly_rows_as_text(spark):
    scored = spark.createDataFrame(
        [("203.0.113.9", 12, 3, 1.125, -0.03127, True), ("", 1, 1, 1.0, 0.2, False)],
        "ip string, total_failures long, distinct_user_count long, failures_per_min double, anomaly_score double, anomaly_flag boolean")
    assert [tuple(r) for r in reports.anomaly_report_rows(scored).orderBy("row_no").collect()] == [
        (1, "", "1", "1", "1.00", "0.2000", "False"), (2, "203.0.113.9", "12", "3", "1.13", "-0.0313", "True")]


def test_failures_by_ip_ranks_busiest_first(spark, many_ranges):
    single = [f"2001:0db8:{n:04x}" for n in range(50)]
    rows = [event(n, n, ip=ip) for n, ip in enumerate(["b", "b", "a", "a", "c", "c", "c", *single])]
    rows.append(event(99, 1, event_id=4624, ip="a"))
    got = sorted((r.rank_no, r.ip, r.failures) for r in aggregates.failures_by_ip(frame(spark, rows)).collect())
    assert got == [(1, "c", 3), (2, "a", 2), (3, "b", 2)] + [(n + 4, ip, 1) for n, ip in enumerate(single)]
