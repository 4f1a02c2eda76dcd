"""Small event tables built inside the tests (all values are made up for the tests)."""

from datetime import datetime, timedelta, timezone

from authlens import schemas

BASE = datetime(2025, 11, 30, 12, 0, 0, tzinfo=timezone.utc)


def event(seq, seconds, event_id=4625, username="u", ip="203.0.113.50", status="", micros=0):
    ts = None if seconds is None else BASE + timedelta(seconds=seconds, microseconds=micros)
    return (seq, ts, event_id, username, ip, status, "")


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.LOGON_EVENTS)
