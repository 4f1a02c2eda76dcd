"""Rebuilding stored events from the XML text kept with them (all events are made up for the tests)."""

import os
from datetime import datetime, timezone

from authlens import schemas
from authlens.sources import reparse, tables

NOON = datetime(2025, 11, 30, 12, tzinfo=timezone.utc)


def _xml(user="ann", ip="10.0.0.1", code="4625", extra="", root="Event xmlns='urn:made-up'"):
    return (f"<{root}><System><EventID>{code}</EventID><TimeCreated SystemTime='2025-11-30T12:00:00Z'/></System><EventData>"
            f"<Data Name='TargetUserName'>{user}</Data><Data Name='IpAddress'>{ip}</Data>{extra}</EventData></Event>")


def test_fields_follow_the_text(spark, tmp_path):
    good = ("ann", "10.0.0.1", "Failure")
    unreadable = ["", "text", _xml(user="a & b"), _xml()[:-3], _xml() + _xml(), "<!-- note -->" + _xml(), "<?xml version='1.0'?>" + _xml(),
                  _xml(extra="<Event/>"), "<Events>" + _xml() + "</Events>"]
    rows = [(1, NOON, 4625, *good, _xml()), (1, NOON, 4625, *good, _xml()), (2, None, 0, "", "", "", " \n" + _xml() + "\t"),
            (3, NOON, 4625, "Ann", "10.0.0.1", "x", _xml(extra="<Data Name='Status'>x</Data>")), (4, NOON, 4625, *good, _xml(code="junk")),
            *[(10 + i, NOON, 4624, "bob", "::1", "", text) for i, text in enumerate(unreadable)], (30, None, 4624, None, None, None, None)]
    stored = reparse.rebuild_event_table(spark.createDataFrame(rows, schemas.LOGON_EVENTS), str(tmp_path / "events"))
    found = {r.seq: r for r in stored.collect()}
    assert stored.count() == len(found) == 14
    assert {seq: r.changed for seq, r in found.items() if r.readable} == {
        1: [], 2: ["timestamp", "event_id", "username", "ip", "status"], 3: ["username"], 4: ["event_id", "status"]}
    assert (found[2].username, found[2].ip, found[2].status, found[2].event_type) == (*good, "failed_login")
    assert (found[4].event_id, found[4].status, found[4].event_type) == (0, "Unknown", "other")
    assert all((r.username, r.ip, r.status, r.event_type, r.changed) == ("bob", "::1", "", "successful_login", [])
               for seq, r in found.items() if 10 <= seq < 30)
    assert {seq: r.raw_event for seq, r in found.items()} == {r[0]: r[6] for r in rows}
    assert spark.read.parquet(str(tmp_path / "events_unreadable")).count() == 10


def test_running_again_changes_nothing(spark, data_root, tmp_path):
    events = tables.logon_events(spark, os.path.join(data_root, "odd"))
    first = reparse.rebuild_event_table(events, str(tmp_path / "first"))
    again = reparse.rebuild_event_table(first, str(tmp_path / "again"))
    assert first.count() == events.select("seq").distinct().count()
    assert again.where("size(changed) > 0").isEmpty()
    assert first.drop("changed").exceptAll(again.drop("changed")).isEmpty()
