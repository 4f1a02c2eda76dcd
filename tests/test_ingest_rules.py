"""Ingest rules on small made-up log files, with the expected rows written out by hand."""

from datetime import datetime

from authlens import schemas
from authlens.functions.timestamps import with_event_time
from authlens.operators import sketches
from authlens.sources import event_store, xml_logs

EVENT = ('<Event><System><EventID>4625</EventID><TimeCreated SystemTime="2025-11-30T12:00:01Z"/></System>'
         '<EventData><Data Name="AccountName">José</Data><Data Name="ip">198.51.100.9</Data></EventData></Event>')


def _files(spark, *files):
    return spark.createDataFrame([(i, path, datetime(2025, 12, 1), text) for i, (path, text) in enumerate(files)], schemas.EVENT_XML)


def test_declared_encoding_does_not_change_decoded_text(spark):
    files = _files(spark, *[(f"{e}.xml", f'<?xml version="1.0" encoding="{e}"?><Events>{EVENT}</Events>')
                            for e in ("utf-8", "utf-16", "iso-8859-1")])
    rows = xml_logs.extract_events(files).orderBy("path").collect()
    assert [(r.path, r.username, r.ip, r.timestamp) for r in rows] == [
        (f"{e}.xml", "José", "198.51.100.9", datetime(2025, 11, 30, 12, 0, 1)) for e in ("iso-8859-1", "utf-16", "utf-8")]


def test_time_text_with_line_break_is_unreadable(spark):
    texts = spark.createDataFrame([("2025-11-30T12:00:01Z",), ("2025-11-30T12:00:01Z\n",)], "t string")
    assert [r.at for r in with_event_time(texts, "t", "at").orderBy("t").collect()] == [datetime(2025, 11, 30, 12, 0, 1), None]


def test_empty_folder_keeps_the_stored_table(spark, tmp_path):
    table = str(tmp_path / "events")
    assert event_store.extract_and_store(_files(spark, ("a b_%.xml", f"<Events>{EVENT}</Events>")), table).first().path == "a b_%.xml"
    assert event_store.extract_and_store(_files(spark, ("b.xml", "<Events>")), table).count() == 0
    assert spark.read.parquet(table).count() == 1


def test_no_failures_have_no_heavy_hitters(spark):
    assert sketches.approx_heavy_hitter_ips(spark.createDataFrame([], schemas.LOGON_EVENTS)).count() == 0


def test_date_partitions_of_an_empty_table_and_of_null_times(spark, tmp_path):
    for name, rows in (("none", []), ("null", [(1, None, 4625, "u", "", "", "")])):
        events = spark.createDataFrame(rows, schemas.LOGON_EVENTS)
        event_store.write_partitioned_by_date(events, str(tmp_path / name))
        stored = event_store.read_partitioned_by_date(spark, str(tmp_path / name), events.schema)
        assert stored.count() == len(rows) and dict(stored.dtypes)["event_date"] == "date"
