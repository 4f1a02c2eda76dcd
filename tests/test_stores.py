"""Stored event tables: restarts, re-deliveries and completeness markers (files made up for the tests)."""

import os
import tempfile
from collections import Counter
from datetime import datetime

from authlens import schemas
from authlens.sources import event_store, xml_logs
from events_builder import event, frame


def _files(spark, n):
    rows = []
    for i in range(n):
        body = (f'<Events><Event><System><EventID>4625</EventID>'
                f'<TimeCreated SystemTime="2025-11-30T12:00:{i:02d}Z"/></System>'
                f'<EventData><Data Name="IpAddress">10.0.0.{i}</Data></EventData></Event></Events>')
        rows.append((i, f"f{i:02d}.xml", datetime(2025, 11, 30, 12, i), body))
    rows.append((99, "broken.xml", datetime(2025, 11, 30, 13), "<Events><Event></Events>"))
    return spark.createDataFrame(rows, schemas.EVENT_XML)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_incremental_runs_build_the_table_once(spark):
    files = _files(spark, 6)
    root = tempfile.mkdtemp(prefix="incr-", dir="/tmp")
    assert event_store.incremental_extract(files.where("file_id < 3"), root) == 3
    # A run that stopped part-way leaves a folder without a commit marker.
    os.makedirs(os.path.join(root, "run-stopped"))
    open(os.path.join(root, "run-stopped", "part-0.parquet"), "w").close()
    assert event_store.incremental_extract(files, root) == 4
    assert event_store.incremental_extract(files, root) == 0
    got = event_store.read_incremental(spark, root)
    assert _rows(got) == _rows(xml_logs.extract_events(files))
    assert got.count() == 6


def test_load_or_extract_reuses_only_complete_tables(spark):
    files = _files(spark, 3)
    table = os.path.join(tempfile.mkdtemp(prefix="store-", dir="/tmp"), "events")
    os.makedirs(table)
    open(os.path.join(table, "part-0.parquet"), "w").close()
    first = _rows(event_store.load_or_extract(files, table))
    assert os.path.exists(os.path.join(table, "_SUCCESS"))
    second = _rows(event_store.load_or_extract(files.limit(0), table))
    assert first == second and sum(first.values()) == 3


def test_merge_batch_is_idempotent(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="merge-", dir="/tmp"), "store")
    frame(spark, [event(i, i) for i in range(5)]).write.parquet(store)
    batch = frame(spark, [event(i, i) for i in range(3, 8)] + [event(7, 7)])
    assert event_store.merge_batch(spark, store, batch) == 3
    assert event_store.merge_batch(spark, store, batch) == 0
    seqs = sorted(r.seq for r in spark.read.parquet(store).collect())
    assert seqs == list(range(8))
