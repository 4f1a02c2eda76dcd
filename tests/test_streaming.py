"""Streaming jobs on landing files built here (events made up for the tests), with a restart."""

import glob
import os
import random
import shutil
import tempfile
from collections import Counter

from authlens.operators import aggregates, anomaly, bursts, lateness
from authlens.streaming import corrections, file_ingest, live_scores, logon_stream
from events_builder import event, frame


def _events(spark):
    rnd = random.Random(11)
    rows = []
    t = 0
    for seq in range(600):
        t += rnd.randint(0, 40)
        # Every 25th event arrives from a forwarder that was offline (late).
        when = t - 1800 if seq % 25 == 24 else t
        rows.append(event(seq, when, event_id=rnd.choice([4625, 4625, 4624]),
                          username=rnd.choice(["admin", "bob", ""]),
                          ip=rnd.choice(["203.0.113.5", "198.51.100.7", ""])))
    rows += [rows[i] for i in range(0, 600, 50)]  # re-delivered copies
    return rows


def _land(spark, rows, landing, chunks):
    for i, part in enumerate(chunks):
        staged = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
        frame(spark, [r for r in rows if part[0] <= r[0] < part[1]]).coalesce(1).write.mode(
            "overwrite").parquet(os.path.join(staged, "x"))
        src = glob.glob(os.path.join(staged, "x", "*.parquet"))[0]
        shutil.copy(src, os.path.join(landing, f"chunk-{part[0]:05d}.parquet"))


def _run(spark, handler_factory, after=None):
    rows = _events(spark)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, state, ckpt = (os.path.join(root, n) for n in ("landing", "state", "ckpt"))
    os.makedirs(landing)
    for chunks in ([(0, 200), (200, 400)], [(400, 600)]):
        _land(spark, rows, landing, chunks)
        logon_stream.run_until_caught_up(logon_stream.read_event_stream(spark, landing), ckpt,
                                         handler_factory(state))
        if after:
            after(spark, state)
    return frame(spark, rows), state


def _key(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def _same(a, b):
    return Counter(map(_key, a.collect())) == Counter(map(_key, b.collect()))


def test_totals_and_features_after_restart(spark):
    events, state = _run(spark, logon_stream.kpis_handler)
    assert _same(logon_stream.kpis_result(spark, state), aggregates.report_kpis(events))
    events, state = _run(spark, logon_stream.features_handler)
    expected = aggregates.ip_failure_features(events.where("event_id = 4625"))
    assert _same(logon_stream.features_result(spark, state).select(*expected.columns), expected)


def test_late_rows_side_table_and_alerts(spark):
    events, state = _run(spark, lambda s: logon_stream.alerts_handler(s, emit_every=1),
                         logon_stream.emit_alerts)
    late = lateness.late_events(events)
    assert late.count() > 0
    assert _same(logon_stream.late_side_table(spark, state).select("seq"), late.select("seq"))
    expected = bursts.bruteforce_alerts(lateness.on_time_events(events))
    before = logon_stream.alerts_result(spark, state).count()
    assert logon_stream.alerts_result(spark, state).count() == before
    logon_stream.finish_alerts(spark, state)
    assert _same(logon_stream.alerts_result(spark, state), expected)


def test_late_alert_corrections(spark):
    events, state = _run(spark, logon_stream.alerts_handler, logon_stream.emit_alerts)
    logon_stream.finish_alerts(spark, state)
    keys = corrections.ALERT
    streamed = Counter(tuple(r) for r in logon_stream.alerts_result(spark, state).select(*keys).collect())
    complete = bursts.bruteforce_alerts(events)
    expected = Counter(tuple(r) for r in complete.select(*keys).collect())
    changed = {tuple(r[:4]): (r[4], r[5]) for r in corrections.correct_alerts(spark, state, events).collect()}
    assert changed == {k: (streamed[k], expected[k]) for k in streamed.keys() | expected.keys() if streamed[k] != expected[k]} and changed

    def stored():
        return sorted(map(str, logon_stream.alerts_result(spark, state).select(complete.columns).collect()))

    assert stored() == sorted(map(str, complete.collect()))
    written = os.listdir(os.path.join(state, "corrected_alerts"))
    assert corrections.correct_alerts(spark, state, events).count() == 0
    assert os.listdir(os.path.join(state, "corrected_alerts")) == written


def test_live_scores_equal_those_of_the_whole_table(spark):
    events, state = _run(spark, live_scores.scores_handler)
    expected = anomaly.anomalous_ips(events, 120, 0.1)
    found = live_scores.current_scores(spark, state)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.select(found.columns).collect()))
    assert len(os.listdir(os.path.join(state, "window"))) == 3  # two of the first run, one of the second


def test_files_of_any_name_and_encoding_arrive_as_rows(spark):
    # Made-up log files; the second is cut off.
    text = '<?xml version="1.0" encoding="{0}"?><Events><Event><System><EventID>4625</EventID></System><EventData><Data Name="TargetUserName">{1}</Data></EventData></Event></Events>'
    files = [("_a b%20.xml", text.format("utf-16", "Zoë").encode("utf-16")), ("cut.xml", b"<Events><Event>"),
             ("é.xml", text.format("windows-1252", "Zoë").encode("cp1252")), ("sub/x.xml", text.format("utf-8", "no").encode())]
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for i, (path, content) in enumerate(files):
        row = spark.createDataFrame([(i, path, None, content)], "file_id long, path string, modified_at timestamp, content binary")
        row.write.parquet(f"{root}/landing/part-{i}")
        logon_stream.run_until_caught_up(file_ingest.read_table_stream(spark, f"{root}/landing/part-*"), f"{root}/ckpt", file_ingest.ingest_handler(f"{root}/state"))
    found = file_ingest.ingested_events(spark, f"{root}/state").collect()
    assert sorted((r.path, r.username, r.event_id) for r in found) == [("_a b%20.xml", "Zoë", 4625), ("é.xml", "Zoë", 4625)]
    assert [r.path for r in file_ingest.rejected_files(spark, f"{root}/state").collect()] == ["cut.xml"]


def test_files_landing_in_a_folder(spark):
    # A made-up log file whose name Spark's readers would encode.
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    os.makedirs(f"{root}/landing")
    with open(f"{root}/landing/a b.xml", "wb") as file:
        file.write("<Events><Event><System><EventID>4624</EventID></System></Event></Events>".encode("utf-16"))
    logon_stream.run_until_caught_up(file_ingest.read_file_stream(spark, f"{root}/landing"), f"{root}/ckpt", file_ingest.ingest_handler(f"{root}/state"))
    assert [(r.path, r.event_id) for r in file_ingest.ingested_events(spark, f"{root}/state").collect()] == [("a b.xml", 4624)]


def test_a_delivery_of_many_files_is_one_micro_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    rows, sizes = _events(spark), []
    for first in (0, 300):
        frame(spark, [r for r in rows if first <= r[0] < first + 300]).repartition(5).write.parquet(f"{root}/landing/{first}")
        stream = logon_stream.read_event_stream(spark, f"{root}/landing/*", files_per_batch=None)
        logon_stream.run_until_caught_up(stream, f"{root}/ckpt", lambda batch, _: sizes.append(batch.count()))
    assert sizes == [sum(r[0] < 300 for r in rows), sum(r[0] >= 300 for r in rows)]


def test_event_text_is_left_in_the_landed_files(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    frame(spark, _events(spark)).write.parquet(f"{root}/landing/0")
    stream, seen = logon_stream.read_event_stream(spark, f"{root}/landing/*"), []
    query = (stream.writeStream.foreachBatch(lambda batch, _: seen.append(batch.columns))
             .option("checkpointLocation", f"{root}/ckpt").trigger(availableNow=True).start())
    query.awaitTermination()
    assert set(map(tuple, seen)) == {("seq", "timestamp", "event_id", "username", "ip", "status")}
