"""Log-folder ingest rules on small files built here (all content is made up for the tests)."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from authlens import schemas
from authlens.sources import xml_logs

NS = 'xmlns="http://schemas.example.org/events"'


def ev(system="", data="", ns=True):
    open_tag = f"<Event {NS}>" if ns else "<Event>"
    return f"{open_tag}<System>{system}</System><EventData>{data}</EventData></Event>"


def doc(*events, root=True):
    body = "\n".join(events)
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<Events {NS}>\n{body}\n</Events>' if root else body


def files(spark, entries):
    rows = [(i, path, datetime(2025, 11, 30, 12, i), content) for i, (path, content) in enumerate(entries)]
    return spark.createDataFrame(rows, schemas.EVENT_XML)


def by_key(df):
    return {(r.path, r.position): r for r in df.collect()}


def test_fields_aliases_fallbacks_and_defaults(spark):
    t = '<TimeCreated SystemTime="2025-11-30T12:00:01Z"/>'
    events = [
        ev(f"<EventID> 4625 </EventID>{t}",
           '<Data Name="TargetUserName">a</Data><Data Name="ACCOUNTNAME">b</Data>'
           '<Data Name="IpAddress">-</Data><IpAddress>203.0.113.7</IpAddress>'),
        ev(f"<EventID>4625</EventID>{t}", '<Data Name="Status">0xC000006D</Data><Data Name="ip">::1</Data>'),
        ev("<EventID>x</EventID>", "<TargetUserName>  carol </TargetUserName>"),
        ev("<EventID>4624</EventID><TimeCreated>2025-11-30T14:00:00+02:00</TimeCreated>",
           '<Data Name="ip"> 2001:DB8::1 </Data><Data Name="result">ok</Data>'),
        ev("<EventID>99999999999</EventID><TimeCreated SystemTime='2025-11-30T12:00:00.12345678Z'/>",
           '<Data Name="IpAddress">010.1.1.1</Data>'),
    ]
    got = by_key(xml_logs.extract_events(files(spark, [("a.xml", doc(*events))])))
    r1, r2, r3, r4, r5 = (got[("a.xml", i)] for i in range(1, 6))
    assert (r1.username, r1.ip, r1.status, r1.event_type) == ("b", "203.0.113.7", "Failure", "failed_login")
    assert r1.timestamp == datetime(2025, 11, 30, 12, 0, 1)
    assert (r2.ip, r2.status) == ("", "0xC000006D")
    assert (r3.event_id, r3.status, r3.event_type, r3.username, r3.timestamp) == (0, "Unknown", "other", "carol", None)
    assert r4.ip == "2001:0db8:0000:0000:0000:0000:0000:0001" and r4.status == "ok"
    assert r4.timestamp == datetime(2025, 11, 30, 12, 0, 0)
    assert r5.event_id == 0 and r5.ip == "" and r5.timestamp == datetime(2025, 11, 30, 12, 0, 0, 123456)


def test_ip_forms(spark):
    texts = ["::1", "127.0.0.2", "2001:DB8::1", "not-an-ip", "010.1.1.1", "::ffff:10.1.2.3",
             "fe80::1%eth0", "0:0:0:0:0:0:0:1", " 10.0.0.5\t", "1:2:3:4:5:6:7:8:9", "203.0.113.999"]
    events = [ev("<EventID>4625</EventID>", f'<Data Name="IpAddress">{t}</Data>') for t in texts]
    got = by_key(xml_logs.ip_texts(xml_logs.scan_events(xml_logs.parse_files(files(spark, [("b.xml", doc(*events))])))))
    ips = [got[("b.xml", i + 1)].ip for i in range(len(texts))]
    assert ips == ["", "127.0.0.2", "2001:0db8:0000:0000:0000:0000:0000:0001", "", "",
                   "0000:0000:0000:0000:0000:ffff:10.1.2.3", "", "0000:0000:0000:0000:0000:0000:0000:0001",
                   "10.0.0.5", "", ""]


def test_time_layouts(spark):
    texts = ["2025-11-30T12:00:01Z", "2025-11-30 12:00:01", "2025-11-30T12:00:01.1234567Z",
             "2025-11-30T12:00:00+02:00", "2025-13-45T99:00:00Z", "junk", "", "2025-11-30", "12:00:00"]
    events = [ev(f'<EventID>4625</EventID><TimeCreated SystemTime="{t}"/>') for t in texts]
    got = by_key(xml_logs.system_fields(xml_logs.scan_events(xml_logs.parse_files(files(spark, [("c.xml", doc(*events))])))))
    ts = [got[("c.xml", i + 1)].timestamp for i in range(len(texts))]
    assert ts[:4] == [datetime(2025, 11, 30, 12, 0, 1), datetime(2025, 11, 30, 12, 0, 1),
                      datetime(2025, 11, 30, 12, 0, 1, 123456), datetime(2025, 11, 30, 10, 0, 0)]
    assert ts[4:] == [None] * 5


def test_bad_files_are_isolated_and_forms_accepted(spark):
    good = doc(ev("<EventID>4625</EventID>"), "<!-- <Event><System/></Event> -->", ev("<EventID>4624</EventID>"))
    entries = [
        ("good.xml", good),
        ("cut.xml", doc(ev("<EventID>4625</EventID>"))[:-30]),
        ("amp.xml", doc(ev("<EventID>4625</EventID>"), "stray & text")),
        ("single.xml", ev("<EventID>4625</EventID>", ns=False)),
        ("frag.evtx", ev("<EventID>4625</EventID>") + "\n" + ev("<EventID>4624</EventID>")),
        ("bad.evtx", ev("<EventID>4625</EventID>") + "<Event>"),
        ("sub/nested.xml", good),
        ("notes.tmp", good),
    ]
    f = files(spark, entries)
    counts = {r.path: r["count"] for r in xml_logs.extract_events(f).groupBy("path").count().collect()}
    assert counts == {"good.xml": 2, "single.xml": 1, "frag.evtx": 2}
    rejected = sorted(r.path for r in xml_logs.rejected_files(f).collect())
    assert rejected == ["amp.xml", "bad.evtx", "cut.xml"]
    quality = {r.path: (r.well_formed, r.events) for r in xml_logs.ingest_quality(f).collect()}
    assert quality["cut.xml"] == (False, 0) and quality["good.xml"] == (True, 2)
    assert "notes.tmp" not in quality and "sub/nested.xml" not in quality
    scan = {(r.path, r.position) for r in xml_logs.xml_documents_scan(f).collect()}
    assert ("sub/nested.xml", 2) in scan and not any(p == "frag.evtx" for p, _ in scan)


def test_raw_event_is_exact_source_text(spark):
    first = '<Event a="x>y"><System><EventID>4625</EventID><!-- note --></System></Event>'
    second = "<Event/>"
    content = f"<Events>\n  {first}\n  {second}\n</Events>"
    got = xml_logs.scan_events(xml_logs.parse_files(files(spark, [("r.xml", content)])))
    raws = [r.raw_event for r in got.orderBy("position").collect()]
    assert raws == [first, second]


def test_empty_folder_gives_typed_empty_table(spark):
    out = xml_logs.extract_events(files(spark, [("x.tmp", "<Events/>")]))
    assert out.count() == 0
    assert out.columns == [f.name for f in schemas.EXTRACTED_EVENTS.fields]
    assert out.where(F.col("raw_event").isNull()).count() == 0


def test_parser_holds_the_events_of_few_files_at_once(spark):
    content = doc(*[ev("<EventID>4625</EventID>", '<Data Name="ip">203.0.113.7</Data>')] * 2000)
    n, texts = 30, pa.array([content] * 30)
    pieces = list(xml_logs._parse_texts(iter([(texts, pa.array([False] * n))])))
    assert sum(map(len, pieces)) == n
    assert max(map(len, pieces)) * len(content) <= xml_logs.PIECE_BYTES + len(content)
    # Pieces shorter than their batch still meet their own files.
    rows = [(f"{i}.xml", doc(*[ev(f"<EventID>{i}</EventID>")] * (3000 if i % 3 else 1))) for i in range(1, n)]
    found = xml_logs.canonical_events(xml_logs.scan_events(xml_logs.parse_files(files(spark, rows)))).groupBy("path", "event_id").count()
    assert {(r.path, r.event_id, r["count"]) for r in found.collect()} == {(f"{i}.xml", i, 3000 if i % 3 else 1) for i in range(1, n)}
