import os
import tempfile
from collections import Counter

import duckdb

from authlens import schemas
from authlens.operators import geo, sketches
from authlens.sources import csv_io
from events_builder import event, frame


def test_prefix_priority_overlap_and_unknowns(spark):
    prefixes = spark.createDataFrame([
        (0, "10.42.7.", "A", None, "a-city", 1.0, 2.0),
        (1, "10.42.", "B", "b-region", "b-city", 3.0, 4.0),
        (2, "10.4", "C", "c", "c", 5.0, 6.0),
        (3, "203.0.113.1", "D", "d", "d", 7.0, 8.0),
        (4, "10.42.", "E", "e", "e", 9.0, 10.0),
    ], schemas.GEO_PREFIXES)
    ips = ["10.42.7.1", "10.42.8.1", "10.41.0.1", "203.0.113.122", "8.8.8.8", "", "203.0.113.999"]
    rows = [event(i, i, ip=ip) for i, ip in enumerate(ips)]
    got = {r.ip: (r.country, r.region, r.lat) for r in geo.geo_enrich(frame(spark, rows), prefixes).collect()}
    assert got == {"10.42.7.1": ("A", None, 1.0), "10.42.8.1": ("B", "b-region", 3.0),
                   "10.41.0.1": ("C", "c", 5.0), "203.0.113.122": ("D", "d", 7.0),
                   "8.8.8.8": ("Unknown", "Unknown", 0.0), "": ("Unknown", "Unknown", 0.0),
                   "203.0.113.999": ("Unknown", "Unknown", 0.0)}


def test_heavy_hitters_guarantees(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = dict(duckdb.sql(f"select ip, count(*) from '{d}/logon_events.parquet' where event_id=4625 group by ip").fetchall())
    n = sum(exact.values())
    from authlens.sources import tables
    got = {r.ip: r.failures_est for r in sketches.approx_heavy_hitter_ips(tables.logon_events(spark, d)).collect()}
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
    for ip, est in got.items():
        assert exact[ip] >= 0.005 * n and abs(est - exact[ip]) <= 0.005 * n


def test_csv_round_trip_keeps_text_exact(spark):
    # Made-up values chosen to stress quoting.
    names = ['NA', 'null', 'None', '', ' pad ', 'a,b', 'say "hi"', 'back\\slash', 'line\nbreak', 'Ünï']
    rows = [(None if i == 3 else event(i, i)[1], 4625, "failed_login", n, "", "Failure",
             f'<Event a="{i}">\n x </Event>') for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, csv_io.EXTRACTED_CSV_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "events")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, csv_io.EXTRACTED_CSV_SCHEMA)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))
    empty = os.path.join(os.path.dirname(path), "empty")
    csv_io.write_csv(df.limit(0), empty)
    assert csv_io.read_csv(spark, empty, csv_io.EXTRACTED_CSV_SCHEMA).count() == 0
    part = [f for f in os.listdir(empty) if f.startswith("part-")]
    assert part and open(os.path.join(empty, part[0])).readline().startswith("timestamp,event_id")


def test_one_csv_file_is_read_by_many_tasks(spark):
    # Made-up event texts, some of which look like the end of a row or end in another way.
    texts = ['<E a="1">\n</E>', '<E>"\n</E>', '<E a="">"\n"</E>', "<E/>", "", "plain", '"', '>"', ">\r\n", ',"\n>', '<E>,"\n,"</E>', '""\n"">']
    rows = [(event(i, i)[1], i, f'u"\n{i}>', ">", "", texts[i * 7 % len(texts)] + texts[i % 5]) for i in range(600)]
    df = spark.createDataFrame(rows, csv_io.PARSED_CSV_SCHEMA)
    root = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    csv_io.write_csv(df, f"{root}/events")
    assert len([f for f in os.listdir(f"{root}/events") if f.startswith("part-")]) == 1
    expected = Counter(map(tuple, df.collect()))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in (997, 1009, 4001):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            back = csv_io.read_csv(spark, f"{root}/events", csv_io.PARSED_CSV_SCHEMA)
            assert back.rdd.getNumPartitions() > 4
            assert Counter(map(tuple, back.collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_sketched_counts_within_bounds(spark, data_root):
    from authlens.operators import aggregates
    from authlens.sources import tables
    from authlens.functions.events import failed_logins
    d = os.path.join(data_root, "sf0.01")
    events = tables.logon_events(spark, d)
    exact = {r.ip: r.distinct_user_count for r in aggregates.ip_failure_features(failed_logins(events)).collect()}
    approx = {r.ip: r.distinct_user_count_approx for r in sketches.approx_ip_failure_features(events).collect()}
    assert approx.keys() == exact.keys()
    for ip, c in exact.items():
        assert approx[ip] == c if c <= 100 else abs(approx[ip] - c) <= 0.05 * c
    kpis = aggregates.report_kpis(events).first()
    sk = sketches.approx_report_kpis(events).first()
    assert sk.total_events == kpis.total_events and sk.total_failures == kpis.total_failures
    assert abs(sk.unique_ips_approx - kpis.unique_ips) <= 0.05 * kpis.unique_ips
    assert abs(sk.unique_users_approx - kpis.unique_users) <= 0.05 * kpis.unique_users


def test_quantile_ranks_within_tolerance(spark):
    import numpy as np
    values = np.random.default_rng(5).exponential(size=20_000)
    df = spark.createDataFrame([(float(v),) for v in values], "failures_per_min double")
    got = {r.q: r.value for r in sketches.approx_quantiles(df, "failures_per_min").collect()}
    ordered = np.sort(values)
    n = len(values)
    for q, v in got.items():
        lo = np.searchsorted(ordered, v, side="left") + 1
        hi = np.searchsorted(ordered, v, side="right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert sketches.approx_quantiles(df.limit(0), "failures_per_min").count() == 0
