"""Jobs with stored output, on one made-up log folder with a planted attack."""

import ipaddress
import random

import pytest

from authlens import schemas
from authlens.functions.ips import is_valid_ip
from authlens.operators import anomaly
from authlens.plans import jobs
from events_builder import event, frame


def _folder(spark):
    """Log files made up for the tests: 40 quiet addresses, one that attacks 30 accounts, a file cut off."""
    def text(code, second, user, ip):
        return (f'<Event><System><EventID>{code}</EventID><TimeCreated SystemTime="2025-11-30T12:{second // 60:02d}:{second % 60:02d}Z"/></System>'
                f'<EventData><Data Name="TargetUserName">{user}</Data><Data Name="IpAddress">{ip}</Data></EventData></Event>')

    quiet = "".join(text(4625, 40 * i, f"user{i}", f"10.0.0.{i}") for i in range(40)) + text(4624, 5, "user1", "10.0.0.1")
    attack = "".join(text(4625, 600 + 2 * i, f"name{i}", "203.0.113.9") for i in range(30))
    files = [(1, "a.xml", None, f"<Events>{quiet}</Events>"), (2, "b.xml", None, f"<Events>{attack}</Events>"), (3, "c.xml", None, "<Events><Event>")]
    return spark.createDataFrame(files, schemas.EVENT_XML)


@pytest.fixture(scope="module")
def prefixes(spark):
    return spark.createDataFrame([(1, "203.0.", "Nordia", "North", "Port", 1.5, 2.5)], schemas.GEO_PREFIXES)


def test_report_and_dashboard_tables(spark, prefixes, tmp_path):
    counts = {r.table_name: r.row_count for r in jobs.refresh_report_tables_to(_folder(spark), prefixes, f"{tmp_path}/report").collect()}
    assert counts == {"alerts": 6, "anomalies": 41, "failures_by_ip": 41, "failures_per_minute": 27, "kpis": 1,
                      "attacker_positions": 41, "alert_rows": 6, "anomaly_rows": counts["anomaly_rows"]}

    def table(name):
        return spark.read.parquet(f"{tmp_path}/report/{name}")

    assert {r.flag_value for r in table("alerts").collect()} == {"203.0.113.9"}
    assert table("kpis").first()[:2] == (71, 70)
    assert table("attacker_positions").where("lat <> 0").first().asDict() == {"ip": "203.0.113.9", "lon": 2.5, "lat": 1.5}
    lowest = table("anomalies").orderBy("anomaly_score").first()
    assert lowest.ip == "203.0.113.9" and lowest.anomaly_flag and table("failures_by_ip").orderBy("rank_no").first().failures == 30
    again = {r.table_name: r.row_count for r in jobs.dashboard_tables_refresh_to(_folder(spark), prefixes, f"{tmp_path}/dashboard").collect()}
    assert again == {"kpis": 1, "alerts": 6, "anomalies": 41, "failures_by_ip": 41, "failures_per_minute": 27, "first_events": 41}


def test_detection_jobs_and_their_files(spark, tmp_path):
    assert jobs.bruteforce_detection_to(_folder(spark), f"{tmp_path}/detect").count() == 6
    assert "203.0.113.9" in {r.ip for r in jobs.anomaly_detection_to(_folder(spark), f"{tmp_path}/anomaly").collect()}
    parsed = jobs.parsed_events_csv_to(_folder(spark), f"{tmp_path}/parsed")
    assert parsed.count() == 71 and parsed.where("username = 'name7'").count() == 1
    assert jobs.parsed_events_csv_to(_folder(spark).where("file_id = 3"), f"{tmp_path}/none").count() == 0
    burst = [event(i, i, username=f'a"{i}, b', ip="203.0.113.7") for i in range(5)]
    row, = jobs.alerts_csv_to(frame(spark, burst), f"{tmp_path}/alerts").collect()
    assert (row.flag_value, row.sample_users) == ("203.0.113.7", [f'a"{i}, b' for i in range(5)])
    assert jobs.alerts_csv_to(frame(spark, burst[:4]), f"{tmp_path}/alerts").count() == 0


def test_scores_flags_and_ranks_follow_planted_outliers(spark):
    rows = [event(i, i * 40, username="u", ip=f"10.0.0.{i}") for i in range(60)]
    rows += [event(100 + i, 300 + i, username=f"v{i % 20}", ip=f"203.0.113.{i % 2}") for i in range(120)]
    events = frame(spark, rows + [event(999, -9000, ip="10.9.9.9")])
    scored = anomaly.anomalous_ips(events, 120, 0.05).cache()
    planted = {"203.0.113.0", "203.0.113.1"}
    assert scored.count() == 62 and planted <= {r.ip for r in anomaly.flagged(scored).collect()}
    top = anomaly.top_anomalous(scored, 2).collect()
    assert [r.rank_no for r in top] == [1, 2] and {r.ip for r in top} == planted
    flags = anomaly.failure_flags(events, scored)
    assert flags.count() == 181 and flags.where("anomaly_flag and ip like '203%'").count() == 120
    assert flags.where("seq = 999").first().anomaly_score is None


def test_address_validity(spark):
    def valid(text):
        try:
            return "%" not in text and bool(ipaddress.ip_address(text))
        except ValueError:
            return False

    rng = random.Random(6)
    texts = ["", "-", "::", "::1", "1.2.3.4", "01.2.3.4", "1.2.3", "::ffff:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", "fe80::1%eth0", "1::2::3", "a\n", "::1\n"]
    for _ in range(3000):
        groups = [rng.choice(["0", "a", "FF01", "12345", "g", "1.2.3.4"][:rng.choice([3, 3, 3, 6])]) for _ in range(rng.randrange(10))]
        cut = rng.randrange(len(groups) + 1)
        texts.append(":".join(groups[:cut]) + rng.choice([":", "::"]) + ":".join(groups[cut:]))
    frame_ = spark.createDataFrame([(t,) for t in texts], "t string")
    wrong = [r.t for r in frame_.select("t", is_valid_ip(frame_.t).alias("v")).collect() if r.v != valid(r.t)]
    assert wrong == []
