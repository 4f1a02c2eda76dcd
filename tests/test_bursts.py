import random
from datetime import timedelta

from hypothesis import given, settings, strategies as st

from authlens.operators import bursts
from events_builder import BASE, event, frame

NAIVE = BASE.replace(tzinfo=None)


def _alerts(spark, rows, **kw):
    return bursts.bruteforce_alerts(frame(spark, rows), **kw).orderBy("flag_type", "flag_value", "alert_no").collect()


def model(times, k, w):
    """Plain sequential model of the consuming rule over sorted times."""
    out, last = [], None
    for i in range(len(times)):
        if i >= k - 1 and times[i] - times[i - k + 1] <= w and (last is None or i >= last + k):
            out.append((times[i - k + 1], times[i]))
            last = i
    return out


def test_burst_gives_one_alert_and_starts_anew(spark):
    rows = [event(i, 13 * i, username=f"guest{i}", ip="192.0.2.44") for i in range(8)]
    rows.append(event(8, 500, event_id=4624, username="guest1", ip="192.0.2.45"))
    got = [r for r in _alerts(spark, rows) if r.flag_type == "ip"]
    assert [(r.flag_value, r.alert_no, r["count"], r.first_seen, r.last_seen) for r in got] == [
        ("192.0.2.44", 1, 5, NAIVE, NAIVE + timedelta(seconds=52))]
    assert got[0].sample_users == [f"guest{i}" for i in range(5)] and got[0].sample_ips == ["192.0.2.44"]


def test_failures_tied_at_one_instant(spark):
    rows = [event(i, 0, username=f"u{i % 2}") for i in range(12)]
    got = [r for r in _alerts(spark, rows) if r.flag_type == "ip"]
    assert [(r.alert_no, r.sample_users) for r in got] == [(1, ["u0", "u1"]), (2, ["u0", "u1"])]


def test_window_bound_is_inclusive(spark):
    inside = [event(i, 30 * i, username=f"u{i}") for i in range(5)]
    assert len([r for r in _alerts(spark, inside) if r.flag_type == "ip"]) == 1
    outside = [event(i, 30 * i, username=f"u{i}", micros=1 if i == 4 else 0) for i in range(5)]
    assert [r for r in _alerts(spark, outside) if r.flag_type == "ip"] == []


def test_reset_counts(spark):
    for n, expected in ((4, 0), (5, 1), (9, 1), (10, 2)):
        rows = [event(i, i, username=f"u{i}") for i in range(n)]
        got = bursts.ip_bursts(frame(spark, rows)).count()
        assert got == expected, (n, got)


def test_ties_extend_sample_list(spark):
    rows = [event(i, 0, username=f"u{i}") for i in range(6)]
    got = [r for r in _alerts(spark, rows) if r.flag_type == "ip"]
    assert len(got) == 1 and got[0]["count"] == 5
    assert sorted(got[0].sample_users) == [f"u{i}" for i in range(6)]


def test_distributed_attack_is_an_account_alert_only(spark):
    rows = [event(i, 60 * i, username="admin", ip=f"198.51.100.{i}") for i in range(5)]
    got = _alerts(spark, rows)
    assert [(r.flag_type, r.flag_value) for r in got] == [("username", "admin")]
    assert got[0].sample_ips == [f"198.51.100.{i}" for i in range(5)]


def test_blank_ip_gives_account_alert_with_blank_sample(spark):
    rows = [event(i, i, username="bob", ip="") for i in range(5)]
    got = _alerts(spark, rows)
    assert [(r.flag_type, r.sample_ips) for r in got] == [("username", [""])]


def test_success_in_the_middle_resets_nothing(spark):
    rows = [event(0, 0), event(1, 1), event(2, 2), event(3, 3, event_id=4624), event(4, 4), event(5, 5)]
    assert bursts.ip_bursts(frame(spark, rows)).count() == 1


def test_null_time_takes_no_part(spark):
    rows = [event(i, i) for i in range(4)] + [event(4, None)]
    assert bursts.ip_bursts(frame(spark, rows)).count() == 0


def test_no_alerts_gives_empty_typed_table(spark):
    rows = [event(i, i, event_id=4624) for i in range(10)]
    df = bursts.bruteforce_alerts(frame(spark, rows))
    assert df.count() == 0
    assert df.columns == ["flag_type", "flag_value", "alert_no", "first_seen", "last_seen", "count",
                          "sample_ips", "sample_users"]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=900), min_size=0, max_size=60),
       st.sampled_from([(3, 60), (5, 120), (4, 30)]), st.integers(min_value=1, max_value=12))
def test_matches_sequential_model_across_range_edges(spark, seconds, rule, ranges):
    k, w = rule
    rows = [event(i, s, username=f"u{i % 3}", ip="203.0.113.9") for i, s in enumerate(seconds)]
    # Copies of one event with the same seq count each time.
    rows += [rows[j] for j in range(0, len(rows), 7)]
    got = (bursts.ip_bursts(frame(spark, rows), threshold=k, window_seconds=w, ranges=ranges)
           .orderBy("alert_no").collect())
    times = sorted((r[1].replace(tzinfo=None), r[0]) for r in rows)
    expected = model([t for t, _ in times], k, timedelta(seconds=w))
    assert [(r.first_seen, r.last_seen) for r in got] == expected
    assert [r.alert_no for r in got] == list(range(1, len(expected) + 1))


def test_sweep_counts_match_single_rule_runs(spark):
    rnd = random.Random(7)
    rows = [event(i, rnd.randint(0, 3000), username=rnd.choice(["a", "b"]),
                  ip=rnd.choice(["203.0.113.1", "203.0.113.2"])) for i in range(300)]
    df = frame(spark, rows)
    sweep = {(r.flag_type, r.threshold, r.window_minutes): r.alerts
             for r in bursts.threshold_sweep(df, thresholds=(3, 5), window_minutes=(1, 2)).collect()}
    assert len(sweep) == 8
    for k in (3, 5):
        for m in (1, 2):
            assert sweep[("ip", k, m)] == bursts.ip_bursts(df, k, m * 60).count()
            assert sweep[("username", k, m)] == bursts.username_bursts(df, k, m * 60).count()


def test_copies_of_one_event_are_cut_into_ranges(spark):
    """100,000 copies of one failure: every fifth raises an alert, and no range holds most of them."""
    copies = frame(spark, [event(1, 0, username="root", ip="203.0.113.9")]).crossJoin(spark.range(100_000)).drop("id")
    got = bursts.bruteforce_alerts(copies, ranges=8).where("flag_type = 'ip'")
    row = got.selectExpr("count(*) n", "max(alert_no) last", "count(distinct alert_no) numbers",
                         "min(sample_users) low", "max(sample_users) high").first()
    assert tuple(row) == (20_000, 20_000, 20_000, ["root"], ["root"])
    fails = bursts.key_failures(copies, "ip", "username")
    largest = (bursts.number_failures(fails, [bursts.default_rule("ip")], ranges=8)
               .groupBy("key", "b").count().agg({"count": "max"}).first()[0])
    assert largest < 30_000
