"""Follow-up queries on hand-made events, and against their SQL on the stored tables."""

import ipaddress
import math
import os
import random

import pytest

from authlens.operators import accounts, blocklist, bursts, campaigns, rate_changes, trailing, travel
from authlens.plans import investigations
from authlens.sources import tables
from events_builder import event, frame
from oracle import compare, duck

CASES = [
    (investigations.logins_after_bruteforce, investigations.LOGINS_AFTER_BRUTEFORCE_SQL),
    (investigations.attack_campaigns, investigations.ATTACK_CAMPAIGNS_SQL),
    (investigations.first_seen_sources, investigations.FIRST_SEEN_SOURCES_SQL),
    (investigations.impossible_travel, investigations.IMPOSSIBLE_TRAVEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    ok, msg = compare(query(spark, data_dir), duck(data_dir), sql)
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookalikes_match_reference_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    ascii_only = "octet_length(tried) = length(tried) and octet_length(account) = length(account)"
    ok, msg = compare(investigations.lookalike_accounts(spark, data_dir).where(ascii_only), duck(data_dir), investigations.LOOKALIKE_ACCOUNTS_SQL)
    assert ok, msg


@pytest.mark.parametrize("ranges", [1, 7])
def test_logins_after_failures(spark, ranges):
    rows = [event(i, i * 10, username="ann", ip="10.0.0.1" if i % 2 else "10.0.0.2") for i in range(5)]
    rows += [event(10, 40, 4624, "ann", "10.0.0.1"),       # at the last failure's instant, with a greater seq
             event(11, 600, 4624, "ann", ""),              # the first failure is exactly ten minutes old
             event(12, 601, 4624, "ann", "10.0.0.1"),      # only four failures are left
             event(13, 50, 4624, "Ann", "10.0.0.1"), event(14, None, 4624, "ann", "10.0.0.1"), event(15, 50, 4624, "", "10.0.0.1")]
    rows += [event(i, 2000, username="bob", ip="10.0.0.9") for i in range(20, 26)]
    rows += [event(24, 2000, 4625, "bob", "10.0.0.9"), event(19, 2000, 4624, "bob", "10.0.0.9"), event(30, 2000, 4624, "bob", "10.0.0.9")]
    found = {r.seq: (r.failures, r.same_ip_failures, (r.timestamp - r.first_failure).total_seconds())
             for r in trailing.logins_after_bruteforce(frame(spark, rows), ranges=ranges).collect()}
    assert found == {10: (5, 2, 40.0), 11: (5, 0, 600.0), 30: (6, 6, 0.0)}


@pytest.mark.parametrize("ranges", [1, 5])
def test_campaigns_of_overlapping_alerts(spark, ranges):
    # Made-up alerts: (kind, key, number, first minute, last minute, addresses, accounts).
    alerts = [("ip", "a", 1, 0, 2, ["a"], ["u", ""]), ("ip", "a", 2, 12, 13, ["a"], ["v"]), ("ip", "a", 3, 24, 25, ["a"], ["u"]),
              ("username", "u", 1, 1, 9, ["a", "b"], ["u"]), ("ip", "b", 1, 9, 10, ["b"], ["u"]), ("ip", "c", 1, 1, 2, ["c"], ["u"]),
              ("username", "u", 2, 25, 30, ["a"], ["u"])]
    rows = spark.createDataFrame(alerts, "flag_type string, flag_value string, alert_no long, first int, last int, sample_ips array<string>, sample_users array<string>")
    rows = rows.selectExpr("flag_type", "flag_value", "alert_no", "timestamp_seconds(first * 60) as first_seen", "timestamp_seconds(last * 60) as last_seen",
                           "sample_ips", "sample_users")
    table = campaigns.campaign_table(campaigns.assign_campaigns(rows, ranges=ranges)).collect()
    assert sorted((r.flag_type, r.flag_value, r.alert_no, r.alerts, r.ips, r.users) for r in table) == [
        ("ip", "a", 1, 4, 2, 2), ("ip", "a", 3, 2, 1, 1), ("ip", "c", 1, 1, 1, 1)]


def test_first_login_from_each_address(spark):
    rows = [event(1, 5, 4624, "ann", "a"), event(2, 5, 4624, "ann", "b"), event(3, 9, 4624, "ann", "a"), event(4, 8, 4624, "ann", "c"),
            event(4, 8, 4624, "ann", "c"), event(5, 1, 4625, "ann", "d"), event(6, 10, 4624, "ann", "d"), event(7, 9, 4624, "bob", "a")]
    found = accounts.first_seen_sources(frame(spark, rows), ranges=3).collect()
    assert sorted((r.seq, r.ip, r.known_ips) for r in found) == [(2, "b", 1), (4, "c", 2), (6, "d", 3)]


def _edits(a, b):
    """Levenshtein distance by its recurrence."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lookalikes_equal_comparing_every_pair(spark):
    rng = random.Random(8)
    names = sorted({"".join(rng.choice("abé𝄞 ") for _ in range(rng.randrange(1, 7))) for _ in range(400)}) + ["Administrator", "adm1nistrator", "x" * 900, "x" * 901]
    rows = [event(i, i, rng.choice([4624, 4625, 4625]), n, rng.choice(["", "a", "b"])) for i, n in enumerate(names)]
    rows += [event(5000, 1, 4624, "ADMINISTRATOR"), event(5001, None, 4625, "ADM1NISTRATOR", "q"), event(5001, None, 4625, "ADM1NISTRATOR", "q")]
    by_name = {}
    for seq, code, name, ip in {(r[0], r[2], r[3].lower(), r[4]) for r in rows}:
        by_name.setdefault(name, []).append((code, ip))
    real = {n for n, e in by_name.items() if any(code == 4624 for code, _ in e)}
    expected = sorted((t, a, len(by_name[t]), len({ip for _, ip in by_name[t]} - {""}))
                      for t in by_name.keys() - real for a in real if abs(len(t) - len(a)) < 2 and _edits(t, a) == 1)
    assert sorted(map(tuple, accounts.lookalike_accounts(frame(spark, rows)).collect())) == expected and len(expected) > 50


def _split(counts, start, least=20.0):
    """Borders by trying every hour of a whole period, empty hours included."""
    def part(n, hours):
        return n * math.log(n / hours) if n else 0.0

    h, c = len(counts), sum(counts)
    gains = [2 * (part(sum(counts[:k]), k) + part(c - sum(counts[:k]), h - k) - part(c, h)) for k in range(1, h)]
    if not gains or max(gains) < least:
        return [(start, c / h)]
    k = next(i for i, g in enumerate(gains, 1) if g >= max(gains) * (1 - 1e-9))
    return _split(counts[:k], start) + _split(counts[k:], start + k)


def test_rate_changes_equal_trying_every_hour(spark):
    rng = random.Random(11)
    rows, expected = [], []
    for ip in range(12):
        counts = [1] + [rng.choice([0, 0, level, level + 1]) for level in rng.choices([0, 1, 4, 12, 40], k=6) for _ in range(rng.randrange(1, 15))] + [1]
        rows += [event(len(rows) + i, 3600 * hour + i, ip=f"h{ip}") for hour, n in enumerate(counts) for i in range(n)]
        parts = _split(counts, 0)
        expected += [(f"h{ip}", after[0], before[1], after[1]) for before, after in zip(parts, parts[1:])]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    found = rate_changes.failure_rate_changes(frame(spark, rows + rows[:50] + [event(10**6, None), event(10**6 + 1, 0, ip="")])).collect()
    got = sorted((r.ip, round((r.changed_at.timestamp() - rows[0][1].timestamp()) // 3600), r.rate_before, r.rate_after) for r in found)
    assert got == [(ip, hour, pytest.approx(a), pytest.approx(b)) for ip, hour, a, b in sorted(expected)] and len(got) > 12


@pytest.mark.parametrize("ranges", [1, 6])
def test_travel_between_logins(spark, ranges):
    # Made-up places: 90 degrees along the equator are a quarter of 2 * pi * 6371 km.
    prefixes = spark.createDataFrame([(1, "10.1.", "A", None, None, 0.0, 0.0), (2, "10.2.", "B", None, None, 0.0, 90.0),
                                      (3, "10.3.", "C", None, None, 0.0, 0.5)], tables.schemas.GEO_PREFIXES)
    hour = 3600
    rows = [event(1, 0, 4624, "ann", "10.1.0.1"), event(2, 1, 4624, "ann", "192.0.2.1"), event(3, 2, 4625, "ann", "10.3.0.1"),
            event(4, hour, 4624, "ann", "10.2.0.1"), event(4, hour, 4624, "ann", "10.2.0.1"),
            event(5, 20 * hour, 4624, "ann", "10.1.0.1"),                                       # slow enough
            event(6, 20 * hour, 4624, "ann", "10.3.0.1"),                                       # under 100 km
            event(7, 20 * hour, 4624, "ann", "10.2.0.2"),                                       # at the same instant
            event(8, 0, 4624, "bob", "10.2.0.1"), event(9, None, 4624, "bob", "10.1.0.1"), event(10, 1, 4624, "", "10.1.0.1")]
    found = travel.impossible_travel(frame(spark, rows), prefixes, ranges=ranges).collect()
    assert sorted((r.seq, r.previous_seq, r.previous_ip, r.km, r.hours) for r in found) == [
        (4, 1, "10.1.0.1", pytest.approx(math.pi * 6371 / 2), 1.0),
        (7, 6, "10.3.0.1", pytest.approx(math.pi * 6371 * 89.5 / 180), 0.0)]


def _networks(logins, alerts):
    """The block list by trying every width of every flagged address; ``logins`` are (ip, event code)."""
    def parse(text):
        try:
            return None if "%" in text else ipaddress.ip_address(text)
        except ValueError:
            return None

    score, flagged = {}, {}
    for ip, code in logins:
        score[parse(ip)] = score.get(parse(ip), 0) + (code == 4624) - (code == 4625)
    for ip in alerts:
        flagged[parse(ip)] = flagged.get(parse(ip), 0) + 1
    trusted = [a for a, n in score.items() if a and n > 0]
    found = {}
    for address, n in flagged.items():
        if address and score[address] <= 0:
            whole = (24, 33) if address.version == 4 else (64, 129)
            network = next(w for w in (ipaddress.ip_network((address, bits), strict=False) for bits in range(*whole))
                           if not any(t in w for t in trusted if t.version == address.version))
            lowest = network.network_address
            text = str(lowest) if lowest.version == 4 else ":".join(f"{int(lowest):032x}"[i:i + 4] for i in range(0, 32, 4))
            ips, total = found.get(f"{text}/{network.prefixlen}", (0, 0))
            found[f"{text}/{network.prefixlen}"] = (ips + 1, total + n)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_blocklist_equals_trying_every_network(spark, data_root, folder):
    events = tables.logon_events(spark, os.path.join(data_root, folder))
    expected = _networks([tuple(r) for r in events.select("ip", "event_id").collect()], [r.flag_value for r in bursts.ip_bursts(events).collect()])
    assert {r.network: (r.flagged_ips, r.alerts) for r in blocklist.network_blocklist(events).collect()} == expected and expected


@pytest.mark.parametrize("ranges", [1, 5])
def test_blocklist_of_close_neighbours(spark, ranges):
    rng = random.Random(5)
    texts = [f"198.51.100.{i}" for i in range(0, 256, 5)] + [f"2001:db8::{rng.getrandbits(16):x}" for _ in range(40)]
    texts += [f"2001:DB8:0:0:{rng.getrandbits(16):x}::{i:x}" for i in range(20)] + ["::ffff:198.51.100.7", "::FFFF:c633:6407", "ffff::1", "127.0.0.1", "::1"]
    texts += ["198.51.100.010", "fe80::1%eth0", " 198.51.100.1", "host"]
    rows = []
    for ip in texts:
        trusted = rng.random() < 0.3
        rows += [event(len(rows) + i, 10 * i, 4625, ip=ip) for i in range(5)]
        rows += [event(len(rows) + i, None, 4624, ip=ip) for i in range(6 if trusted else 5)]
    expected = _networks([(r[4], r[2]) for r in rows], texts)
    assert {r.network: (r.flagged_ips, r.alerts) for r in blocklist.network_blocklist(frame(spark, rows), ranges).collect()} == expected


def test_blocklist_replaces_an_earlier_one(spark, tmp_path):
    attack = [event(i, i, ip="198.51.100.1") for i in range(5)]
    assert investigations.network_blocklist_to(frame(spark, attack), str(tmp_path / "list")).count() == 1
    assert investigations.network_blocklist_to(frame(spark, attack[:4]), str(tmp_path / "list")).count() == 0
