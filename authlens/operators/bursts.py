"""Brute-force burst detection with consuming alerts (the address and account rules).

Rule, per key (a source address or an account), with threshold ``k`` and
window ``w``: number the key's failures 1..n in (timestamp, seq) order.  Row
``i`` raises an alert when ``t[i] - t[i-k+1] <= w`` (a *candidate*) and ``i``
is at least ``k`` rows after the row that raised the key's previous alert.
An alert therefore consumes its ``k`` failures.

Distributed plan, built so that no task ever holds more than one range of rows,
however hot a key or a single instant of it is:

1. Failures are cut into ranges of about equal size, sampled over (key,
   timestamp, seq, copy).  A running sum over the small table of range sizes
   turns local row numbers into the key's global ones.  Where a key goes on
   from one range to the next, the times of its last ``k-1`` rows go along.
2. Consecutive candidates form runs ``[lo, hi]``; only these bounds go on.
3. Inside a range, accepting from a run is arithmetic (every ``k``-th row
   from an entry point), so the range is folded once for each of the ``k``
   possible entry states.  That gives a ``k``-entry transfer table per range.
4. Per key, the transfer tables are chained over the key's ranges (one small
   row per range) to find each range's real entry state.
5. Accepted rows are the candidates ``e, e+k, ...`` of each run; alert numbers
   come from running sums over range and run counts.
6. Only accepted alerts fetch their ``k`` rows; their sample lists come from
   one row per (key, instant, value).

Several parameter pairs (k, w) can be evaluated in one pass; each row of the
result carries its ``param_id``.  A stream continues a key's numbering and
consuming state from an earlier run by passing its last rows (``prior``) and
per-key counters (``base``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.functions.events import failed_logins
from authlens.operators.grouped import map_sorted_groups
from authlens.operators.numbering import range_buckets
from authlens.session import checkpointed, ship_package

MICROS = 1_000_000
# Default rules: 5 failures within 2 minutes per address, within 10 per account.
IP_THRESHOLD = 5
IP_WINDOW_SECONDS = 120
USER_THRESHOLD = 5
USER_WINDOW_SECONDS = 600


@dataclass(frozen=True)
class BurstRule:
    """One rule: ``threshold`` failures of one key within ``window_seconds``."""
    threshold: int
    window_seconds: float

    @property
    def window_us(self) -> int:
        return int(round(self.window_seconds * MICROS))


def key_failures(events: DataFrame, key: str, value: str) -> DataFrame:
    """The failures a rule keyed by ``key`` works on, with the other column as ``value``.

    Rows with a null timestamp or a blank key take no part in detection.
    """
    return (failed_logins(events)
            .where(F.col("timestamp").isNotNull() & (F.col(key) != ""))
            .select(F.col(key).alias("key"),
                    F.unix_micros("timestamp").alias("t_us"),
                    F.col("seq"),
                    F.col(value).alias("value")))


def number_failures(fails: DataFrame, rules: Sequence[BurstRule], ranges: int | None = None,
                    prior: DataFrame | None = None, base: DataFrame | None = None) -> DataFrame:
    """Step 1: global row numbers per key and, per threshold, the time ``k-1`` rows back.

    Output: key, b (the range), rn, t_us, seq, value and ``first_us_<k>`` for
    each threshold k (null when there are fewer than k rows).  ``ranges`` sets
    the number of ranges; by default Spark chooses it by the size of the data.

    To continue an earlier numbering (a stream), ``prior`` holds each key's
    last rows before ``fails`` (key, t_us, seq, value) and ``base`` the
    number of rows already numbered per key (key, n_rows).
    """
    thresholds = sorted({r.threshold for r in rules})
    reach = thresholds[-1] - 1
    order = [F.col("t_us"), F.col("seq"), F.col("copy")]
    # Copies of one event differ only in ``copy``, which lets a range end between them.
    rows = range_buckets(fails.withColumn("copy", F.monotonically_increasing_id()), [F.col("key"), *order], ranges)
    rows = rows.withColumn("b", F.col("_range").cast("long")).drop("_range")
    by_range = Window.partitionBy("key").orderBy("b")
    sizes = (rows.groupBy("key", "b").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("goes_on", F.lead("b").over(by_range).isNotNull()))
    back = F.row_number().over(Window.partitionBy("key", "b").orderBy(F.desc("t_us")))
    last = (rows.join(sizes.where("goes_on").select("key", "b"), ["key", "b"], "left_semi")
            .withColumn("back", back).where(F.col("back") <= reach).select("key", "b", "t_us"))
    if prior is not None:
        last = last.unionByName(prior.select("key", F.lit(-1).cast("long").alias("b"), "t_us"))
    times = last.groupBy("key", "b").agg(F.sort_array(F.collect_list("t_us")).alias("times"))
    before = by_range.rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(times, ["key", "b"], "full").select(
        "key", "b", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.flatten(F.collect_list("times").over(by_range.rowsBetween(-max(reach, 1), -1))).alias("earlier")
    ).where("n is not null").drop("n")
    if base is not None:
        starts = (starts.join(base.select("key", "n_rows"), "key", "left")
                  .withColumn("offset", F.col("offset") + F.coalesce("n_rows", F.lit(0))).drop("n_rows"))
    w = Window.partitionBy("key", "b").orderBy(*order)
    local = rows.join(starts, ["key", "b"]).select(
        "*", F.row_number().over(w).alias("at"), *[F.lag("t_us", k - 1).over(w).alias(f"lag_{k}") for k in thresholds])
    return local.select(
        "key", "b", (F.col("offset") + F.col("at")).cast("long").alias("rn"), "t_us", "seq", "value",
        *[F.coalesce(f"lag_{k}", F.get("earlier", F.size("earlier") + F.col("at") - k)).alias(f"first_us_{k}")
          for k in thresholds])


def _fold(lo: np.ndarray, hi: np.ndarray, k: int, nxt: int) -> tuple[list[int], int]:
    """Accept from sorted runs starting with the smallest acceptable row ``nxt``.

    Returns each run's first accepted row (-1 when none) and the next
    acceptable row after the last run.
    """
    entries = []
    for a, z in zip(lo.tolist(), hi.tolist()):
        e = a if a > nxt else nxt
        if e <= z:
            entries.append(e)
            nxt = e + k * ((z - e) // k) + k
        else:
            entries.append(-1)
    return entries, nxt


_RUN_TABLE = T.StructType([
    T.StructField("param_id", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("b", T.LongType()),
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
    T.StructField("c0", T.LongType()),
    T.StructField("entry_by_state", T.ArrayType(T.LongType())),
    T.StructField("exit_by_state", T.ArrayType(T.LongType())),
])


def _transfer_tables(thresholds: dict[int, int]):
    """Per (rule, key, range): each run's entry row and the range's exit for every entry state."""
    def process(pdf: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        lo_all = pdf["lo"].to_numpy(dtype=np.int64)
        hi_all = pdf["hi"].to_numpy(dtype=np.int64)
        params = pdf["param_id"].to_numpy()
        ends = list(starts[1:]) + [len(pdf)]
        c0s, entries_col, exits_col = [], [], []
        for a, z in zip(starts.tolist(), ends):
            k = thresholds[int(params[a])]
            lo, hi = lo_all[a:z], hi_all[a:z]
            c0 = int(lo[0])
            per_state = [_fold(lo, hi, k, c0 + s) for s in range(k)]
            exits = [int(x) for _, x in per_state]
            for j in range(z - a):
                entries_col.append([per_state[s][0][j] for s in range(k)])
            c0s.extend([c0] * (z - a))
            exits_col.extend([exits] * (z - a))
        out = pdf[["param_id", "key", "b", "lo", "hi"]].copy()
        out["c0"] = c0s
        out["entry_by_state"] = entries_col
        out["exit_by_state"] = exits_col
        return out
    return process


_ENTRY_TABLE = T.StructType([
    T.StructField("param_id", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("b", T.LongType()),
    T.StructField("state", T.IntegerType()),
])


def _chain_buckets(pdf: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Per (rule, key), walk the ranges in time order and pick each one's entry state."""
    c0s = pdf["c0"].to_numpy()
    exits = pdf["exit_by_state"].tolist()
    inits = pdf["init"].tolist() if "init" in pdf.columns else [None] * len(pdf)
    ends = list(starts[1:]) + [len(pdf)]
    states = np.zeros(len(pdf), dtype=np.int32)
    for a, z in zip(starts.tolist(), ends):
        nxt = None if inits[a] is None or pd.isna(inits[a]) else int(inits[a])
        for i in range(a, z):
            s = 0 if nxt is None or nxt <= c0s[i] else int(nxt - c0s[i])
            states[i] = s
            nxt = int(exits[i][s])
    return pd.DataFrame({"param_id": pdf["param_id"].to_numpy(), "key": pdf["key"].to_numpy(),
                         "b": pdf["b"].to_numpy(), "state": states})


def candidate_runs(numbered: DataFrame, rules: Sequence[BurstRule]) -> DataFrame:
    """Step 2: first and last row of each run of candidates (param_id, key, b, lo, hi)."""
    w = Window.partitionBy("key", "b").orderBy("rn")
    every = range(len(rules))
    flags = numbered.select("key", "b", "rn", *[
        F.coalesce(F.col("t_us") - F.col(f"first_us_{r.threshold}") <= r.window_us, F.lit(False)).alias(f"is_{p}")
        for p, r in enumerate(rules)])
    bounds = flags.select("key", "b", "rn", *[
        column for p in every for column in (
            (F.col(f"is_{p}") & ~F.lag(f"is_{p}", 1, False).over(w)).alias(f"opens_{p}"),
            (F.col(f"is_{p}") & ~F.lead(f"is_{p}", 1, False).over(w)).alias(f"closes_{p}"))])
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    runs = bounds.select("key", "b", F.array(*[
        F.struct(F.lit(p).alias("param_id"), F.col(f"closes_{p}").alias("closes"),
                 F.last(F.when(F.col(f"opens_{p}"), F.col("rn")), ignorenulls=True).over(so_far).alias("lo"),
                 F.col("rn").alias("hi")) for p in every]).alias("runs"))
    return (runs.select("key", "b", F.explode(F.filter("runs", lambda r: r["closes"])).alias("r"))
            .select("r.param_id", "key", "b", "r.lo", "r.hi"))


def accepted_runs(numbered: DataFrame, rules: Sequence[BurstRule],
                  init: DataFrame | None = None) -> DataFrame:
    """Steps 2-4: runs of candidates with their entry row ``e``.

    ``init`` (key, nxt) gives, per key, the smallest row an earlier numbering
    allows to raise the next alert.

    Runs carry ``e`` (-1 when nothing in the run is accepted), their rule's
    threshold ``k`` and ``n_acc``, the number of alerts the run raises.
    """
    thresholds = {p: r.threshold for p, r in enumerate(rules)}
    tables = checkpointed(map_sorted_groups(candidate_runs(numbered, rules), ["param_id", "key", "b"], ["lo"],
                                            _transfer_tables(thresholds), _RUN_TABLE))
    buckets = tables.groupBy("param_id", "key", "b").agg(F.first("c0").alias("c0"),
                                                        F.first("exit_by_state").alias("exit_by_state"))
    if init is not None:
        buckets = buckets.join(init.select("key", F.col("nxt").alias("init")), "key", "left")
    states = map_sorted_groups(buckets, ["param_id", "key"], ["b"], _chain_buckets, _ENTRY_TABLE)
    ks = F.array(*[F.lit(r.threshold).cast("long") for r in rules])
    return (tables.join(states, ["param_id", "key", "b"], "inner")
            .withColumn("e", F.element_at("entry_by_state", F.col("state") + 1))
            .withColumn("k", F.element_at(ks, F.col("param_id") + 1))
            .withColumn("n_acc", F.when(F.col("e") >= 0, F.floor((F.col("hi") - F.col("e")) / F.col("k")) + 1)
                        .otherwise(F.lit(0)).cast("long"))
            .select("param_id", "key", "b", "lo", "hi", "e", "k", "n_acc"))


def detect(fails: DataFrame, rules: Sequence[BurstRule], ranges: int | None = None,
           prior: DataFrame | None = None, base: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Alerts for every rule over prepared failures (key, t_us, seq, value).

    Returns ``(alerts, numbered)`` where alerts hold param_id, key, alert_no,
    rn, first_us, last_us and ``numbered`` is the numbered failure table
    (used to attach sample lists).
    """
    rules = list(rules)
    ship_package(fails.sparkSession)
    numbered = checkpointed(number_failures(fails, rules, ranges, prior, base))
    runs = accepted_runs(numbered, rules, None if base is None else base.select("key", "nxt")).where("n_acc > 0")
    earlier = Window.partitionBy("param_id", "key").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    in_range = Window.partitionBy("param_id", "key", "b").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.groupBy("param_id", "key", "b").agg(F.sum("n_acc").alias("n")).select(
        "param_id", "key", "b", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    if base is not None:
        offsets = (offsets.join(base.select("key", "n_alerts"), "key", "left")
                   .select("param_id", "key", "b", (F.col("offset") + F.coalesce("n_alerts", F.lit(0))).alias("offset")))
    accepted = (runs.withColumn("in_range", F.coalesce(F.sum("n_acc").over(in_range), F.lit(0)))
                .join(offsets, ["param_id", "key", "b"])
                .select("param_id", "key", (F.col("offset") + F.col("in_range") + 1).alias("first_no"),
                        F.posexplode(F.sequence("e", "hi", "k")).alias("i", "rn")))
    first_us = F.element_at(F.array(*[F.col(f"first_us_{r.threshold}") for r in rules]), F.col("param_id") + 1)
    alerts = accepted.join(numbered, ["key", "rn"]).select(
        "param_id", "key", (F.col("first_no") + F.col("i")).cast("long").alias("alert_no"), "rn",
        first_us.alias("first_us"), F.col("t_us").alias("last_us"))
    if prior is not None:
        # Earlier rows take part in sample lists.
        numbered = numbered.unionByName(prior.select("key", "t_us", "seq", "value", "rn"),
                                        allowMissingColumns=True)
    return alerts, numbered


def alert_counts(fails: DataFrame, rules: Sequence[BurstRule], ranges: int | None = None) -> DataFrame:
    """Number of alerts per rule (param_id, alerts), without materialising alerts."""
    rules = list(rules)
    ship_package(fails.sparkSession)
    runs = accepted_runs(number_failures(fails, rules, ranges), rules)
    return runs.groupBy("param_id").agg(F.sum("n_acc").cast("long").alias("alerts"))


def sample_lists(alerts: DataFrame, numbered: DataFrame, threshold: int) -> DataFrame:
    """Distinct ``value``s of each alert's key within [first_seen, last_seen], in first-seen order.

    The instants of an alert are those of its ``threshold`` rows.  Equal values
    of one instant count as one row however many failures carry them.
    """
    instants = (alerts.select("key", "alert_no", F.explode(F.sequence(F.col("rn") - (threshold - 1), F.col("rn"))).alias("rn"))
                .join(numbered.select("key", "rn", "t_us"), ["key", "rn"])
                .select("key", "alert_no", "t_us").distinct())
    values = numbered.groupBy("key", "t_us", "value").agg(F.min("seq").alias("seq"))
    seen = F.array_sort(F.collect_list(F.struct("t_us", "seq", "value")))
    return (instants.join(values, ["key", "t_us"]).groupBy("key", "alert_no")
            .agg(F.array_distinct(F.transform(seen, lambda r: r["value"])).alias("samples")))


def assemble_alerts(alerts: DataFrame, numbered: DataFrame, flag_type: str, key: str,
                    threshold: int, with_samples: bool = True) -> DataFrame:
    """Detector output as alert rows (with sample lists when ``with_samples``)."""
    if with_samples:
        # The alerts feed both their own columns and the sample lists.
        alerts = checkpointed(alerts)
    out = alerts.select(
        F.lit(flag_type).alias("flag_type"), F.col("key").alias("flag_value"), "alert_no",
        F.timestamp_micros("first_us").alias("first_seen"),
        F.timestamp_micros("last_us").alias("last_seen"),
        F.lit(threshold).cast("long").alias("count"), F.col("key"))
    if not with_samples:
        return out.drop("key")
    joined = out.join(sample_lists(alerts, numbered, threshold), ["key", "alert_no"], "left")
    own = F.array(F.col("flag_value"))
    lists = F.coalesce(F.col("samples"), F.array().cast("array<string>"))
    ips, users = (own, lists) if key == "ip" else (lists, own)
    return joined.select("flag_type", "flag_value", "alert_no", "first_seen", "last_seen", "count",
                         ips.alias("sample_ips"), users.alias("sample_users"))


def _rule_alerts(events: DataFrame, flag_type: str, key: str, value: str, rule: BurstRule,
                 ranges: int | None, with_samples: bool) -> DataFrame:
    fails = key_failures(events, key, value)
    alerts, numbered = detect(fails, [rule], ranges)
    return assemble_alerts(alerts, numbered, flag_type, key, rule.threshold, with_samples)


# The two rule kinds: flag type, key column, sample column.
RULE_KINDS = (("ip", "ip", "username"), ("username", "username", "ip"))


def rule_alerts(events: DataFrame, flag_type: str, rule: BurstRule | None = None,
                with_samples: bool = True, ranges: int | None = None) -> DataFrame:
    """Alerts of one rule kind ('ip' or 'username'), by default with its sample lists."""
    _, key, value = next(k for k in RULE_KINDS if k[0] == flag_type)
    return _rule_alerts(events, flag_type, key, value, rule or default_rule(flag_type),
                        ranges, with_samples)


def default_rule(flag_type: str) -> BurstRule:
    return (BurstRule(IP_THRESHOLD, IP_WINDOW_SECONDS) if flag_type == "ip"
            else BurstRule(USER_THRESHOLD, USER_WINDOW_SECONDS))


def ip_bursts(events: DataFrame, threshold: int = IP_THRESHOLD,
              window_seconds: float = IP_WINDOW_SECONDS,
              ranges: int | None = None) -> DataFrame:
    """Address alerts: flag_type, flag_value, alert_no, first_seen, last_seen, count."""
    return _rule_alerts(events, "ip", "ip", "username", BurstRule(threshold, window_seconds),
                        ranges, with_samples=False)


def username_bursts(events: DataFrame, threshold: int = USER_THRESHOLD,
                    window_seconds: float = USER_WINDOW_SECONDS,
                    ranges: int | None = None) -> DataFrame:
    """Account alerts (case-sensitive, across all addresses)."""
    return _rule_alerts(events, "username", "username", "ip", BurstRule(threshold, window_seconds),
                        ranges, with_samples=False)


def bruteforce_alerts(events: DataFrame,
                      ip_threshold: int = IP_THRESHOLD, ip_window_seconds: float = IP_WINDOW_SECONDS,
                      user_threshold: int = USER_THRESHOLD,
                      user_window_seconds: float = USER_WINDOW_SECONDS,
                      ranges: int | None = None) -> DataFrame:
    """The full alert table: address alerts and account alerts with their sample lists."""
    ip = _rule_alerts(events, "ip", "ip", "username", BurstRule(ip_threshold, ip_window_seconds),
                      ranges, with_samples=True)
    user = _rule_alerts(events, "username", "username", "ip",
                        BurstRule(user_threshold, user_window_seconds), ranges,
                        with_samples=True)
    return ip.unionByName(user)


def alert_context(events: DataFrame, **kwargs) -> DataFrame:
    """Each alert's key and number with its two sample lists."""
    return bruteforce_alerts(events, **kwargs).select(
        "flag_type", "flag_value", "alert_no", "sample_ips", "sample_users")


def threshold_sweep(events: DataFrame, thresholds: Sequence[int] = (3, 5, 10),
                    window_minutes: Sequence[int] = (1, 2, 5, 10),
                    ranges: int | None = None) -> DataFrame:
    """Alert counts for every (rule kind, threshold, window) combination, zeros included.

    All combinations of one rule kind share one numbering pass.
    """
    grid = [(k, m) for k in thresholds for m in window_minutes]
    rules = [BurstRule(k, m * 60) for k, m in grid]
    spark = events.sparkSession
    grid_df = spark.createDataFrame([(p, k, m) for p, (k, m) in enumerate(grid)],
                                    "param_id int, threshold int, window_minutes int")
    parts = []
    for flag_type, key, value in (("ip", "ip", "username"), ("username", "username", "ip")):
        counts = alert_counts(key_failures(events, key, value), rules, ranges)
        parts.append(F.broadcast(grid_df).join(counts, "param_id", "left").select(
            F.lit(flag_type).alias("flag_type"), "threshold", "window_minutes",
            F.coalesce(F.col("alerts"), F.lit(0)).cast("long").alias("alerts")))
    return parts[0].unionByName(parts[1])


def alert_total(events: DataFrame, **kwargs) -> DataFrame:
    """One row, ``alerts``: how many address and account alerts the rules raise.

    Counts come from the accepted runs, so no alert rows or sample lists are built.
    """
    parts = []
    for key, value, k, w in (("ip", "username", kwargs.get("ip_threshold", IP_THRESHOLD),
                              kwargs.get("ip_window_seconds", IP_WINDOW_SECONDS)),
                             ("username", "ip", kwargs.get("user_threshold", USER_THRESHOLD),
                              kwargs.get("user_window_seconds", USER_WINDOW_SECONDS))):
        parts.append(alert_counts(key_failures(events, key, value), [BurstRule(k, w)],
                                  kwargs.get("ranges")))
    return parts[0].unionByName(parts[1]).agg(
        F.coalesce(F.sum("alerts"), F.lit(0)).cast("long").alias("alerts"))
