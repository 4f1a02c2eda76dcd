"""Counting what came shortly before an event, without pairing events.

All rows of both kinds are put into one order (key, time, sequence number) and
cut into ranges of about equal size.  How many counted rows stand before any
place in that order is a running sum inside its range plus the totals of the
ranges before it.  A window's count is the difference between its two ends, so
one key with most of the rows costs no more than many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.events import FAILED_LOGON, SUCCESSFUL_LOGON
from authlens.operators.numbering import range_buckets
from authlens.session import checkpointed

BREAK_IN_FAILURES = 5
BREAK_IN_WINDOW_SECONDS = 600


def trailing_counts(counted: DataFrame, asked: DataFrame, key: Sequence[str], window_seconds: float,
                    ranges: int | None = None) -> DataFrame:
    """For each row of ``asked``: ``n``, the rows of ``counted`` with its key in the time before it.

    Both have the ``key`` columns (never null), ``t_us`` and ``seq``, which is
    unique in ``asked``.  The window ends at the asked row itself (by time, then
    ``seq``) and includes its start.  ``first_us`` is the earliest counted time.
    Rows of ``asked`` with nothing to count have n = 0 and no ``first_us``.
    """
    window_us = int(round(window_seconds * 1_000_000))
    columns = [*key, "t_us", "seq"]
    # A window opens before everything at its first instant (side 0) and closes at the asked row.
    rows = (counted.select(*columns, F.lit(1).alias("side"), F.lit(0).alias("end"))
            .unionByName(asked.select(*columns, F.lit(1).alias("side"), F.lit(1).alias("end")))
            .unionByName(asked.select(*key, (F.col("t_us") - window_us).alias("t_us"), "seq", F.lit(0).alias("side"), F.lit(-1).alias("end"))))
    order = [*key, "t_us", "side", "seq"]
    placed = range_buckets(rows, [F.col(c) for c in order], ranges)
    is_counted = F.col("end") == 0
    totals = placed.where(is_counted).groupBy("_range").agg(
        F.count(F.lit(1)).alias("total"), F.min(F.struct(*order))["t_us"].alias("opening"))
    # One small row per range, so these windows need no partitions.
    offsets = placed.select("_range").distinct().join(totals, "_range", "left").select(
        "_range", F.coalesce(F.sum("total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.last("opening", ignorenulls=True).over(Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)).alias("next_opening"))
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("_range").orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.select(
        "_range", "seq", "end", F.coalesce(F.sum(is_counted.cast("long")).over(before), F.lit(0)).alias("n"),
        F.last(F.when(is_counted, F.col("t_us")), ignorenulls=True).over(after).alias("next_us"))
    ends = counts.where(~is_counted).join(offsets, "_range")
    return ends.groupBy("seq").agg(
        F.sum(F.col("end") * (F.col("n") + F.col("offset"))).alias("n"),
        F.max(F.when(F.col("end") == -1, F.coalesce("next_us", "next_opening"))).alias("opens_us")
    ).select("seq", "n", F.when(F.col("n") > 0, F.col("opens_us")).alias("first_us"))


def logins_after_bruteforce(events: DataFrame, failures: int = BREAK_IN_FAILURES,
                            window_seconds: float = BREAK_IN_WINDOW_SECONDS, ranges: int | None = None) -> DataFrame:
    """Successful logins to accounts with ``failures`` or more failed ones in the time just before.

    Failures count from any address; ``same_ip_failures`` are those from the
    login's own.  Copies of an event (one ``seq``) count once.  Events without
    a time or an account are left out; accounts are compared as exact text.
    Nothing is reset, so one failure can count for several logins.
    """
    known = (events.where(F.col("event_id").isin(FAILED_LOGON, SUCCESSFUL_LOGON) & F.col("timestamp").isNotNull() & (F.col("username") != ""))
             .select("seq", "event_id", "username", "ip", F.unix_micros("timestamp").alias("t_us")).dropDuplicates(["seq"]))
    known = checkpointed(known)
    failed, logins = known.where(F.col("event_id") == FAILED_LOGON), known.where(F.col("event_id") == SUCCESSFUL_LOGON)
    suspect = checkpointed(trailing_counts(failed, logins, ["username"], window_seconds, ranges).where(F.col("n") >= failures)
                           .join(logins, "seq"))
    from_address = suspect.where("ip <> ''")
    pairs = from_address.select("username", "ip").distinct()
    same = trailing_counts(failed.join(pairs, ["username", "ip"], "left_semi"), from_address, ["username", "ip"], window_seconds, ranges)
    return (suspect.join(same.select("seq", F.col("n").alias("same")), "seq", "left")
            .select("seq", F.timestamp_micros("t_us").alias("timestamp"), "username", "ip", F.col("n").alias("failures"),
                    F.coalesce("same", F.lit(0)).cast("long").alias("same_ip_failures"), F.timestamp_micros("first_us").alias("first_failure")))
