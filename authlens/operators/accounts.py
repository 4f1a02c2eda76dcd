"""What account names tell: logins from new addresses, and tried names that imitate real ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.events import FAILED_LOGON, SUCCESSFUL_LOGON
from authlens.operators.numbering import bucketed_row_number, range_buckets
from authlens.session import checkpointed, ship_package


def first_seen_sources(events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Successful logins from an address the account had never logged in from before.

    ``known_ips`` is the number of addresses it had logged in from by then.  An
    account's very first login has nothing to compare with and gives no row.
    Logins without a time, an account or an address are left out; copies of an
    event change nothing.  An account's first login from each address is found
    by partial aggregation and numbered in ranges, however many it has.
    """
    logins = events.where((F.col("event_id") == SUCCESSFUL_LOGON) & F.col("timestamp").isNotNull() & (F.col("username") != "") & (F.col("ip") != ""))
    first = (logins.groupBy("username", "ip").agg(F.min(F.struct("timestamp", "seq")).alias("login"))
             .select("login.seq", "login.timestamp", "username", "ip"))
    order = [F.col("timestamp"), F.col("seq")]
    placed = range_buckets(first, [F.col("username"), *order], ranges)
    numbered = bucketed_row_number(placed, "number", ["username"], [F.col("_range")], order)
    return numbered.where("number > 1").select("seq", "timestamp", "username", "ip", (F.col("number") - 1).alias("known_ips"))


def _lower_ascii(name: Column) -> Column:
    return F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def neighbourhood(name: str) -> tuple[int, np.ndarray]:
    """A hash of ``name``, and the hashes of all texts that lack one of its characters, in linear time."""
    codes = np.frombuffer(name.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    with np.errstate(over="ignore"):
        codes = (codes + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        codes ^= codes >> np.uint64(29)
        powers = np.cumprod(np.full(len(codes), _BASE, np.uint64), dtype=np.uint64)
        sums = np.cumsum(codes * powers, dtype=np.uint64)
        total = sums[-1] if len(sums) else np.uint64(0)
        before = np.concatenate([np.zeros(min(len(codes), 1), np.uint64), sums[:-1]])
        return int(total.astype(np.int64)), (before + (total - sums) * _BASE_INVERSE).astype(np.int64)


def _edit_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys that a tried name and an account share when one edit turns one into the other.

    Kind 0: the account lacks one of the tried name's characters; kind 1: the
    other way round; from kind 2 on: both lack the character at one place.
    """
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.iloc[start:start + 1000]
            keys, kinds, rows = [], [], []
            for i, (name, tried) in enumerate(zip(part["name"], part["tried"])):
                whole, without = neighbourhood(name)
                shorter = np.unique(without)
                keys += [np.array([whole]), shorter, without]
                kinds += [np.array([1 if tried else 0]), np.full(len(shorter), 0 if tried else 1), np.arange(2, len(without) + 2)]
                rows.append(np.full(1 + len(shorter) + len(without), i))
            own = part.iloc[np.concatenate(rows)]
            yield pd.DataFrame({"name": own["name"].to_numpy(), "tried": own["tried"].to_numpy(), "kind": np.concatenate(kinds), "key": np.concatenate(keys)})


def lookalike_accounts(events: DataFrame) -> DataFrame:
    """Names that only ever failed to log in and are one edit away from an account that did log in.

    One edit inserts, deletes or replaces a character (a code point).  Only A-Z
    are lower-cased before comparing.  ``failures`` and ``ips`` (without '')
    describe the tried name.  Copies of an event count once, events without a
    time count too, '' is no name.

    Each name is indexed by what is left of it without any one character, so
    only names that share such a rest are compared.
    """
    ship_package(events.sparkSession)
    logins = (events.where(F.col("event_id").isin(FAILED_LOGON, SUCCESSFUL_LOGON) & (F.col("username") != ""))
              .select("seq", "event_id", _lower_ascii(F.col("username")).alias("name"), "ip").dropDuplicates(["seq"]))
    failed = F.count_if(F.col("event_id") == FAILED_LOGON)
    by_address = logins.groupBy("name", "ip").agg(failed.alias("failures"), (F.count(F.lit(1)) - failed).alias("successes"))
    names = checkpointed(by_address.groupBy("name").agg(
        F.sum("failures").alias("failures"), F.sum("successes").alias("successes"),
        F.count_if((F.col("failures") > 0) & (F.col("ip") != "")).alias("ips")).withColumn("tried", F.col("successes") == 0))
    keys = names.select("name", "tried").mapInPandas(_edit_keys, "name string, tried boolean, kind long, key long")
    tried = keys.where("tried").select("key", "kind", F.col("name").alias("tried"))
    accounts = keys.where("not tried").select("key", "kind", F.col("name").alias("account"))
    pairs = (tried.join(accounts, ["key", "kind"]).select("tried", "account").distinct()
             .where(F.levenshtein("tried", "account", 1) == 1))
    return pairs.join(names.select(F.col("name").alias("tried"), "failures", "ips"), "tried").select("tried", "account", "failures", "ips")
