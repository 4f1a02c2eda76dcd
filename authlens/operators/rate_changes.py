"""Hours in which an address's rate of failed logins shifted.

A period is cut where two constant rates explain its hourly counts best
(twice the gain in Poisson log-likelihood), as long as that gain is large
enough, and both parts are treated the same way.  Only hours with failures are
stored: between two of them a cut gains most at either end of the gap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.functions.events import failed_logins
from authlens.operators.grouped import map_sorted_groups
from authlens.session import ship_package

LEAST_GAIN = 20.0
#: Gains this close to the largest (relative) count as equal; the earliest wins.
EQUAL_GAINS = 1e-9

_CHANGES = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("hour", T.LongType()),
    T.StructField("rate_before", T.DoubleType()),
    T.StructField("rate_after", T.DoubleType()),
])


def _weight(count: np.ndarray, hours: np.ndarray) -> np.ndarray:
    """count * ln(count / hours), 0 for no failures."""
    return count * np.log(np.where(count > 0, count, 1) / np.where(count > 0, hours, 1))


def parts_of_constant_rate(hours: np.ndarray, counts: np.ndarray, least_gain: float = LEAST_GAIN) -> list[tuple[int, int, int]]:
    """First hour, end and failures of each part; ``hours`` rise and have failures."""
    total = np.concatenate([[0], np.cumsum(counts)])
    waiting, parts = [(int(hours[0]), int(hours[-1]) + 1)], []
    while waiting:
        start, end = waiting.pop()
        low, high = np.searchsorted(hours, [start, end])
        n = int(total[high] - total[low])
        cuts = np.unique(np.concatenate([hours[low:high], hours[low:high] + 1]))
        cuts = cuts[(cuts > start) & (cuts < end)]
        if len(cuts):
            before = total[np.searchsorted(hours, cuts)] - total[low]
            gains = 2 * (_weight(before, cuts - start) + _weight(n - before, end - cuts) - _weight(np.array(n), np.array(end - start)))
            if gains.max() >= least_gain:
                cut = int(cuts[np.flatnonzero(gains >= gains.max() * (1 - EQUAL_GAINS))[0]])
                waiting += [(cut, end), (start, cut)]
                continue
        parts.append((start, end, n))
    return parts


def _changes(pdf: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    rows = []
    for a, z in zip(starts.tolist(), [*starts[1:].tolist(), len(pdf)]):
        parts = parts_of_constant_rate(pdf["hour"].to_numpy()[a:z], pdf["failures"].to_numpy()[a:z])
        rates = [n / (end - start) for start, end, n in parts]
        rows += [(pdf["ip"].iloc[a], parts[i][0], rates[i - 1], rates[i]) for i in range(1, len(parts))]
    return pd.DataFrame(rows, columns=_CHANGES.names).astype({"hour": "int64", "rate_before": float, "rate_after": float})


def failure_rate_changes(events: DataFrame) -> DataFrame:
    """One row per change: ``ip``, ``changed_at`` (its first hour) and the failures per hour before and after.

    A period runs from an address's first failure to its last, hours without
    any count as 0.  Copies of an event count once; failures without a time or
    an address are left out.  A task holds one address's hours, not its failures.
    """
    ship_package(events.sparkSession)
    fails = failed_logins(events).where(F.col("timestamp").isNotNull() & (F.col("ip") != "")).select("seq", "ip", "timestamp").dropDuplicates(["seq"])
    hourly = fails.groupBy("ip", F.floor(F.unix_seconds("timestamp") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("failures"))
    changes = map_sorted_groups(hourly, ["ip"], ["hour"], _changes, _CHANGES)
    return changes.select("ip", F.timestamp_seconds(F.col("hour") * 3600).alias("changed_at"), "rate_before", "rate_after")
