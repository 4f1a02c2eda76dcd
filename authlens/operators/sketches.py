"""Bounded-memory summaries for very large histories.

* Distinct counts use Theta sketches (exact below the sketch's nominal size,
  about 0.8% relative standard error above it at 2^14 entries).
* Heavy hitters use mergeable Misra-Gries summaries: each partition keeps at
  most ``capacity`` counters while it streams its Arrow batches, and the
  per-partition summaries are summed.  Every estimate undercounts by at most
  N / (capacity + 1), so with ``capacity`` >= 2 / support - 1 every address
  at or above the support is reported and none below half of it.
* Quantiles use Spark's approximate percentile (Greenwald-Khanna).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.functions.events import FAILED_LOGON, failed_logins
from authlens.session import checkpointed, ship_package

LG_NOM_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_nom_entries: int = LG_NOM_ENTRIES) -> F.Column:
    """Approximate distinct count of ``col`` (exact below 2^lg_nom_entries values).

    Theta sketches skip empty strings, so every value gets a one-character
    prefix first: an injective mapping under which '' counts like any value.
    """
    tagged = F.concat(F.lit("v"), F.col(col))
    return F.theta_sketch_estimate(F.theta_sketch_agg(tagged, lg_nom_entries))


def approx_ip_failure_features(events: DataFrame) -> DataFrame:
    """Per-address features with a sketched distinct-account count."""
    agg = failed_logins(events).groupBy("ip").agg(
        F.count(F.lit(1)).alias("total_failures"),
        approx_distinct("username").alias("distinct_user_count_approx"),
        F.min(F.unix_micros("timestamp")).alias("_first"),
        F.max(F.unix_micros("timestamp")).alias("_last"))
    span_min = (F.col("_last") - F.col("_first")) / F.lit(60_000_000.0)
    return agg.select(
        "ip", F.col("total_failures").cast("long"),
        F.col("distinct_user_count_approx").cast("long"),
        F.when(F.col("_last").isNotNull(),
               F.col("total_failures") / F.greatest(span_min, F.lit(1.0))).alias("failures_per_min"))


def approx_report_kpis(events: DataFrame) -> DataFrame:
    """Exact totals with sketched unique address and account counts."""
    return events.agg(
        F.count(F.lit(1)).cast("long").alias("total_events"),
        F.count_if(F.col("event_id") == FAILED_LOGON).cast("long").alias("total_failures"),
        approx_distinct("ip").cast("long").alias("unique_ips_approx"),
        approx_distinct("username").cast("long").alias("unique_users_approx"))


def _misra_gries(capacity: int):
    def summarise(batches):
        counts: dict[str, int] = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            for key, c in pdf["ip"].value_counts(dropna=False).items():
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > capacity:
                # Decrement every counter by the (capacity+1)-th largest count.
                cut = np.sort(np.fromiter(counts.values(), dtype=np.int64))[::-1][capacity]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        yield pd.DataFrame({"ip": list(counts.keys()) + [None],
                            "cnt": list(counts.values()) + [0],
                            "n": [0] * len(counts) + [total]})
    return summarise


_MG_SCHEMA = T.StructType([T.StructField("ip", T.StringType()),
                           T.StructField("cnt", T.LongType()),
                           T.StructField("n", T.LongType())])


def heavy_hitters(keys: DataFrame, support: float = 0.01, capacity: int | None = None) -> DataFrame:
    """Keys (column ``ip``) holding at least ``support`` of all rows: ip, failures_est.

    One pass; each task keeps at most ``capacity`` counters beyond one batch.
    """
    ship_package(keys.sparkSession)
    if capacity is None:
        capacity = int(np.ceil(4.0 / support))
    partial = keys.select("ip").mapInPandas(_misra_gries(capacity), _MG_SCHEMA)
    merged = partial.groupBy("ip").agg(F.sum("cnt").alias("est"), F.sum("n").alias("n"))
    # Summaries are small (at most ``capacity`` counters per partition): keep them once.
    merged = checkpointed(merged)
    total = merged.agg(F.sum("n")).first()[0] or 0
    err = 1.0 / (capacity + 1)
    # Estimates undercount by at most err * N; report at (support - err) * N.
    return (merged.where(F.col("ip").isNotNull())
            .where(F.col("est") >= F.lit((support - err) * total))
            .select("ip", F.col("est").cast("long").alias("failures_est")))


def approx_heavy_hitter_ips(events: DataFrame, support: float = 0.01) -> DataFrame:
    """Addresses with at least ``support`` of all failed logins, from one bounded pass."""
    return heavy_hitters(failed_logins(events).select(F.coalesce("ip", F.lit("")).alias("ip")), support)


def approx_quantiles(values: DataFrame, col: str, qs=(0.5, 0.9, 0.99, 0.999),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Rows (q, value) of approximate quantiles of the non-null ``col``; none when empty."""
    present = values.where(F.col(col).isNotNull())
    agg = present.agg(F.count(F.lit(1)).alias("_n"),
                      F.percentile_approx(col, list(qs), accuracy).alias("_v"))
    return (agg.where(F.col("_n") > 0)
            .select(F.posexplode("_v").alias("_i", "value"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
                    F.col("value").cast("double").alias("value")))
