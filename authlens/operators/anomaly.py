"""Anomalous source addresses: look-back, features, forest and scores together."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.events import failed_logins
from authlens.operators import aggregates, iforest

# The report and the dashboard score the last two hours at 10% contamination;
# the library default is the last hour at 5%.
DEFAULT_WINDOW_MINUTES = 60
DEFAULT_CONTAMINATION = 0.05
REPORT_WINDOW_MINUTES = 120
REPORT_CONTAMINATION = 0.1

SCORED_COLUMNS = ["ip", "total_failures", "distinct_user_count", "failures_per_min",
                  "anomaly_score", "anomaly_flag"]


def anomalous_ips(events: DataFrame, window_minutes: float | None = DEFAULT_WINDOW_MINUTES,
                  contamination: float = DEFAULT_CONTAMINATION, seed: int = iforest.SEED) -> DataFrame:
    """Every address active in the look-back, with features, anomaly_score and anomaly_flag."""
    recent = aggregates.trailing_lookback(events, window_minutes)
    feats = aggregates.ip_failure_features(recent).persist(StorageLevel.MEMORY_AND_DISK)
    return iforest.fit_and_score(feats, contamination, seed).select(*SCORED_COLUMNS)


def flagged(scored: DataFrame) -> DataFrame:
    """Only the flagged rows."""
    return scored.where(F.col("anomaly_flag"))


def top_anomalous(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lowest scores (ties by address), ranked from 1."""
    order = [F.col("anomaly_score").asc(), F.col("ip").asc()]
    top = scored.orderBy(*order).limit(n)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank_no"),
                      *SCORED_COLUMNS)


def failure_flags(events: DataFrame, scored: DataFrame) -> DataFrame:
    """Every failure with its address's score and flag (null when the address was not scored)."""
    fails = failed_logins(events).select("seq", "timestamp", "username", "ip")
    return fails.join(scored.select("ip", "anomaly_score", "anomaly_flag"), "ip", "left").select(
        "seq", "timestamp", "username", "ip", "anomaly_score", "anomaly_flag")


def score_new_period(events: DataFrame, split_at: str, contamination: float = DEFAULT_CONTAMINATION,
                     seed: int = iforest.SEED) -> DataFrame:
    """Fit on failures before ``split_at``; score the addresses of failures at or after it."""
    fails = failed_logins(events).where(F.col("timestamp").isNotNull())
    cut = F.to_timestamp(F.lit(split_at))
    train = aggregates.ip_failure_features(fails.where(F.col("timestamp") < cut)).persist(
        StorageLevel.MEMORY_AND_DISK)
    later = aggregates.ip_failure_features(fails.where(F.col("timestamp") >= cut)).persist(
        StorageLevel.MEMORY_AND_DISK)
    forest = iforest.fit(train, seed=seed).cache()
    _, offset = iforest.score(train, forest, contamination)
    if offset is None:
        offset = 0.0
    scores, _ = iforest.score(later, forest, contamination, offset=offset)
    return later.join(scores, "ip", "left").select(*SCORED_COLUMNS)
