"""Anomaly-model queries over a data folder's ``logon_events`` table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from authlens.functions import events as ev
from authlens.operators import aggregates, anomaly, iforest
from authlens.operators import anomaly_history as history
from authlens.sources import tables

# Failures before this instant train the model; later ones are scored with it.
NEW_PERIOD_START = "2025-11-27T12:00:00Z"


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    fails = ev.failed_logins(tables.logon_events(spark, data_dir))
    return aggregates.ip_failure_features(fails).persist(StorageLevel.MEMORY_AND_DISK)


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's nodes, fitted on all addresses' failure features."""
    return iforest.fit(_features(spark, data_dir))


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """ip, anomaly_score and anomaly_flag for every address (contamination 0.05)."""
    feats = _features(spark, data_dir)
    scores, _ = iforest.score(feats, iforest.fit(feats).cache(), 0.05)
    return scores


def features_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's features joined to its score and flag."""
    feats = _features(spark, data_dir)
    scores, _ = iforest.score(feats, iforest.fit(feats).cache(), 0.05)
    return feats.join(scores, "ip", "left").select(*anomaly.SCORED_COLUMNS)


def anomalous_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses of the last hour of failures, scored (contamination 0.05)."""
    return anomaly.anomalous_ips(tables.logon_events(spark, data_dir))


def anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The addresses of every two-hour period, scored as the report scores the latest one."""
    return history.anomaly_history(tables.logon_events(spark, data_dir))


def flagged_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the addresses the model flags."""
    return anomaly.flagged(anomaly.anomalous_ips(tables.logon_events(spark, data_dir)))


def top_anomalous_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lowest-scored addresses with the report's parameters (120 minutes, 0.1)."""
    scored = anomaly.anomalous_ips(tables.logon_events(spark, data_dir),
                                   anomaly.REPORT_WINDOW_MINUTES, anomaly.REPORT_CONTAMINATION)
    return anomaly.top_anomalous(scored)


def failure_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failure with its address's score and flag (report parameters)."""
    events = tables.logon_events(spark, data_dir)
    scored = anomaly.anomalous_ips(events, anomaly.REPORT_WINDOW_MINUTES, anomaly.REPORT_CONTAMINATION)
    return anomaly.failure_flags(events, scored)


def iforest_score_new_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses of the later period scored by a forest fitted on the earlier one."""
    return anomaly.score_new_period(tables.logon_events(spark, data_dir), NEW_PERIOD_START)
