"""Nightly correction of the streamed alert table with events that came too late for the stream.

Alerts of one key depend on that key's failures only, so detection runs again
for the keys of late failures alone.  The stored table gets a new version,
written whole beside the old one, when any of its rows changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens import schemas
from authlens.functions.events import failed_logins
from authlens.operators import bursts
from authlens.session import checkpointed
from authlens.streaming.batch_state import BatchState
from authlens.streaming.logon_stream import alerts_result, late_side_table

ALERT = ["flag_type", "flag_value", "first_seen", "last_seen"]


def _detect_again(events: DataFrame, late: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keys (``flag_type``, ``flag_value``) with a late failure, and the complete alerts of these keys."""
    fails = failed_logins(events)
    late_fails = fails.join(late.select("seq").distinct(), "seq", "left_semi")
    keys, alerts = [], []
    for flag_type, key, _ in bursts.RULE_KINDS:
        values = checkpointed(late_fails.where(F.col(key) != "").select(key).distinct())
        keys.append(values.select(F.lit(flag_type).alias("flag_type"), F.col(key).alias("flag_value")))
        alerts.append(bursts.rule_alerts(fails.join(values, key, "left_semi"), flag_type))
    return keys[0].unionByName(keys[1]), alerts[0].unionByName(alerts[1])


def correct_alerts(spark: SparkSession, state_root: str, events: DataFrame) -> DataFrame:
    """Bring the stored alerts of a stream to those of all ``events``; return what was different.

    One row per key and time range that stood a different number of times in
    the stored table (``streamed_alerts``) than it should (``complete_alerts``).
    Changed alert numbers and sample lists are corrected too, but not listed.
    A second run finds nothing and writes nothing.  Alerts that the stream
    emits later are added to the corrected table, until the next run.
    """
    state = BatchState(spark, state_root)
    keys, complete = _detect_again(events, late_side_table(spark, state_root))
    columns = schemas.ALERTS.names
    stored, complete = alerts_result(spark, state_root).select(columns), checkpointed(complete.select(columns))
    affected = checkpointed(stored.join(keys, ["flag_type", "flag_value"], "left_semi").select(columns))
    if not (affected.exceptAll(complete).isEmpty() and complete.exceptAll(affected).isEmpty()):
        version = state.newest("alerts")
        others = stored.join(keys, ["flag_type", "flag_value"], "left_anti").select(columns)
        # The old version is still being read, so the new one first goes elsewhere.
        corrected = checkpointed(others.unionByName(complete))
        state.write("corrected_alerts", -1 if version is None else version, corrected)
    both = affected.select(*ALERT, F.lit(1).alias("streamed"), F.lit(0).alias("complete")).unionByName(
        complete.select(*ALERT, F.lit(0).alias("streamed"), F.lit(1).alias("complete")))
    return both.groupBy(*ALERT).agg(F.sum("streamed").alias("streamed_alerts"), F.sum("complete").alias("complete_alerts")).where(
        "streamed_alerts <> complete_alerts")
