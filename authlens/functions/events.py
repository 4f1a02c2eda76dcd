"""Column rules for event codes: classification, status derivation, failure selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Windows security event codes the rules look at.
FAILED_LOGON = 4625
SUCCESSFUL_LOGON = 4624


def event_type_col(event_id: Column | str = "event_id") -> Column:
    """'failed_login' for 4625, 'successful_login' for 4624, 'other' for anything else."""
    code = F.col(event_id) if isinstance(event_id, str) else event_id
    return (F.when(code == FAILED_LOGON, F.lit("failed_login"))
            .when(code == SUCCESSFUL_LOGON, F.lit("successful_login"))
            .otherwise(F.lit("other")))


def derived_status_col(status: Column | str = "status",
                       event_id: Column | str = "event_id") -> Column:
    """Keep a recorded status; fill a blank one from the event code."""
    st = F.col(status) if isinstance(status, str) else status
    code = F.col(event_id) if isinstance(event_id, str) else event_id
    return (F.when(F.coalesce(st, F.lit("")) != "", st)
            .when(code == FAILED_LOGON, F.lit("Failure"))
            .when(code == SUCCESSFUL_LOGON, F.lit("Success"))
            .otherwise(F.lit("Unknown")))


def classify_event_type(events: DataFrame) -> DataFrame:
    """Add ``event_type`` from the event code alone (status is ignored)."""
    return events.withColumn("event_type", event_type_col("event_id"))


def derive_status(events: DataFrame) -> DataFrame:
    """Replace a blank ``status`` by the one its event code implies."""
    return events.withColumn("status", derived_status_col("status", "event_id"))


def failed_logins(events: DataFrame) -> DataFrame:
    """The failed-login rows (event code 4625) every detector and chart works on.

    Works on both the delivered table (``event_id``) and the extracted table,
    whose ``event_type`` is derived from the same code.
    """
    if "event_type" in events.columns:
        return events.where(F.col("event_type") == "failed_login")
    return events.where(F.col("event_id") == FAILED_LOGON)


def with_arrival_order(events: DataFrame) -> DataFrame:
    """Ensure a ``seq`` column that orders rows by delivery.

    The delivered table has one; an extracted table is ordered by (path,
    position), which becomes ``seq`` as a struct (structs compare field by field).
    """
    if "seq" in events.columns:
        return events
    return events.withColumn("seq", F.struct("path", "position"))
