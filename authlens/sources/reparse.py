"""Rebuilding the stored event table from the XML text kept with each event."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.functions.events import derived_status_col, event_type_col
from authlens.session import ship_package
from authlens.sources import event_store, xml_logs

log = logging.getLogger(__name__)

PARSED = ["timestamp", "event_id", "username", "ip", "status"]
XML_SPACE = " \t\r\n"


def reparse_events(events: DataFrame) -> DataFrame:
    """One row per ``seq`` with the fields that today's extraction rules find in ``raw_event``.

    An event is ``readable`` when its text is one well-formed Event element;
    all others keep their stored fields.  ``changed`` lists the fields whose
    value differs from the stored one.  The text itself stays as it is.
    """
    ship_package(events.sparkSession)
    once = events.select("seq", "raw_event", F.struct(*PARSED).alias("stored")).dropDuplicates(["seq"])
    read = xml_logs.with_parsed(once, F.col("raw_event"), F.lit(False))
    found = F.col("_p.events")
    # The text must be the element itself: no prolog, comment or further event around or inside it.
    whole = (F.size(found) == 1) & (F.get(found, F.lit(0))["raw_event"] == F.trim("raw_event", F.lit(XML_SPACE)))
    read = read.select("seq", "raw_event", "stored", F.coalesce(F.col("_p.well_formed") & whole, F.lit(False)).alias("readable"),
                       F.get(found, F.lit(0)).alias("event"))
    fields = xml_logs.parsed_fields(read.select("seq", F.col("raw_event").alias("text"), "stored", "readable", "event.*"))
    fields = fields.withColumn("event_id", F.coalesce("event_id_parsed", F.lit(0)))
    fields = fields.withColumn("status", derived_status_col("status_data", "event_id"))
    kept = fields.select("seq", F.col("text").alias("raw_event"), "stored", "readable", *[
        F.when(F.col("readable"), F.col(c)).otherwise(F.col(f"stored.{c}")).alias(c) for c in PARSED])
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in PARSED]))
    return kept.select("seq", "timestamp", "event_id", event_type_col("event_id").alias("event_type"), "username", "ip", "status",
                       "raw_event", "readable", changed.alias("changed"))


def rebuild_event_table(events: DataFrame, table_path: str) -> DataFrame:
    """Store the events of :func:`reparse_events` by date, and return them read back.

    ``table_path`` must not be the table that ``events`` reads.  The unreadable
    events are written beside it as ``<table>_unreadable``, and their number is logged.
    """
    spark = events.sparkSession
    rebuilt = reparse_events(events)
    event_store.write_partitioned_by_date(rebuilt, table_path)
    stored = event_store.read_partitioned_by_date(spark, table_path, rebuilt.schema).drop("event_date")
    report = table_path.rstrip("/") + "_unreadable"
    stored.where("not readable").select("seq", "raw_event").write.mode("overwrite").parquet(report)
    unreadable = spark.read.parquet(report).count()
    if unreadable:
        log.warning("%d events keep their stored fields, as their text can't be read; listed in %s", unreadable, report)
    return stored
