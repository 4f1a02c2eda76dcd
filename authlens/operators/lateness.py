"""Events that arrive behind a watermark over event time, decided in arrival order.

For each delivered event (distinct ``seq``) with a timestamp, the watermark is
the greatest timestamp among events delivered before it, minus a delay; the
event is late when its timestamp is below the watermark.

The running maximum over arrival order is computed in two levels: a maximum
per block of ``seq`` values, a running maximum over the small block table, and
a running maximum inside each block, so no task holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.operators.numbering import bucket_of

DEFAULT_DELAY_SECONDS = 600
SEQ_BLOCK = 1 << 16


def with_watermark(events: DataFrame, delay_seconds: float = DEFAULT_DELAY_SECONDS,
                   block: int = SEQ_BLOCK, earlier_max_us: int | None = None) -> DataFrame:
    """One row per distinct seq: seq, timestamp, watermark (null when nothing came before).

    ``earlier_max_us`` is the greatest timestamp (epoch microseconds) of rows
    that arrived before these, when they are checked as one micro-batch of a stream.
    """
    rows = (events.select("seq", "timestamp").dropDuplicates(["seq"])
            .withColumn("_blk", bucket_of(F.col("seq"), block))
            .withColumn("_t", F.unix_micros("timestamp")))
    per_block = rows.groupBy("_blk").agg(F.max("_t").alias("_bmax"))
    before_block = per_block.select(
        "_blk", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prev"))
    inside = Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(before_block, "_blk", "inner").withColumn("_inb", F.max("_t").over(inside))
    top = F.greatest(F.col("_prev"), F.col("_inb"))
    if earlier_max_us is not None:
        top = F.greatest(top, F.lit(int(earlier_max_us)))
    delay_us = int(round(delay_seconds * 1_000_000))
    return joined.select("seq", "timestamp",
                         F.timestamp_micros(top - F.lit(delay_us)).alias("watermark"))


def late_events(events: DataFrame, delay_seconds: float = DEFAULT_DELAY_SECONDS,
                earlier_max_us: int | None = None) -> DataFrame:
    """seq, timestamp, watermark and lateness_seconds of every late event."""
    wm = with_watermark(events, delay_seconds, earlier_max_us=earlier_max_us)
    late = wm.where(F.col("timestamp").isNotNull() & F.col("watermark").isNotNull()
                    & (F.col("timestamp") < F.col("watermark")))
    return late.select("seq", "timestamp", "watermark",
                       ((F.unix_micros("watermark") - F.unix_micros("timestamp")) / F.lit(1e6))
                       .alias("lateness_seconds"))


def on_time_events(events: DataFrame, delay_seconds: float = DEFAULT_DELAY_SECONDS,
                   earlier_max_us: int | None = None) -> DataFrame:
    """All rows of ``events`` (copies included) whose seq is not late."""
    late = late_events(events, delay_seconds, earlier_max_us).select("seq")
    return events.join(late, "seq", "left_anti")
