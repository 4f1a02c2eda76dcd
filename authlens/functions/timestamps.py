"""Creation-time text to UTC instants, as column expressions.

Accepted: ``YYYY-MM-DD``, 'T' or one space, ``HH:MM:SS``, an optional
fraction of one or more digits (cut, not rounded, to microseconds), then
optionally 'Z' or an offset ``+HH:MM`` / ``-HH:MM``.  No zone means UTC.
Everything else, impossible dates and times included, gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_RE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
           r"(\.([0-9]+))?(Z|([+-])([0-9]{2}):([0-9]{2}))?\z")


def with_event_time(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``: the UTC instant of the creation-time text in ``src``, or null."""
    p = f"_{dst}_parts"
    df = df.withColumn(p, F.when(F.col(src).rlike(TIME_RE), F.array(
        *[F.regexp_extract(F.col(src), TIME_RE, i) for i in (1, 2, 4, 6, 7, 8)])))
    parts = F.col(p)
    date, clock, frac, sign, off_h, off_m = (parts.getItem(i) for i in range(6))
    local = F.try_to_timestamp(
        F.concat(date, F.lit(" "), clock, F.lit("."), F.rpad(F.substring(frac, 1, 6), 6, "0")),
        F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    off_us = (F.when(sign == "", F.lit(0))
              .otherwise((off_h.cast("long") * 3600 + off_m.cast("long") * 60) * 1_000_000
                         * F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))))
    off_ok = (sign == "") | ((off_h.cast("int") < 24) & (off_m.cast("int") < 60))
    value = F.when(parts.isNotNull() & off_ok & local.isNotNull(),
                   F.timestamp_micros(F.unix_micros(local) - off_us))
    return df.withColumn(dst, value).drop(p)
