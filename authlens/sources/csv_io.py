"""Lossless CSV sinks and scans for the event and alert tables.

Writing quotes fields that need it (quotes doubled), keeps white space, writes
instants as UTC with microseconds and a null instant as an empty field.
Reading declares the schema (no inference) and restores '' for text fields,
which Spark's CSV parser returns as null; 'NA', 'null' and 'None' stay text.
A file is read by many tasks, although its quoted fields hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.session import new_work_dir
from authlens.sources import files as fsx

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": "",
    "emptyValue": '""',
}
_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}
# One row: text outside quotes, and quoted fields with their line breaks.
_ROW = r'(?:[^"\n]++|"(?:[^"]++|"")*+")++'


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as headed CSV, replacing what is at ``path``.

    ``single_file`` produces one part file (a header is written even with no
    rows); otherwise every task writes its own part, for large tables.
    """
    if not single_file:
        _write(df, path)
        return
    # One file has one writer.  Many tasks compute the rows and pack them by column,
    # several times smaller than their text, so that the writer has little to read.
    spark = df.sparkSession
    packed = new_work_dir(spark, "csv-rows")
    df.write.option("compression", "zstd").parquet(packed)
    _write(spark.read.schema(df.schema).parquet(packed).coalesce(1), path)
    fsx.remove(spark, packed)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, last: str = ">") -> DataFrame:
    """Read a CSV written by :func:`write_csv` with ``schema``; text fields come back exact.

    ``last`` is the character that values of the last column end with, such as
    the ``>`` of an event's XML text.  Followed by one quote and a line break it
    can only be the end of a row, as quotes inside a field are doubled; so tasks
    start reading there.  Rows that end otherwise are read with the next one that does.
    """
    end = f'{last}"'
    text = F.col("value")
    # The reader leaves out the text it splits at, and with it a closing quote.
    quotes = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))
    whole = F.when(quotes % 2 == 1, F.concat(text, F.lit(end))).otherwise(text)
    rows = (spark.read.text(path, lineSep=f"{end}\n")
            .select(F.explode(F.regexp_extract_all(whole, F.lit(_ROW), 0)).alias("row"))
            .where(F.col("row") != ",".join(schema.names)))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    df = rows.select(F.from_csv("row", ddl, _READ_OPTIONS).alias("r")).select("r.*")
    return df.select([
        F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name) for f in schema.fields])


ALERTS_CSV_SCHEMA = T.StructType([
    T.StructField("flag_type", T.StringType()),
    T.StructField("flag_value", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("sample_ips", T.StringType()),
    T.StructField("sample_users", T.StringType()),
])


def write_alerts_csv(alerts: DataFrame, path: str) -> None:
    """Alerts as CSV with both sample lists as JSON arrays (header even when empty)."""
    write_csv(alerts.select("flag_type", "flag_value", "first_seen", "last_seen", "count",
                            F.to_json("sample_ips").alias("sample_ips"),
                            F.to_json("sample_users").alias("sample_users")), path)


def read_alerts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an alerts CSV back with the sample lists parsed from JSON."""
    df = read_csv(spark, path, ALERTS_CSV_SCHEMA, last="]")
    arr = T.ArrayType(T.StringType())
    return df.select("flag_type", "flag_value", "first_seen", "last_seen", "count",
                     F.from_json("sample_ips", arr).alias("sample_ips"),
                     F.from_json("sample_users", arr).alias("sample_users"))


PARSED_CSV_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_id", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("raw_event", T.StringType()),
])

EXTRACTED_CSV_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_id", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("raw_event", T.StringType()),
])
