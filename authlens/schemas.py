"""Declared schemas of the tables the jobs read and write.  Nothing is inferred."""

from pyspark.sql import types as T

# Parsed logon events as delivered: one row per delivered event, copies kept.
LOGON_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_id", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("raw_event", T.StringType()),
])

# Raw log files, one row per file of a log folder.
EVENT_XML = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

# Ordered address-prefix location table; the lowest matching priority wins.
GEO_PREFIXES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

# The extracted (typed and classified) event table of a log folder.
EXTRACTED_EVENTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_id", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("raw_event", T.StringType()),
])

# Brute-force alerts.
ALERTS = T.StructType([
    T.StructField("flag_type", T.StringType()),
    T.StructField("flag_value", T.StringType()),
    T.StructField("alert_no", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("sample_ips", T.ArrayType(T.StringType())),
    T.StructField("sample_users", T.ArrayType(T.StringType())),
])

# Per-address failure features, the anomaly model's input.
IP_FEATURES = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("total_failures", T.LongType()),
    T.StructField("distinct_user_count", T.LongType()),
    T.StructField("failures_per_min", T.DoubleType()),
])

FEATURE_COLUMNS = ["total_failures", "distinct_user_count", "failures_per_min"]
