"""Log-folder ingest: Windows event XML and decoded EVTX text into the event table.

A log folder is a table of files (path relative to the folder, content).  The
per-file tokenizing runs in an Arrow UDF that holds a few MB of text at a time; everything after it
(alias pivoting, fallbacks, time and address cleaning, defaults, status
derivation, classification) is built-in Spark expressions.

Layers, each usable on its own:

* :func:`parse_files` - one row per file with ``well_formed`` and its events.
* :func:`scan_events` - one row per Event element of the well-formed files.
* :func:`system_fields`, :func:`eventdata_aliases`, :func:`child_tag_fallback`,
  :func:`canonical_events` - the field rules.
* :func:`ingest_folder` / :func:`extract_events` - the six- and seven-column tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.functions.events import derived_status_col, event_type_col
from authlens.functions.ips import with_normalized_ip
from authlens.functions.text import strip_ws
from authlens.functions.timestamps import with_event_time
from authlens.session import ship_package
from authlens.sources.xml_tokenizer import tokenize

# Data names (compared case-insensitively) that carry each field.
USER_ALIASES = ["targetusername", "username", "accountname"]
IP_ALIASES = ["ipaddress", "ip"]
STATUS_ALIASES = ["status", "result"]

# File endings read from a log folder: XML documents and decoded EVTX text.
XML_SUFFIX = ".xml"
EVTX_SUFFIX = ".evtx"

_DATA = T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                  T.StructField("value", T.StringType())]))
_EVENT = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("raw_event", T.StringType()),
    T.StructField("event_id_text", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("has_system", T.BooleanType()),
    T.StructField("data", _DATA),
    T.StructField("child_user", T.StringType()),
    T.StructField("child_ip", T.StringType()),
])
_PARSED = T.StructType([T.StructField("well_formed", T.BooleanType()),
                        T.StructField("events", T.ArrayType(_EVENT))])
# The same type as the parser's Arrow arrays have it.
_TEXT = pa.string()
_PARSED_ARROW = pa.struct({"well_formed": pa.bool_(), "events": pa.list_(pa.struct({
    "position": pa.int32(), "raw_event": _TEXT, "event_id_text": _TEXT, "time_text": _TEXT, "has_system": pa.bool_(),
    "data": pa.list_(pa.struct({"name": _TEXT, "value": _TEXT})), "child_user": _TEXT, "child_ip": _TEXT}))})


# Text that is sent to a Python worker at once, and text whose events it holds at once
# (one file at least).  Parsed events take many times the memory of their text.
BATCH_BYTES = 4 << 20
PIECE_BYTES = 1 << 20


def _parse_texts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for contents, fragments in batches:
        parsed, size = [], 0
        for content, fragment in zip(contents, fragments):
            text = content.as_py()
            well_formed, events = tokenize(text, bool(fragment.as_py()))
            parsed.append({"well_formed": well_formed, "events": events})
            size += len(text or "")
            if size >= PIECE_BYTES:
                yield pa.array(parsed, _PARSED_ARROW)
                parsed, size = [], 0
        if parsed:
            yield pa.array(parsed, _PARSED_ARROW)
    # The process lives on for other tasks; what this one needed goes back.
    pa.default_memory_pool().release_unused()


# Marked non-deterministic so that Catalyst evaluates it once per file rather
# than once for every field that is read from its result.
_parse_file = F.arrow_udf(_parse_texts, _PARSED).asNondeterministic()


def folder_files(files: DataFrame) -> DataFrame:
    """The files a folder ingest reads: directly in the folder, ending in .xml or .evtx.

    Names starting with '_' are read too.
    """
    path = F.col("path")
    return files.where(~path.contains("/")
                       & (path.endswith(XML_SUFFIX) | path.endswith(EVTX_SUFFIX)))


def with_parsed(df: DataFrame, content: Column, fragment: Column) -> DataFrame:
    """Add ``_p``: ``well_formed`` and ``events`` of the XML text ``content``."""
    # Batches are bounded by bytes, not only by rows, as a row may hold a whole log file.
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.withColumn("_p", _parse_file(content, fragment))


def parse_files(files: DataFrame) -> DataFrame:
    """Tokenize each file: adds ``well_formed`` and ``events`` (array of raw event records).

    ``.evtx`` text is a run of elements without a root and is checked wrapped
    in one root element; other files must be well-formed documents.
    """
    spark = files.sparkSession
    ship_package(spark)
    # Parsing is per file and CPU-bound: spread files over the cluster when
    # the input arrives in fewer partitions than there are cores.
    cores = spark.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        files = files.repartition(cores, "file_id")
    fragment = F.col("path").endswith(EVTX_SUFFIX)
    parsed = with_parsed(files, F.col("content"), fragment)
    return parsed.select(*[c for c in files.columns if c != "content"],
                         F.col("_p.well_formed").alias("well_formed"),
                         F.col("_p.events").alias("events"))


def scan_events(parsed: DataFrame) -> DataFrame:
    """One row per Event element of each well-formed file, with its raw record fields."""
    return (parsed.where(F.col("well_formed"))
            .select("path", F.explode("events").alias("e"))
            .select("path", "e.*"))


def _last_value(data: Column, names: list[str]) -> Column:
    """The last Data value whose name is one of ``names`` (any case), stripped; '' if none."""
    picked = F.filter(data, lambda d: F.lower(d["name"]).isin(names))
    last = F.try_element_at(picked, F.lit(-1))
    return F.coalesce(strip_ws(last["value"]), F.lit(""))


def _event_id(text: Column) -> Column:
    """Trimmed decimal integer with optional sign, within the int range; else null."""
    t = strip_ws(text)
    digits = F.regexp_replace(t, r"^\+", "")
    as_long = digits.try_cast("long")
    return F.when(t.rlike(r"^[+-]?[0-9]{1,19}$")
                  & as_long.between(-2147483648, 2147483647), as_long.cast("int"))


def parsed_fields(events: DataFrame) -> DataFrame:
    """Add every parsed field to the raw event rows, one projection per step.

    Adds event_id_parsed (null when unreadable), timestamp, username_data,
    ip_data_text, ip_data (cleaned), status_data, username and ip (after the
    child-element fallback).
    """
    df = (events
          .withColumn("event_id_parsed", _event_id(F.col("event_id_text")))
          .withColumn("username_data", _last_value(F.col("data"), USER_ALIASES))
          .withColumn("ip_data_text", _last_value(F.col("data"), IP_ALIASES))
          .withColumn("status_data", _last_value(F.col("data"), STATUS_ALIASES)))
    df = with_event_time(df, "time_text", "timestamp")
    df = with_normalized_ip(df, "ip_data_text", "ip_data")
    df = with_normalized_ip(df, "child_ip", "child_ip_clean")
    return (df
            .withColumn("username", F.when(F.col("username_data") != "", F.col("username_data"))
                        .otherwise(F.coalesce(strip_ws(F.col("child_user")), F.lit(""))))
            .withColumn("ip", F.when(F.col("ip_data") != "", F.col("ip_data"))
                        .otherwise(F.col("child_ip_clean"))))


def system_fields(events: DataFrame) -> DataFrame:
    """path, position, event_id (null when unreadable), time_text and timestamp."""
    return parsed_fields(events).select(
        "path", "position", F.col("event_id_parsed").alias("event_id"), "time_text", "timestamp")


def eventdata_aliases(events: DataFrame) -> DataFrame:
    """username_data, ip_data (cleaned) and status_data from the named Data values."""
    return parsed_fields(events).select("path", "position", "username_data", "ip_data", "status_data")


def child_tag_fallback(events: DataFrame) -> DataFrame:
    """username and ip after filling blanks from plain TargetUserName / IpAddress children."""
    return parsed_fields(events).select("path", "position", "username", "ip")


def ip_texts(events: DataFrame) -> DataFrame:
    """The address text each event supplies and its cleaned form.

    The text is the last ip-alias Data value if it is not blank, else the first
    IpAddress child; events with neither are left out.
    """
    data_text = _last_value(F.col("data"), IP_ALIASES)
    texts = (events.withColumn("_ip_data", data_text)
             .select("path", "position", F.when(F.col("_ip_data") != "", F.col("_ip_data"))
                     .otherwise(F.col("child_ip")).alias("ip_text"))
             .where(F.col("ip_text").isNotNull()))
    return with_normalized_ip(texts, "ip_text", "ip")


def canonical_events(events: DataFrame) -> DataFrame:
    """The typed event table before status derivation (keyed by path, position)."""
    return parsed_fields(events).select(
        "path", "position", "timestamp",
        F.coalesce(F.col("event_id_parsed"), F.lit(0)).alias("event_id"),
        "username", "ip", F.col("status_data").alias("status"),
        F.coalesce(F.col("raw_event"), F.lit("")).alias("raw_event"))


def ingest_folder(files: DataFrame) -> DataFrame:
    """Parse a log folder into the six-column event table (plus path and position).

    Only files directly in the folder ending in .xml or .evtx are read; files
    that are not well-formed contribute nothing.
    """
    events = scan_events(parse_files(folder_files(files)))
    canon = canonical_events(events)
    return canon.select("path", "position", "timestamp", "event_id", "username", "ip",
                        derived_status_col("status", "event_id").alias("status"), "raw_event")


def classify(ingested: DataFrame) -> DataFrame:
    """Add event_type and put the columns in the extracted table's order."""
    return ingested.select("path", "position", "timestamp", "event_id",
                           event_type_col("event_id").alias("event_type"),
                           "username", "ip", "status", "raw_event")


def extract_events(files: DataFrame) -> DataFrame:
    """The classified event table of a log folder (nothing written)."""
    return classify(ingest_folder(files))


def rejected_files(files: DataFrame) -> DataFrame:
    """The read files that are not well-formed: path, file_id."""
    return (parse_files(folder_files(files)).where(~F.col("well_formed"))
            .select("path", "file_id"))


def xml_documents_scan(files: DataFrame) -> DataFrame:
    """Every Event element of the well-formed ``.xml`` documents (any folder).

    path, position (document order) and event_text (exact source text).
    """
    docs = files.where(F.col("path").endswith(XML_SUFFIX))
    return (scan_events(parse_files(docs))
            .select("path", "position", F.col("raw_event").alias("event_text")))


def fragment_files_ingest(files: DataFrame) -> DataFrame:
    """Parsed events of decoded EVTX text files (``.evtx``, any folder)."""
    frags = files.where(F.col("path").endswith(EVTX_SUFFIX))
    canon = canonical_events(scan_events(parse_files(frags)))
    return canon.select("path", "position", "timestamp", "event_id", "username", "ip",
                        derived_status_col("status", "event_id").alias("status"), "raw_event")


def ingest_quality(files: DataFrame) -> DataFrame:
    """Per read file: accepted or not, events contributed and how many lack each field."""
    parsed = parse_files(folder_files(files))
    rows = parsed.select("path", "well_formed", F.explode_outer(
        F.when(F.col("well_formed"), F.col("events"))).alias("e"))
    events = rows.select("path", "well_formed", F.col("e").isNotNull().alias("is_event"), "e.*")
    events = events.withColumn("data", F.coalesce(F.col("data"), F.array().cast(_DATA)))
    ev = F.col("is_event")
    return parsed_fields(events).groupBy("path").agg(
        F.first("well_formed").alias("well_formed"),
        F.count_if(ev).cast("long").alias("events"),
        F.count_if(ev & F.col("timestamp").isNull()).cast("long").alias("null_timestamps"),
        F.count_if(ev & (F.col("ip") == "")).cast("long").alias("blank_ips"),
        F.count_if(ev & (F.col("username") == "")).cast("long").alias("blank_usernames"),
        F.count_if(ev & F.coalesce(F.col("event_id_parsed"), F.lit(0)).eqNullSafe(0))
        .cast("long").alias("zero_event_ids"))
