"""Streaming jobs over delivered logon events, read as a stream in arrival (seq) order.

Every job decides lateness the same way: an event is late when its timestamp
is more than ten minutes behind the newest timestamp delivered before it.
The greatest timestamp seen so far is carried between micro-batches; inside
a micro-batch the running maximum follows ``seq``.  Late events are written
to a side table instead of being dropped silently.

State lives in :class:`BatchState` folders under the job's state root, and
source progress in the stream's checkpoint, so a job stopped at any point
resumes without losing or repeating rows.  Aggregates are maintained as
mergeable per-batch partials (counts, minima, maxima and first-seen distinct
values), so each micro-batch only touches its own rows plus the keys it adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens import schemas
from authlens.functions.events import FAILED_LOGON
from authlens.operators import bursts, lateness
from authlens.session import checkpointed
from authlens.streaming.batch_state import BatchState

MAXTS = T.StructType([T.StructField("max_us", T.LongType())])
LATE = T.StructType([T.StructField("seq", T.LongType()), T.StructField("timestamp", T.TimestampType()),
                     T.StructField("watermark", T.TimestampType()),
                     T.StructField("lateness_seconds", T.DoubleType())])


def read_event_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Delivered events as a stream of Parquet files landing in ``landing``, without their own text.

    No job here needs ``raw_event``, by far the largest column, and a micro-batch
    can't leave out columns that its stream has read.
    Without ``files_per_batch`` a micro-batch takes every file that is there, as
    a delivery written by many tasks needs: its files are in no order.
    """
    reader = spark.readStream.schema(schemas.LOGON_EVENTS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).drop("raw_event")


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _split_late(state: BatchState, batch: DataFrame, batch_id: int, delay_seconds: float):
    """Write this batch's late rows and new maximum; return (on-time rows, watermark after, before)."""
    spark = batch.sparkSession
    before = state.read("maxts", MAXTS, before=batch_id).agg(F.max("max_us")).first()[0]
    late = lateness.late_events(batch, delay_seconds, earlier_max_us=before)
    state.write("late", batch_id, late)
    late = spark.read.parquet(state.path("late", batch_id))
    batch_max = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    new_max = max([v for v in (before, batch_max) if v is not None], default=None)
    state.write("maxts", batch_id, spark.createDataFrame([(new_max,)], MAXTS))
    on_time = batch.join(late.select("seq"), "seq", "left_anti")
    delay_us = int(delay_seconds * 1_000_000)
    wm_before = None if before is None else before - delay_us
    wm_after = None if new_max is None else new_max - delay_us
    return on_time, wm_after, wm_before


def late_side_table(spark: SparkSession, state_root: str) -> DataFrame:
    return BatchState(spark, state_root).read("late", LATE)


# -- headline totals ---------------------------------------------------------------

_TOTALS = T.StructType([T.StructField("events", T.LongType()), T.StructField("failures", T.LongType())])
_VALUE = T.StructType([T.StructField("value", T.StringType())])


def _new_values(state: BatchState, name: str, values: DataFrame, batch_id: int) -> None:
    seen = state.read(name, _VALUE, before=batch_id)
    state.write(name, batch_id, values.distinct().join(seen, "value", "left_anti"))


def kpis_handler(state_root: str, delay_seconds: float = lateness.DEFAULT_DELAY_SECONDS):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = BatchState(spark, state_root)
        batch = batch.persist()
        _split_late(state, batch, batch_id, delay_seconds)
        state.write("totals", batch_id, batch.agg(
            F.count(F.lit(1)).cast("long").alias("events"),
            F.count_if(F.col("event_id") == FAILED_LOGON).cast("long").alias("failures")))
        _new_values(state, "ips", batch.select(F.col("ip").alias("value")), batch_id)
        _new_values(state, "users", batch.select(F.col("username").alias("value")), batch_id)
        batch.unpersist()
    return handle


def kpis_result(spark: SparkSession, state_root: str) -> DataFrame:
    """Current totals: one row like the report's headline totals (all rows, late included)."""
    state = BatchState(spark, state_root)
    totals = state.read("totals", _TOTALS).agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("total_events"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("total_failures"))
    ips = state.read("ips", _VALUE).count()
    users = state.read("users", _VALUE).count()
    return totals.select("*", F.lit(ips).cast("long").alias("unique_ips"),
                         F.lit(users).cast("long").alias("unique_users"))


# -- per-address features ----------------------------------------------------------

_IP_PART = T.StructType([T.StructField("ip", T.StringType()), T.StructField("n", T.LongType()),
                         T.StructField("first_us", T.LongType()), T.StructField("last_us", T.LongType())])
_PAIR = T.StructType([T.StructField("ip", T.StringType()), T.StructField("username", T.StringType())])


def features_handler(state_root: str, delay_seconds: float = lateness.DEFAULT_DELAY_SECONDS):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = BatchState(spark, state_root)
        batch = batch.persist()
        _split_late(state, batch, batch_id, delay_seconds)
        fails = batch.where(F.col("event_id") == FAILED_LOGON)
        state.write("ip_parts", batch_id, fails.groupBy("ip").agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.min(F.unix_micros("timestamp")).alias("first_us"),
            F.max(F.unix_micros("timestamp")).alias("last_us")))
        seen = state.read("pairs", _PAIR, before=batch_id)
        state.write("pairs", batch_id,
                    fails.select("ip", "username").distinct().join(seen, ["ip", "username"], "left_anti"))
        batch.unpersist()
    return handle


def features_result(spark: SparkSession, state_root: str) -> DataFrame:
    """Current per-address failure features (all rows, late included)."""
    state = BatchState(spark, state_root)
    parts = state.read("ip_parts", _IP_PART).groupBy("ip").agg(
        F.sum("n").cast("long").alias("total_failures"),
        F.min("first_us").alias("_first"), F.max("last_us").alias("_last"))
    users = state.read("pairs", _PAIR).groupBy("ip").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_user_count"))
    span = (F.col("_last") - F.col("_first")) / F.lit(60_000_000.0)
    return parts.join(users, "ip", "left").select(
        "ip", "total_failures", F.coalesce("distinct_user_count", F.lit(0)).cast("long").alias("distinct_user_count"),
        F.when(F.col("_last").isNotNull(),
               F.col("total_failures") / F.greatest(span, F.lit(1.0))).alias("failures_per_min"))


# -- failures per minute -----------------------------------------------------------

_MINUTE = T.StructType([T.StructField("minute", T.TimestampType()), T.StructField("failures", T.LongType())])


def per_minute_handler(state_root: str, delay_seconds: float = lateness.DEFAULT_DELAY_SECONDS):
    """On-time failures per minute; a minute is emitted once the watermark passes its end."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = BatchState(spark, state_root)
        batch = batch.persist()
        on_time, wm_after, _ = _split_late(state, batch, batch_id, delay_seconds)
        counts = (on_time.where((F.col("event_id") == FAILED_LOGON) & F.col("timestamp").isNotNull())
                  .groupBy(F.date_trunc("minute", "timestamp").alias("minute"))
                  .agg(F.count(F.lit(1)).cast("long").alias("failures")))
        state.write("minute_parts", batch_id, counts)
        if wm_after is not None:
            done = state.read("emitted", _MINUTE, before=batch_id).select("minute")
            closed = (state.read("minute_parts", _MINUTE, before=batch_id + 1)
                      .where(F.unix_micros("minute") + F.lit(60_000_000) <= F.lit(wm_after))
                      .groupBy("minute").agg(F.sum("failures").cast("long").alias("failures"))
                      .join(done, "minute", "left_anti"))
            state.write("emitted", batch_id, closed)
        batch.unpersist()
    return handle


def per_minute_result(spark: SparkSession, state_root: str, final: bool = True) -> DataFrame:
    """Emitted minutes; with ``final`` (the stream has caught up) the still-open ones too."""
    state = BatchState(spark, state_root)
    emitted = state.read("emitted", _MINUTE)
    if not final:
        return emitted
    rest = (state.read("minute_parts", _MINUTE).groupBy("minute")
            .agg(F.sum("failures").cast("long").alias("failures"))
            .join(emitted.select("minute"), "minute", "left_anti"))
    return emitted.unionByName(rest)


# -- brute-force alerts --------------------------------------------------------------

_ALERT_KEY = ["flag_type", "flag_value", "alert_no"]


def alerts_handler(state_root: str, delay_seconds: float = lateness.DEFAULT_DELAY_SECONDS,
                   emit_every: int = 16):
    """Alerts over on-time failures, emitted once the watermark has passed their last failure.

    Rows older than the watermark are final (no later on-time row can precede
    them), so alerts ending before it are identical to those of the complete
    history and are emitted once, never revised.  Detection runs every
    ``emit_every`` micro-batches (and whenever :func:`emit_alerts` is called),
    trading alert latency for cost.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = BatchState(spark, state_root)
        batch = batch.persist()
        on_time, wm_after, _ = _split_late(state, batch, batch_id, delay_seconds)
        state.write("failures", batch_id, on_time.where(F.col("event_id") == FAILED_LOGON))
        if wm_after is not None and batch_id % emit_every == emit_every - 1:
            _emit_alerts(state, batch_id, wm_after)
        batch.unpersist()
    return handle


def emit_alerts(spark: SparkSession, state_root: str,
                delay_seconds: float = lateness.DEFAULT_DELAY_SECONDS) -> None:
    """Emit every alert that the current watermark has made final (idempotent)."""
    state = BatchState(spark, state_root)
    ids = [int(p.rsplit("=", 1)[1]) for p in state.batches("maxts")]
    if not ids:
        return
    newest = state.read("maxts", MAXTS).agg(F.max("max_us")).first()[0]
    if newest is not None:
        _emit_alerts(state, max(ids), newest - int(delay_seconds * 1_000_000))


_MARK = T.StructType([T.StructField("wm_us", T.LongType())])
_DETECTOR = T.StructType([T.StructField("key", T.StringType()), T.StructField("n_rows", T.LongType()),
                          T.StructField("nxt", T.LongType()), T.StructField("n_alerts", T.LongType())])
_TAIL = T.StructType([T.StructField("key", T.StringType()), T.StructField("t_us", T.LongType()),
                      T.StructField("seq", T.LongType()), T.StructField("value", T.StringType()),
                      T.StructField("rn", T.LongType())])


def _emit_alerts(state: BatchState, batch_id: int, wm_us: int | None) -> None:
    """Detect over the failures finalized since the last emission, continuing each key's state.

    Per rule kind the detector state is one row per key (rows numbered so far,
    next row allowed to alert, alerts raised) plus the key's last k-1 rows
    (and rows tied with the oldest of them), so an emission touches only the
    newly finalized rows.  ``wm_us`` None finalizes everything.
    """
    spark = state.spark
    prev = state.read("emit_marks", _MARK, before=batch_id).agg(F.max("wm_us")).first()[0]
    history = state.read("failures", schemas.LOGON_EVENTS, before=batch_id + 1)
    # Bounds on the column itself reach the scan, which then skips files of earlier failures.
    new = history.where(F.col("timestamp").isNotNull())
    if prev is not None:
        new = new.where(F.col("timestamp") >= F.timestamp_micros(F.lit(prev)))
    if wm_us is not None:
        new = new.where(F.col("timestamp") < F.timestamp_micros(F.lit(wm_us)))
    parts = []
    for flag_type, key, value in bursts.RULE_KINDS:
        rule = bursts.default_rule(flag_type)
        k = rule.threshold
        base = state.latest(f"{flag_type}_state", _DETECTOR, before=batch_id)
        tail = state.latest(f"{flag_type}_tail", _TAIL, before=batch_id)
        fails = bursts.key_failures(new, key, value)
        alerts, numbered = bursts.detect(fails, [rule], prior=tail, base=base)
        alerts = checkpointed(alerts)
        parts.append(bursts.assemble_alerts(alerts, numbered, flag_type, key, k))
        added = fails.groupBy("key").agg(F.count(F.lit(1)).cast("long").alias("n_new"))
        raised = alerts.groupBy("key").agg(F.max("rn").alias("last_rn"),
                                           F.count(F.lit(1)).cast("long").alias("n_new_alerts"))
        updated = (base.join(added, "key", "full").join(raised, "key", "left").select(
            "key",
            (F.coalesce("n_rows", F.lit(0)) + F.coalesce("n_new", F.lit(0))).cast("long").alias("n_rows"),
            F.when(F.col("last_rn").isNotNull(), F.col("last_rn") + k).otherwise(F.col("nxt"))
            .cast("long").alias("nxt"),
            (F.coalesce("n_alerts", F.lit(0)) + F.coalesce("n_new_alerts", F.lit(0))).cast("long")
            .alias("n_alerts")))
        state.write(f"{flag_type}_state", batch_id, updated)
        updated = spark.read.parquet(state.path(f"{flag_type}_state", batch_id))
        rows = numbered.select("key", "t_us", "seq", "value", "rn").join(
            updated.select("key", "n_rows"), "key", "inner")
        last = rows.where(F.col("rn") > F.col("n_rows") - (k - 1))
        oldest = last.groupBy("key").agg(F.min("t_us").alias("oldest"))
        kept = (rows.join(oldest, "key", "left")
                .where((F.col("rn") > F.col("n_rows") - (k - 1)) | (F.col("t_us") == F.col("oldest")))
                .select("key", "t_us", "seq", "value", "rn").dropDuplicates(["key", "rn"]))
        state.write(f"{flag_type}_tail", batch_id, kept)
    state.write("alerts", batch_id, parts[0].unionByName(parts[1]))
    state.write("emit_marks", batch_id, spark.createDataFrame([(wm_us,)], _MARK))


def finish_alerts(spark: SparkSession, state_root: str) -> None:
    """Emit the alerts still held back for late events.  Only for a stream that has ended."""
    state = BatchState(spark, state_root)
    last = max([int(p.rsplit("=", 1)[1]) for p in state.batches("maxts")], default=-1)
    _emit_alerts(state, last + 1, None)


def alerts_result(spark: SparkSession, state_root: str) -> DataFrame:
    """The stored alerts: the last corrected table, if any, and those emitted since.  Reading changes nothing."""
    state = BatchState(spark, state_root)
    corrected = state.newest("corrected_alerts")
    emitted = state.read("alerts", schemas.ALERTS, after=corrected)
    return emitted if corrected is None else state.latest("corrected_alerts", schemas.ALERTS).unionByName(emitted)

