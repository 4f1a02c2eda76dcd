"""Anomaly scores of the addresses failing in the last two hours, renewed with every micro-batch.

The state is the window itself: failures counted by address, account and
instant, none older than the window before the newest failure.  The newest
time only grows, so what left the window never comes back, and a batch reads
one window and not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.functions.events import failed_logins
from authlens.operators import anomaly, iforest
from authlens.operators.aggregates import MICROS_PER_MINUTE
from authlens.session import checkpointed
from authlens.sources import files as fsx
from authlens.streaming.batch_state import BatchState

_WINDOW = T.StructType([T.StructField("ip", T.StringType()), T.StructField("username", T.StringType()),
                        T.StructField("t_us", T.LongType()), T.StructField("n", T.LongType())])
_SCORES = T.StructType([T.StructField("ip", T.StringType()), T.StructField("total_failures", T.LongType()),
                        T.StructField("distinct_user_count", T.LongType()), T.StructField("failures_per_min", T.DoubleType()),
                        T.StructField("anomaly_score", T.DoubleType()), T.StructField("anomaly_flag", T.BooleanType())])


def _features(window: DataFrame) -> DataFrame:
    """The per-address failure features of counted failures."""
    users = window.groupBy("ip", "username").agg(F.sum("n").alias("n"), F.min("t_us").alias("first"), F.max("t_us").alias("last"))
    minutes = (F.max("last") - F.min("first")) / F.lit(float(MICROS_PER_MINUTE))
    return users.groupBy("ip").agg(
        F.sum("n").alias("total_failures"), F.count("username").alias("distinct_user_count"),
        (F.sum("n") / F.greatest(minutes, F.lit(1.0))).alias("failures_per_min"))


def scores_handler(state_root: str, window_minutes: float = anomaly.REPORT_WINDOW_MINUTES,
                   contamination: float = anomaly.REPORT_CONTAMINATION, seed: int = iforest.SEED):
    """Refresh the score table with every micro-batch; late rows count as long as they lie in the window.

    Of the window and the score table, the two last versions written in this
    run are kept: a batch that is repeated starts from the one before.
    """
    written: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = BatchState(spark, state_root)
        new = (failed_logins(batch).where(F.col("timestamp").isNotNull())
               .select("ip", "username", F.unix_micros("timestamp").alias("t_us"), F.lit(1).cast("long").alias("n")))
        known = checkpointed(state.latest("window", _WINDOW, before=batch_id).unionByName(new)
                             .groupBy("ip", "username", "t_us").agg(F.sum("n").alias("n")))
        newest = known.agg(F.max("t_us")).first()[0]
        oldest = 0 if newest is None else newest - int(round(window_minutes * MICROS_PER_MINUTE))
        state.write("window", batch_id, known.where(F.col("t_us") >= oldest))
        features = checkpointed(_features(spark.read.schema(_WINDOW).parquet(state.path("window", batch_id))))
        state.write("scores", batch_id, iforest.fit_and_score(features, contamination, seed).select(_SCORES.names))
        written.extend(p for p in (state.path("window", batch_id), state.path("scores", batch_id)) if p not in written)
        while len(written) > 4:
            fsx.remove(spark, written.pop(0))
    return handle


def current_scores(spark: SparkSession, state_root: str) -> DataFrame:
    """The score table after the last complete micro-batch."""
    return BatchState(spark, state_root).latest("scores", _SCORES)
