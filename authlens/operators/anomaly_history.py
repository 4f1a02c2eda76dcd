"""Anomaly scores of the addresses of every period of an archive, each period treated alone.

One pass fits a forest for each period and a second one scores all rows.  A
period's trees see at most 256 of its rows each, drawn by the same seeded hash
as a single forest's.  For scoring, a period with many addresses is dealt over
several tasks, each with a copy of its forest.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.events import failed_logins
from authlens.operators import iforest
from authlens.operators.aggregates import ip_failure_features
from authlens.operators.numbering import bucketed_ranges, range_buckets
from authlens.schemas import FEATURE_COLUMNS
from authlens.session import checkpointed, ship_package

PERIOD_HOURS = 2
CONTAMINATION = 0.1
#: Rows that one task scores at once.
PART_ROWS = 50_000


def _draw(rows: DataFrame, rate: Column, seed: int) -> DataFrame:
    """Up to 256 rows for each of a period's trees: those with the smallest hashes, all of which are below ``rate``."""
    trees = F.sequence(F.lit(0), F.lit(iforest.N_TREES - 1))
    chances = F.transform(trees, lambda t: F.struct(t.alias("tree_id"), iforest._uniform(seed, t, F.col("ip")).alias("u")))
    picked = rows.select("period", "m", "ip", "x", F.explode(F.filter(chances, lambda c: c["u"] < rate)).alias("c"))
    order = Window.partitionBy("period", "c.tree_id").orderBy("c.u", "ip")
    return (picked.withColumn("place", F.row_number().over(order)).where(f"place <= {iforest.MAX_SAMPLES}")
            .select("period", "m", F.col("c.tree_id").cast("int").alias("tree_id"), F.col("x").alias("_x")))


def _fit(rows: DataFrame, seed: int) -> DataFrame:
    """``period`` and ``forest``, its packed trees, for every period of ``rows`` (period, n, ip, x)."""
    rows = rows.withColumn("m", F.least(F.col("n"), F.lit(iforest.MAX_SAMPLES)))
    few = (iforest.OVERSAMPLE * F.col("m") + 32) / F.col("n")
    sample = checkpointed(_draw(rows, F.when(F.col("n") > 4 * F.col("m"), F.least(few, F.lit(1.0))).otherwise(1.0), seed))
    sizes = sample.groupBy("period", "m", "tree_id").count()
    full = sizes.where(F.col("count") == F.col("m")).groupBy("period").count().where(F.col("count") == iforest.N_TREES).select("period")
    missed = rows.join(full, "period", "left_anti")
    sample = sample.join(full, "period", "left_semi").unionByName(_draw(missed, F.lit(1.0), seed))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        m = int(pdf["m"].iloc[0])
        nodes = [dict(zip(iforest.FOREST_SCHEMA.names, node)) for tree_id, x in pdf.groupby("tree_id")["_x"]
                 for node in iforest.grow_tree(np.array(x.tolist(), dtype=float), int(tree_id), m, seed, FEATURE_COLUMNS)]
        packed = iforest._forest_arrays(nodes, FEATURE_COLUMNS), float(iforest.c_factor([m])[0])
        return pd.DataFrame({"period": [pdf["period"].iloc[0]], "forest": [pickle.dumps(packed)]})

    # Growing trees takes long for the little data it reads, so the periods are spread over all tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sample.repartition(tasks, "period").groupBy("period").applyInPandas(grow, "period long, forest binary")


def _score(rows: pa.Table, forests: pa.Table) -> pa.Table:
    packed, c_m = pickle.loads(forests.column("forest")[0].as_py())
    x = np.array(rows.column("x").to_pylist(), dtype=float).reshape(rows.num_rows, len(FEATURE_COLUMNS))
    return pa.table({"period": rows.column("period"), "ip": rows.column("ip"), "raw": pa.array(iforest.walk_trees(packed, c_m, x))})


def _offsets(raw: DataFrame, contamination: float) -> DataFrame:
    """Each period's exact, linearly interpolated ``contamination`` quantile of ``raw``."""
    values = raw.groupBy("period", "raw").agg(F.count(F.lit(1)).alias("copies"))
    placed = range_buckets(values, [F.col("period"), F.col("raw")])
    numbered = bucketed_ranges(placed, "first", ["period"], [F.col("_range")], [F.col("raw")], "copies")
    h = (F.col("n") - 1) * contamination
    sizes = raw.groupBy("period").agg(F.count(F.lit(1)).alias("n")).select("period", h.alias("h"))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank + 1).between(F.col("first"), F.col("first") + F.col("copies") - 1), F.col("raw")))

    return (numbered.join(sizes, "period").groupBy("period", "h").agg(at(F.floor("h")).alias("low"), at(F.ceil("h")).alias("high"))
            .select("period", (F.col("low") + (F.col("h") - F.floor("h")) * (F.col("high") - F.col("low"))).alias("offset")))


def anomaly_history(events: DataFrame, period_hours: int = PERIOD_HOURS, contamination: float = CONTAMINATION,
                    seed: int = iforest.SEED) -> DataFrame:
    """Features, ``anomaly_score`` and ``anomaly_flag`` of every address in every period with a failure of it.

    Periods start at multiples of ``period_hours`` since 1970 in UTC; periods without
    failures give no rows.  Failures without a time are left out, repeated rows
    count each time.  A period's scores depend on nothing outside of it.
    """
    ship_package(events.sparkSession)
    seconds = period_hours * 3600
    fails = failed_logins(events).where(F.col("timestamp").isNotNull()).withColumn("period", F.floor(F.unix_seconds("timestamp") / seconds) * seconds)
    features = checkpointed(ip_failure_features(fails, ["period"]))
    sizes = features.groupBy("period").agg(F.count(F.lit(1)).alias("n"))
    x = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURE_COLUMNS])
    rows = features.join(sizes, "period").select("period", "n", "ip", x.alias("x"))
    parts = F.ceil(F.col("n") / PART_ROWS)
    forests = _fit(rows, seed).join(sizes, "period").select("period", "forest", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    dealt = rows.select("period", F.pmod(F.xxhash64("ip"), parts).alias("part"), "ip", "x")
    raw = checkpointed(dealt.groupBy("period", "part").cogroup(forests.groupBy("period", "part")).applyInArrow(_score, "period long, ip string, raw double"))
    scored = raw.join(_offsets(raw, contamination), "period").select("period", "ip", (F.col("raw") - F.col("offset")).alias("anomaly_score"))
    return features.join(scored, ["period", "ip"]).select(
        F.timestamp_seconds("period").alias("period_start"), "ip", *FEATURE_COLUMNS, "anomaly_score", (F.col("anomaly_score") < 0).alias("anomaly_flag"))
