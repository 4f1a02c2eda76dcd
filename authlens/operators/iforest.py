"""Distributed isolation forest over per-address features (Liu, Ting and Zhou, ICDM 2008).

Fit: 100 trees, each on ``m = min(256, n)`` distinct rows drawn by a seeded
hash, so the sample does not depend on partitioning.  A hash pre-filter lets
only a few times ``m`` rows per tree reach the shuffle; a tree whose
pre-filtered sample is short is redrawn without the filter, so the sample is
always exact.  Trees are grown in parallel, one ``applyInPandas`` group per
tree; every random choice is seeded from (seed, tree, node).

Score: the forest (at most 100 x 511 nodes) is broadcast to an Arrow-batched
UDF that walks all trees for a batch of rows at once.  The offset is the
exact ``contamination`` quantile of the raw scores, linearly interpolated,
found by bracketing with an approximate quantile and finishing on the few
values inside the bracket.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authlens.operators.numbering import bucketed_ranges, range_buckets
from authlens.schemas import FEATURE_COLUMNS
from authlens.session import checkpointed, ship_package

N_TREES = 100
MAX_SAMPLES = 256
SEED = 42
EULER_GAMMA = 0.5772156649
# Expected pre-filtered rows per tree, as a multiple of m.
OVERSAMPLE = 4.0

FOREST_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("size", T.LongType()),
])


def c_factor(x):
    """Average path length of an unsuccessful search in a binary tree of x points."""
    x = np.asarray(x, dtype=float)
    out = np.zeros_like(x)
    out[x == 2] = 1.0
    big = x > 2
    out[big] = 2.0 * (np.log(x[big] - 1.0) + EULER_GAMMA) - 2.0 * (x[big] - 1.0) / x[big]
    return out


def _feature_vector(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select("*", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]).alias("_x"))


def _uniform(seed: int, tree, key) -> F.Column:
    """Reproducible uniform [0, 1) from (seed, tree, key)."""
    h = F.xxhash64(F.lit(seed), tree, key)
    return h.cast("double") / F.lit(float(2 ** 64)) + F.lit(0.5)


def grow_tree(X: np.ndarray, tree_id: int, m: int, seed: int, features: list[str]) -> list[tuple]:
    """The nodes of one tree over its rows ``X``, in the order of ``FOREST_SCHEMA``."""
    max_depth = int(math.ceil(math.log2(max(m, 2))))
    rows = []
    queue = [(np.arange(len(X)), 0, 0)]
    next_id = 1
    while queue:
        idx, depth, node_id = queue.pop(0)
        size = len(idx)
        feat, thr, left, right = None, None, None, None
        if depth < max_depth and size > 1:
            sub = X[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if len(varying):
                rng = np.random.default_rng([seed, tree_id, node_id])
                f = int(varying[rng.integers(len(varying))])
                t = float(rng.uniform(lo[f], hi[f]))
                if t >= hi[f]:
                    t = float(lo[f])
                go_left = sub[:, f] <= t
                left, right = next_id, next_id + 1
                next_id += 2
                feat, thr = features[f], t
                queue.append((idx[go_left], depth + 1, left))
                queue.append((idx[~go_left], depth + 1, right))
        rows.append((tree_id, node_id, depth, feat, thr, left, right, size))
    return rows


def _tree_builder(seed: int, m: int, features: list[str]):
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        X = np.array(pdf["_x"].tolist(), dtype=float).reshape(len(pdf), len(features))
        rows = grow_tree(X, int(pdf["tree_id"].iloc[0]), m, seed, features)
        return pd.DataFrame(rows, columns=FOREST_SCHEMA.names).astype({"left_child": "Int32", "right_child": "Int32"})
    return build


def fit(features_df: DataFrame, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES,
        seed: int = SEED, key: str = "ip", features: list[str] | None = None) -> DataFrame:
    """Grow the forest; one row per node (see ``FOREST_SCHEMA``).  No rows gives no nodes."""
    features = features or FEATURE_COLUMNS
    spark = features_df.sparkSession
    ship_package(spark)
    rows = _feature_vector(features_df.select(key, *features), features).select(key, "_x")
    n = rows.count()
    if n == 0:
        return spark.createDataFrame([], FOREST_SCHEMA)
    m = min(max_samples, n)
    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))

    def draw(rate: float) -> DataFrame:
        u = F.transform(trees, lambda t: F.struct(t.alias("tree_id"), _uniform(seed, t, F.col(key)).alias("u")))
        picked = rows.select(key, "_x", F.explode(F.filter(u, lambda s: s["u"] < F.lit(rate))).alias("s"))
        ranked = picked.select(key, "_x", F.col("s.tree_id").cast("int").alias("tree_id"), F.col("s.u").alias("u"))
        w = Window.partitionBy("tree_id").orderBy("u", key)
        return ranked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= m)

    rate = min(1.0, OVERSAMPLE * m / n + 32.0 / n) if n > 4 * m else 1.0
    # At most n_trees * m rows: small enough to materialise before the checks and the fit.
    sample = checkpointed(draw(rate))
    if rate < 1.0:
        sizes = sample.groupBy("tree_id").count()
        stats = sizes.agg(F.count(F.lit(1)).alias("trees"), F.min("count").alias("smallest")).first()
        if stats["trees"] < n_trees or (stats["smallest"] or 0) < m:
            sample = checkpointed(draw(1.0))
    return (sample.select("tree_id", "_x").groupBy("tree_id")
            .applyInPandas(_tree_builder(seed, m, features), schema=FOREST_SCHEMA))


def _forest_arrays(forest_rows, features: list[str]):
    trees = {}
    for r in forest_rows:
        trees.setdefault(r["tree_id"], []).append(r)
    fidx = {f: i for i, f in enumerate(features)}
    packed = []
    for tid in sorted(trees):
        nodes = sorted(trees[tid], key=lambda r: r["node_id"])
        size = len(nodes)
        feat = np.full(size, -1, dtype=np.int64)
        thr = np.zeros(size)
        left = np.zeros(size, dtype=np.int64)
        right = np.zeros(size, dtype=np.int64)
        depth = np.zeros(size)
        count = np.zeros(size)
        for r in nodes:
            i = r["node_id"]
            depth[i] = r["depth"]
            count[i] = r["size"]
            if r["feature"] is not None:
                feat[i] = fidx[r["feature"]]
                thr[i] = r["threshold"]
                left[i] = r["left_child"]
                right[i] = r["right_child"]
        leaf_h = depth + c_factor(count)
        packed.append((feat, thr, left, right, leaf_h))
    return packed


def walk_trees(packed, c_m: float, X: np.ndarray) -> np.ndarray:
    """-2^(-mean path length / c_m) of every row of ``X``; 0 for trees of a single row."""
    total = np.zeros(len(X))
    rows = np.arange(len(X))
    for feat, thr, left, right, leaf_h in packed:
        node = np.zeros(len(X), dtype=np.int64)
        while True:
            f = feat[node]
            inner = f >= 0
            if not inner.any():
                break
            go_left = X[rows, np.where(inner, f, 0)] <= thr[node]
            node = np.where(inner, np.where(go_left, left[node], right[node]), node)
        total += leaf_h[node]
    return np.zeros(len(X)) if c_m == 0.0 else -np.power(2.0, -(total / len(packed)) / c_m)


def raw_scores(features_df: DataFrame, forest: DataFrame, key: str = "ip",
               features: list[str] | None = None) -> DataFrame:
    """key and ``raw`` = -2^(-mean path length / c(m)); lower is more anomalous."""
    features = features or FEATURE_COLUMNS
    spark = features_df.sparkSession
    ship_package(spark)
    nodes = forest.collect()
    roots = [r for r in nodes if r["node_id"] == 0]
    if not roots:
        return features_df.select(key, F.lit(None).cast("double").alias("raw")).limit(0)
    m = int(roots[0]["size"])
    c_m = float(c_factor([m])[0])
    bc = spark.sparkContext.broadcast(_forest_arrays(nodes, features))

    @F.pandas_udf(T.DoubleType())
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(walk_trees(bc.value, c_m, np.array(x.tolist(), dtype=float).reshape(len(x), len(features))))

    vec = _feature_vector(features_df.select(key, *features), features)
    return vec.select(key, score(F.col("_x")).alias("raw"))


def exact_quantile(values: DataFrame, col: str, q: float, accuracy: int = 1_000_000) -> float | None:
    """Linearly interpolated ``q`` quantile of ``col``, computed exactly.

    An approximate quantile brackets the two order statistics needed, and the
    bracket widens until it provably holds both.  The distinct values inside
    are numbered on the cluster; only the two wanted ones are fetched.
    """
    n = values.count()
    if n == 0:
        return None
    h = (n - 1) * q
    lo_rank, hi_rank = int(math.floor(h)), int(math.ceil(h))
    eps = max(1e-4, 50.0 / n)
    while True:
        qa, qb = max(0.0, q - eps), min(1.0, q + eps)
        if qa <= 0.0 and qb >= 1.0:
            bounds = values.agg(F.min(col), F.max(col)).first()
        else:
            bounds = values.agg(F.percentile_approx(col, [qa, qb], accuracy)).first()[0]
        va, vb = float(bounds[0]), float(bounds[1])
        stats = values.agg(F.count_if(F.col(col) < va).alias("below"),
                           F.count_if(F.col(col).between(va, vb)).alias("inside")).first()
        below, inside = int(stats["below"]), int(stats["inside"])
        if below <= lo_rank and below + inside > hi_rank:
            break
        eps *= 8
    inner = values.where(F.col(col).between(va, vb)).groupBy(col).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = bucketed_ranges(range_buckets(inner, [F.col(col)]), "_first", [], [F.col("_range")],
                               [F.col(col)], "_copies")

    def holds(rank: int) -> Column:
        return F.lit(rank - below + 1).between(F.col("_first"), F.col("_first") + F.col("_copies") - 1)

    found = numbered.where(holds(lo_rank) | holds(hi_rank)).agg(F.min(col), F.max(col)).first()
    lo_v, hi_v = float(found[0]), float(found[1])
    return lo_v + (h - lo_rank) * (hi_v - lo_v)


def score(features_df: DataFrame, forest: DataFrame, contamination: float = 0.05,
          key: str = "ip", offset: float | None = None) -> tuple[DataFrame, float | None]:
    """key, anomaly_score = raw - offset and anomaly_flag = score < 0.

    ``offset`` defaults to the ``contamination`` quantile of these rows' raw
    scores; pass a stored one to score new rows with a fitted model unchanged.
    Returns the scores and the offset used.
    """
    # One row per scored key; the quantile and the scores both read it.
    raw = checkpointed(raw_scores(features_df, forest, key))
    if offset is None:
        offset = exact_quantile(raw, "raw", contamination)
    if offset is None:
        empty = raw.select(key, F.lit(None).cast("double").alias("anomaly_score"),
                           F.lit(None).cast("boolean").alias("anomaly_flag")).limit(0)
        return empty, None
    scored = raw.select(key, (F.col("raw") - F.lit(offset)).alias("anomaly_score"))
    return scored.withColumn("anomaly_flag", F.col("anomaly_score") < 0), offset


def fit_and_score(features_df: DataFrame, contamination: float = 0.05, seed: int = SEED,
                  key: str = "ip") -> DataFrame:
    """Features with anomaly_score and anomaly_flag (every row, flagged or not)."""
    forest = fit(features_df, seed=seed, key=key).cache()
    scores, _ = score(features_df, forest, contamination, key)
    return features_df.join(scores, key, "left")
