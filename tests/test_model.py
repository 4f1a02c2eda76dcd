import numpy as np

from authlens.operators import iforest


def _features(spark, rows):
    return spark.createDataFrame(rows, "ip string, total_failures bigint, distinct_user_count bigint, "
                                       "failures_per_min double")


def test_planted_outliers_rank_lowest_and_flag_rule(spark):
    rng = np.random.default_rng(1)
    rows = [(f"10.0.0.{i}", int(rng.integers(1, 4)), 1, float(rng.uniform(0.5, 1.5))) for i in range(300)]
    rows += [("203.0.113.1", 500, 80, 90.0), ("203.0.113.2", 450, 70, 75.0)]
    feats = _features(spark, rows)
    forest = iforest.fit(feats).cache()
    nodes = forest.collect()
    roots = [r for r in nodes if r.node_id == 0]
    assert len(roots) == 100 and all(r["size"] == 256 for r in roots)
    scores, offset = iforest.score(feats, forest, 0.05)
    pdf = scores.toPandas().sort_values("anomaly_score")
    assert set(pdf.ip.head(2)) == {"203.0.113.1", "203.0.113.2"}
    assert (pdf.anomaly_flag == (pdf.anomaly_score < 0)).all()
    assert pdf.anomaly_flag.sum() <= int(np.ceil(0.05 * len(pdf)))
    again, _ = iforest.score(feats, iforest.fit(feats), 0.05)
    assert again.toPandas().sort_values("ip").anomaly_score.round(12).tolist() == \
        pdf.sort_values("ip").anomaly_score.round(12).tolist()


def test_single_and_identical_rows_are_not_flagged(spark):
    one = _features(spark, [("10.0.0.1", 3, 1, 1.0)])
    s1, _ = iforest.score(one, iforest.fit(one), 0.05)
    assert [(r.anomaly_score, r.anomaly_flag) for r in s1.collect()] == [(0.0, False)]
    same = _features(spark, [(f"10.0.0.{i}", 3, 1, 1.0) for i in range(20)])
    s2, _ = iforest.score(same, iforest.fit(same), 0.1)
    assert all(r.anomaly_score == 0.0 and not r.anomaly_flag for r in s2.collect())
    empty = _features(spark, [])
    assert iforest.fit(empty).count() == 0


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=5000), np.full(3000, 0.25)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for q in (0.05, 0.1, 0.5, 0.999):
        assert abs(iforest.exact_quantile(df, "x", q) - float(np.quantile(values, q))) < 1e-12


def test_tree_nodes_are_consistent(spark):
    rows = [(f"10.0.{i // 250}.{i % 250}", i % 17, i % 5, float(i % 11)) for i in range(1000)]
    nodes = iforest.fit(_features(spark, rows), n_trees=5).toPandas()
    for _, tree in nodes.groupby("tree_id"):
        by_id = tree.set_index("node_id")
        inner = tree[tree.feature.notna()]
        for _, n in inner.iterrows():
            assert by_id.loc[n.left_child, "size"] + by_id.loc[n.right_child, "size"] == n["size"]
        assert tree.depth.max() <= 8
    leaves = nodes[nodes.feature.isna()]
    assert leaves.threshold.isna().all() and leaves.left_child.isna().all()


def test_later_period_reuses_the_trained_forest(spark):
    from events_builder import event, frame
    from authlens.operators import anomaly
    rows = []
    seq = 0
    # Made-up history: the same 40 addresses fail before and after the split instant.
    for day_offset in (-3600 * 24, 3600 * 24):
        for i in range(40):
            for j in range(1 + i % 4):
                rows.append(event(seq, day_offset + 60 * j, username=f"u{j}", ip=f"10.0.0.{i}"))
                seq += 1
    events = frame(spark, rows)
    split = "2025-11-30T12:00:00Z"
    later = anomaly.score_new_period(events, split).toPandas()
    assert len(later) == 40
    assert (later.anomaly_flag == (later.anomaly_score < 0)).all()
    # Identical features in both periods give identical scores.
    train_like = later.groupby(["total_failures", "distinct_user_count", "failures_per_min"]).anomaly_score.nunique()
    assert (train_like == 1).all()
