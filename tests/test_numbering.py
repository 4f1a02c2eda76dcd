"""Bucketed numbering against plain sorting on small rows built here, copies included."""

import random

from authlens.operators import aggregates
from authlens.operators.numbering import expand_weighted
from events_builder import event, frame


def test_weighted_rows_expand_in_blocks(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 7)], "k string, w long")
    got = sorted((r.k, r.j) for r in expand_weighted(df, "w", "j", block=3).collect())
    assert got == sorted([("a", j) for j in range(10)] + [("b", 0)] + [("c", j) for j in range(7)])


def test_time_order_matches_plain_sort_with_copies(spark):
    rnd = random.Random(3)
    rows = [event(i, None if i % 13 == 0 else rnd.randint(0, 5000), ip=rnd.choice(["a", "b", ""]))
            for i in range(200)]
    rows += [rows[5]] * 9 + [rows[40]] * 3  # re-delivered copies
    got = aggregates.failures_in_time_order(frame(spark, rows)).collect()
    def key(r):
        return (r[1] is None, r[1] or 0, r[0])  # time (nulls last), then seq

    ordered = sorted(rows, key=key)
    assert sorted((r.order_no, r.seq) for r in got) == [(i + 1, r[0]) for i, r in enumerate(ordered)]
    for ip in ("a", "b", ""):
        mine = sorted((r.ip_order_no, r.seq) for r in got if r.ip == ip)
        expected = [(i + 1, r[0]) for i, r in enumerate(x for x in ordered if x[4] == ip)]
        assert mine == expected
