"""Scores of every period equal those of a forest fitted on that period alone."""

import random

import pytest

from authlens.operators import aggregates, anomaly_history, iforest
from events_builder import event, frame


def test_each_period_is_scored_as_if_alone(spark, monkeypatch):
    monkeypatch.setattr(anomaly_history, "PART_ROWS", 100)
    rng = random.Random(2)
    rows = [event(i, rng.randrange(7200), username=f"u{rng.randrange(9)}", ip=f"10.0.{rng.randrange(4)}.{rng.randrange(200)}") for i in range(2500)]
    rows += [event(5000 + i, 100 + i % 50, username=f"n{i}", ip="10.9.9.9") for i in range(400)]        # stands out
    rows += [event(6000 + i, 7200 + i, ip=f"10.1.1.{i % 3}") for i in range(9)]                         # three alike
    rows += [event(7000, -360 * 86400, ip=""), event(7001, None, ip="10.2.2.2"), event(7002, 50, 4624, ip="10.2.2.2")]
    found = anomaly_history.anomaly_history(frame(spark, rows)).toPandas()
    assert found.groupby("period_start").size().tolist()[::2] == [1, 3]
    busy = found.groupby("period_start").filter(lambda p: len(p) > 3)
    alone = aggregates.ip_failure_features(frame(spark, [r for r in rows if r[1] and 0 <= (r[1] - rows[-1][1]).total_seconds() + 50 < 7200 and r[2] == 4625]))
    expected = iforest.fit_and_score(alone, 0.1).toPandas().set_index("ip")
    assert len(busy) == len(expected)
    for row in busy.itertuples():
        assert row.anomaly_score == pytest.approx(expected.anomaly_score[row.ip], abs=1e-12)
        assert row.total_failures == expected.total_failures[row.ip] and row.anomaly_flag == (row.anomaly_score < 0)
    assert busy.set_index("ip").anomaly_flag["10.9.9.9"] and busy.anomaly_flag.sum() <= 0.1 * len(busy) + 1
    others = found[~found.index.isin(busy.index)]
    assert (others.anomaly_score == 0).all() and not others.anomaly_flag.any()


def test_no_failures(spark):
    assert anomaly_history.anomaly_history(frame(spark, [event(1, 0, 4624), event(2, None)])).count() == 0
