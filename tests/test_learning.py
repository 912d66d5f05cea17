"""Learned models beat, or for rare events nearly match, a constant baseline on held-out (later) flight dates."""

import math

from skymart import jobs


def test_delay_model_beats_the_mean_on_holdout(spark, sf_mid):
    rows = jobs.delay_prediction(spark, sf_mid).collect()
    train = [r.arrival_delay_minutes for r in rows if r.split == "train" and r.arrival_delay_minutes is not None]
    test = [r for r in rows if r.split == "test" and r.arrival_delay_minutes is not None]
    assert 0.1 <= sum(r.split == "test" for r in rows) / len(rows) <= 0.3
    mean = sum(train) / len(train)
    model = math.sqrt(sum((r.predicted_arrival_delay - r.arrival_delay_minutes) ** 2 for r in test) / len(test))
    base = math.sqrt(sum((mean - r.arrival_delay_minutes) ** 2 for r in test) / len(test))
    assert model <= base, (model, base)


def test_risk_model_not_worse_than_rate_on_holdout(spark, sf_mid):
    rows = jobs.cancellation_risk(spark, sf_mid).collect()
    train = [r.cancelled_or_diverted for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    rate = min(max(sum(train) / len(train), 1e-6), 1 - 1e-6)

    def loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(loss(r.risk, r.cancelled_or_diverted) for r in test) / len(test)
    base = sum(loss(rate, r.cancelled_or_diverted) for r in test) / len(test)
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    assert model <= base * 1.05, (model, base)
