"""Ranking metrics, alert runs and sequence-model arithmetic against plain loops."""

import datetime as dt

import numpy as np
import pytest
from sparktext.plans.monitoring import alert_runs
from sparktext.plans.scoring import ranking_metrics


def _auc_brute(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def _ap_brute(scores, labels):
    pos = sum(labels)
    ap, prev = 0.0, 0.0
    for s in sorted(set(scores), reverse=True):
        chosen = [y for x, y in zip(scores, labels) if x >= s]
        recall = sum(chosen) / pos
        ap += (recall - prev) * sum(chosen) / len(chosen)
        prev = recall
    return ap


def test_ranking_metrics_with_ties(spark):
    rng = np.random.default_rng(11)
    scores = np.round(rng.random(500), 1).tolist()  # rounding leaves many tied scores
    labels = [int(rng.random() < s) for s in scores]
    rows = [("test", s, y) for s, y in zip(scores, labels)] + [("one", 0.3, 1)]
    df = spark.createDataFrame(rows, "split string, score double, label int")
    got = {r["split"]: r for r in ranking_metrics(df).collect()}
    assert got["test"]["positives"] == sum(labels)
    assert got["test"]["roc_auc"] == pytest.approx(_auc_brute(scores, labels))
    assert got["test"]["average_precision"] == pytest.approx(_ap_brute(scores, labels))
    assert got["one"]["roc_auc"] is None and got["one"]["average_precision"] == pytest.approx(1.0)


def test_alert_runs_need_consecutive_breaching_minutes(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 0)
    rates = {0: 0.5, 1: 0.5, 2: 0.5, 3: 0.5, 4: 0.5, 5: 0.0, 6: 0.5, 7: 0.5, 9: 0.5, 10: 0.5, 11: 0.5, 12: 0.5, 13: 0.5}
    rows = [("svc", t0 + dt.timedelta(minutes=m), r) for m, r in rates.items()]
    df = spark.createDataFrame(rows, "service string, minute timestamp, rate double")
    got = sorted((r["start"], r["minutes"]) for r in alert_runs(df, 0.01, 5).collect())
    # Minute 5 is healthy and minute 8 is missing: only two runs last five minutes.
    assert got == [(t0, 5), (t0 + dt.timedelta(minutes=9), 5)]
