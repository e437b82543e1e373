"""Exact vector search against a brute-force scan, with ties and excluded words."""

import numpy as np
import pytest
from sparktext.operators.vectors import elementwise_mean


def _table(spark, n=400, dim=6, seed=3):
    rng = np.random.default_rng(seed)
    vecs = rng.integers(-3, 4, size=(n, dim)).astype(float)  # small integers force many ties
    rows = [(i, f"w{i}", vecs[i].tolist()) for i in range(n)]
    return spark.createDataFrame(rows, "word_id long, word string, vector array<double>"), vecs


def _brute(vecs, target, n, banned=()):
    d = np.sqrt(((vecs - target) ** 2).sum(axis=1))
    order = sorted((x, i) for i, x in enumerate(d) if i not in banned)
    return [i for _, i in order[:n]], [x for x, _ in order[:n]]


def test_elementwise_mean_per_group(spark):
    rows = [(0, [1.0, 2.0]), (0, [3.0, 6.0]), (1, [5.0, -1.0])]
    df = spark.createDataFrame(rows, "g int, v array<double>")
    got = {r["g"]: (r["n"], r["mean"]) for r in elementwise_mean(df, "v", 2, group=["g"]).collect()}
    assert got == {0: (2, [2.0, 4.0]), 1: (1, [5.0, -1.0])}


def _plain_dbscan(vecs, eps, min_pts):
    close = np.sqrt(((vecs[:, None, :] - vecs[None, :, :]) ** 2).sum(axis=2)) <= eps
    core = close.sum(axis=1) >= min_pts
    label = {}
    for i in np.flatnonzero(core):
        todo = [] if i in label else [i]
        while todo:
            at = todo.pop()
            if at not in label:
                label[at] = i
                todo += np.flatnonzero(close[at] & core).tolist()
    result = {}
    for i, v in enumerate(vecs):
        near = [(np.sqrt(((vecs[j] - v) ** 2).sum()), label[j]) for j in np.flatnonzero(close[i] & core)]
        result[i] = (label[i] if core[i] else min(near)[1] if near else None, bool(core[i]))
    return result
