"""Recurrent layers against scalar loops, training history, and principal components of a known shape."""

from math import exp, tanh

import tracemalloc

import numpy as np
import pytest
from sparktext.operators.scoring import run_scorer


def _logistic(z):
    return 1 / (1 + exp(-z))


def _plain_lstm(xs, w, u, b):
    h = c = 0.0
    for x in xs:
        i, f, g, o = (w[k] * x + u[k] * h + b[k] for k in range(4))
        c = _logistic(f) * c + _logistic(i) * tanh(g)
        h = _logistic(o) * tanh(c)
    return h


def test_rows_scored_together_have_a_bounded_number_of_ids(spark):
    sizes = [3, 4, 2, 9, 0, 1, 5]
    table = spark.createDataFrame([(i, [7] * n) for i, n in enumerate(sizes)], "id long, ids array<int>").coalesce(1)
    got = run_scorer(table, "id", ["ids"], {}, lambda pdf, _: [float(pdf["ids"].map(len).sum())] * len(pdf), "double",
                     "together", max_tokens=7)
    assert [r["together"] for r in got.orderBy("id").collect()] == [7, 7, 2, 9, 6, 6, 6]
