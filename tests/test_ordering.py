"""Global positions, running sums and exact percentiles against plain Python,
with one group holding a third of the rows and several partition counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktext.operators.ordering import exact_percentiles, global_rank, running_sums


def _rows():
    rng = np.random.default_rng(7)
    out = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else f"g{i % 11}"
        out.append((i, g, int(rng.integers(0, 50)), float(rng.normal())))
    return out


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_rank_matches_sorted(spark, parts):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, g string, v int, x double").repartition(parts)
    got = {r["k"]: r["position"] for r in global_rank(df, ["v", "k"], group=["g"], num_ranges=parts).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        want.update({r[0]: i for i, r in enumerate(members)})
    assert got == want


def test_global_rank_descending_without_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, g string, v int, x double")
    got = {r["k"]: r["position"] for r in global_rank(df, [F.desc("v"), F.col("k")]).collect()}
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert got == {r[0]: i for i, r in enumerate(order)}


@pytest.mark.parametrize("parts", [1, 5])
def test_running_sums(spark, parts):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, g string, v int, x double")
    got = {r["k"]: (r["cum_v"], r["cum_x"]) for r in
           running_sums(df, ["v", "k"], ["v", "x"], group=["g"], num_ranges=parts).collect()}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        sv, sx = 0, 0.0
        for r in members:
            sv += r[2]
            sx += r[3]
            assert got[r[0]][0] == sv
            assert got[r[0]][1] == pytest.approx(sx, abs=1e-9)


def test_exact_percentiles_interpolate_like_numpy(spark):
    rows = _rows() + [(9000, "hot", None, None)]
    df = spark.createDataFrame(rows, "k long, g string, v int, x double")
    got = {r["g"]: r for r in exact_percentiles(df, "x", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, group=["g"]).collect()}
    for g in {r[1] for r in rows}:
        xs = np.array([r[3] for r in rows if r[1] == g and r[3] is not None])
        assert got[g]["n"] == len(xs)
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert got[g][name] == pytest.approx(np.percentile(xs, p * 100), abs=1e-12)
