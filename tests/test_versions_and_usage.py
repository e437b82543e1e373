"""Changes between versions, message templates, usage of periods and rollback decisions, against plain loops."""

import collections
import datetime as dt
import random
import re

import numpy as np
import pytest

from sparktext.plans import rollback, usage_periods, versions
from tests.helpers import compare

START = dt.datetime(2026, 3, 2)


def test_changes_equal_sql(spark, con, tables_dir):
    compare(versions.dataset_changes(spark, tables_dir), con, versions.DATASET_CHANGES_SQL)


def test_changes_of_any_two_tables(spark):
    schema = "id long, a string, b int"
    old = spark.createDataFrame([(1, "x", 1), (2, None, 1), (3, "x", None), (4, "é", 4), (None, "n", 0)], schema)
    new = spark.createDataFrame([(1, "x", 1), (2, "1", None), (3, "x", 3), (5, "é", 4), (None, "m", 0)], schema)
    got = {r.id: tuple(r)[1:] for r in versions.table_changes(old, new, "id", ["a", "b"]).collect()}
    assert got == {2: ("changed", ["a", "b"], None, "1", 1, None), 3: ("changed", ["b"], "x", "x", None, 3),
                   4: ("removed", [], "é", None, 4, None), 5: ("added", [], None, "é", None, 4),
                   None: ("changed", ["a"], "n", "m", 0, 0)}
    assert versions.table_changes(old, old, "id", ["a", "b"]).count() == 0


def plain_templates(messages, limit):
    shapes = {m: tuple(re.findall(r"[^ \t-\r]+", re.sub(r"""[^ \t-\r=/,;:()\[\]{}"']+""", lambda x: "<*>" if re.search(
        "[0-9]", x[0]) else x[0], m))) for m in messages}
    seen = collections.defaultdict(set)
    for words in set(shapes.values()):
        for i in range(len(words)):
            seen[i, words[:i], words[i + 1:]].add(words[i])
    return collections.Counter(" ".join("<*>" if len(seen[i, w[:i], w[i + 1:]]) > limit else w[i] for i in range(len(w)))
                               for w in shapes.values() for _ in [0])


def test_usage_of_overlapping_periods(spark):
    rng = random.Random(4)
    rows = [(rng.choice("ab"), START + dt.timedelta(minutes=rng.randint(0, 6000)), rng.choice([None, rng.expovariate(0.01)]),
             rng.choice([None, f"u{rng.randint(0, 3000)}"])) for _ in range(20_000)]
    rows.append(("quiet", START, None, None))
    table = spark.createDataFrame(rows, "service string, ts timestamp, latency_ms double, user_id string")
    hours = usage_periods.summarize_hours(table)
    at = lambda h: START + dt.timedelta(hours=h)
    periods = [(at(0), at(50)), (at(20), at(60)), (at(60), at(61))]
    got = usage_periods.usage_of_periods(hours, spark.createDataFrame(periods, "start timestamp, end timestamp")).collect()
    assert {(r.service, r.start) for r in got} == {(s, p[0]) for s in "ab" for p in periods} | {("quiet", at(0))}
    for r in got:
        own = [x for x in rows if x[0] == r.service and r.start <= x[1] < r.end]
        before = [x for x in rows if x[0] == r.service and r.start - (r.end - r.start) <= x[1] < r.start]
        users, earlier = ({x[3] for x in part} - {None} for part in (own, before))
        assert r.requests == len(own)
        assert abs(r.users - len(users)) <= 0.05 * len(users)
        assert abs(r.returning - len(users & earlier)) <= 0.05 * len(users | earlier)
        timed = sorted(x[2] for x in own if x[2] is not None)
        if not timed:
            assert (r.p50, r.p95, r.p99) == (None, None, None)
        for p, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)) if timed else ():
            assert abs(timed.index(value) - p * (len(timed) - 1)) <= max(1, 0.01 * len(timed))


@pytest.mark.parametrize("n", [30, 41, 1000])
def test_redrawn_percentiles_are_like_real_redraws(n):
    rng = np.random.default_rng(n)
    values = np.sort(rng.exponential(50, n))
    value, redrawn = rollback.redrawn_percentiles(values, np.arange(1, n + 1), n, rng)
    assert value == pytest.approx(np.percentile(values, 95))
    real = np.percentile(rng.choice(values, (20_000, n)), 95, axis=1)
    for q in (2.5, 50, 97.5):
        assert (real < np.percentile(redrawn, q)).mean() * 100 <= q + 2 and (
            real <= np.percentile(redrawn, q)).mean() * 100 >= q - 2


def test_a_worse_version_is_rolled_back(spark):
    rng = random.Random(6)
    rows = [("s", version, rng.expovariate(1 / (150 if version == "slow" else 50)), rng.random() < 0.02)
            for version in ("v2.1", "slow", "same") for _ in range(2000)] + [("s", "new", 1.0, True)] * 29
    judged = [("s", version, rng.random() < 0.9) for version in ("v2.1", "slow", "same") for _ in range(500)]
    tables = (spark.createDataFrame(rows, "service string, version string, latency_ms double, failed boolean"),
              spark.createDataFrame(judged, "service string, version string, right boolean"))
    got = {(r.candidate, r.metric): r for r in rollback.compare_versions(*tables).collect()}
    again = {(r.candidate, r.metric): r for r in rollback.compare_versions(*(t.repartition(3) for t in tables)).collect()}
    assert got == again
    assert set(got) == {(c, m) for c in ("slow", "same") for m in ("p95_latency", "error_rate", "accuracy")}
    assert got["slow", "p95_latency"].worse and got["slow", "accuracy"].rollback
    assert not got["same", "error_rate"].rollback
    assert all(r.low <= r["diff"] <= r.high for r in got.values())
