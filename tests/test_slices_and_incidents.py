"""Weak slices and incidents against SQL and rows worked out by hand."""

import datetime as dt

import pytest

from sparktext.plans import incidents, slices
from tests.helpers import compare, data_dir, duck

START = dt.datetime(2026, 3, 2, 10)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(slices.weak_slices, slices.WEAK_SLICES_SQL),
                                     (incidents.incident_report, incidents.INCIDENT_REPORT_SQL)])
def test_equal_sql(spark, size, job, sql):
    path = data_dir(size)
    compare(job(spark, path), duck(path), sql)


def test_a_planted_slice_is_found_and_its_surroundings_are_not(spark):
    rows = [("s", a, b, not (a == "a1" and b == "b1") or i % 10 == 0)
            for i in range(200) for a in ("a0", "a1", None) for b in ("b0", "b1", "b2")]
    table = spark.createDataFrame(rows, "service string, a string, b string, right boolean")
    got = {tuple(r["values"]): (r.n, r.accuracy) for r in slices.find_weak_slices(table, ("a", "b")).collect()}
    assert got == {("a1",): (600, 0.7), ("b1",): (600, 0.7), ("a1", "b1"): (200, 0.1)}
    assert slices.find_weak_slices(table.where("a = 'a9'"), ("a", "b")).count() == 0


def test_incidents_from_single_minutes_equal_sql(spark):
    """Small tables have no alert of five minutes."""
    path = data_dir("sf0.01")
    found = incidents.incident_report(spark, path, min_minutes=1).cache()
    assert found.count() > 10
    compare(found, duck(path), incidents.INCIDENT_REPORT_SQL.replace("minutes >= 5", "minutes >= 1"))


def test_alerts_that_touch_are_one_incident(spark):
    def at(minute):
        return START + dt.timedelta(minutes=minute)

    alerts = spark.createDataFrame([("b", at(0), at(5)), ("a", at(5), at(12)), ("b", at(8), at(20)), ("c", at(21), at(30))],
                                   "service string, start timestamp, end timestamp")
    merged = incidents.merge_alerts(alerts)
    assert {tuple(r)[:2]: r.services for r in merged.collect()} == {(at(0), at(20)): ["a", "b"], (at(21), at(30)): ["c"]}
    minutes = spark.createDataFrame([("a", at(-1440), 10, 5), ("a", at(-1441), 99, 99), ("b", at(-1), 10, 0), ("c", at(-1), 7, 7),
                                     ("a", at(3), 4, 2), ("b", at(19), 3, 3), ("b", at(20), 50, 50)],
                                    "service string, minute timestamp, rows long, errors long")
    failed = spark.createDataFrame([("a", at(3), "u1"), ("a", at(3), None), ("b", at(19), "u1"), ("b", at(19), "u2"),
                                    ("b", at(20), "u3")], "service string, ts timestamp, user_id string")
    spans = spark.createDataFrame([("x", "load", at(2), "error"), ("w", "save", at(2), "error"), ("x", "load", at(3), "ok")],
                                  "service string, name string, start_ts timestamp, status string")
    got = {r.start: tuple(r)[3:] for r in incidents.report_incidents(merged, minutes, failed, spans).collect()}
    assert got == {at(0): (7, 5, 2, 0.25, "w", "save"), at(21): (0, 0, 0, 1.0, None, None)}
