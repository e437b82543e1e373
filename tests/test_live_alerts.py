"""Alerts that are kept up to date while events arrive, against the alerts over all rows so far."""

import datetime as dt
import random

from sparktext.plans.monitoring import alert_runs, error_minutes
from sparktext.streaming import alerts, jobs, sinks
from tests.test_streaming import _drop_file

START = dt.datetime(2026, 3, 2)
SCHEMA = "log_id long, ts timestamp, service string, status_code int, minute int"


def _events():
    """Made-up requests of two services that fail for minutes on end; every tenth comes up to an hour late."""
    rng = random.Random(11)
    events, failing = [], {"a": False, "b": False}
    for minute in range(600):
        for service in failing:
            if rng.random() < 0.08:
                failing[service] = not failing[service]
            for second in (5, 50):
                status = 503 if failing[service] and second == 5 else 200
                arrival = minute + (rng.randint(0, 60) if rng.random() < 0.1 else 0)
                events.append((arrival, len(events), START + dt.timedelta(minutes=minute, seconds=second), service,
                               status, 1))
    return sorted(events)


def _rows(frame):
    return sorted(map(tuple, frame.select("service", "start", "end", "minutes", "peak_rate").collect()))


def test_alerts_stand_after_every_batch_and_restart(spark, tmp_path):
    events = [event[1:] for event in _events()]
    source, area = tmp_path / "source", str(tmp_path / "area")
    source.mkdir()
    ended = []
    for step in range(4):
        part = events[step * 700:(step + 1) * 700]
        rows = spark.createDataFrame(part + part[:20], SCHEMA)  # some rows come twice
        _drop_file(rows, str(tmp_path / f"part{step}"), source, f"part{step}")
        stream = sinks.file_stream(spark, str(source), rows.schema)
        got = jobs.run_stream_alerts(spark, stream, area, lateness="2 hours")
        so_far = spark.createDataFrame(events[:(step + 1) * 700], SCHEMA)
        assert _rows(got) == _rows(alert_runs(error_minutes(so_far)))
        final = _rows(alerts.read_alerts(spark, area).where("ended"))
        assert set(ended) <= set(final)
        ended = final
    assert 0 < len(ended) < got.count()


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    minutes = [("a", START + dt.timedelta(minutes=i), 0.5) for i in range(9)]
    area = str(tmp_path)
    for batch, part in enumerate([minutes[:4], minutes[4:7], minutes[7:]]):
        changed = spark.createDataFrame(part, "service string, minute timestamp, rate double")
        alerts.update_alerts(changed, batch, area, "1 hour")
        first = _rows(alerts.read_alerts(spark, area))
        alerts.update_alerts(changed, batch, area, "1 hour")
        assert _rows(alerts.read_alerts(spark, area)) == first
    assert first == [("a", START, START + dt.timedelta(minutes=9), 9, 0.5)]
    healthy = spark.createDataFrame([("a", START + dt.timedelta(minutes=4), 0.0)], changed.schema)
    alerts.update_alerts(healthy, 3, area, "1 hour")
    assert _rows(alerts.read_alerts(spark, area)) == []
