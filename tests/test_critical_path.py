"""The calls that delayed a request, against a plain walk back from its end."""

import datetime as dt
import random

import pytest

from sparktext.operators.spans import critical_calls, follow_links

START = dt.datetime(2026, 3, 2)
SCHEMA = ("span_id string, parent_id string, trace_id string, service string, name string, start_ts timestamp, "
          "end_ts timestamp, status string, depth int")


def frame(spark, spans):
    moment = lambda micros: START + dt.timedelta(microseconds=micros)
    return spark.createDataFrame([(i, p, "t", "s", f"call {i}", moment(a), moment(b), "ok", 7)
                                  for i, p, a, b in spans], SCHEMA)


def walk(spans):
    calls, known = {}, {i for i, *_ in spans}
    for span in spans:
        calls.setdefault(span[1], []).append(span)
    found = {}
    todo = [(span, span[0], 0) for span in spans if span[2] < span[3] and span[1] not in known]
    while todo:
        (span, _, start, time), root, depth = todo.pop()
        alone = 0
        while True:
            ended = [c for c in calls.get(span, []) if start <= c[2] < c[3] <= time]
            if not ended:
                break
            last = min(ended, key=lambda c: (-c[3], c[2], c[0]))
            alone += time - last[3]
            todo.append((last, root, depth + 1))
            time = last[2]
        found[span] = (root, depth, (alone + time - start) / 1000)
    return found


def results(spans):
    return {r.span_id: (r.root_id, r.depth, r.critical_ms) for r in critical_calls(spans).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_traces(spark, seed):
    rng = random.Random(seed)
    spans = [("r0", None, 0, 5000), ("r1", "lost", 10, 4000), ("r2", None, 50, 50), ("r3", None, 90, 10)]
    for i in range(500):
        parent = rng.choice(spans)
        a, b = (rng.randint(parent[2] - 2, max(parent[2], parent[3]) + 2) for _ in range(2))
        spans.append((f"c{i}", parent[0], min(a, b) if i % 50 else max(a, b), max(a, b)))
    got = results(frame(spark, spans).repartition(6))
    assert got == walk(spans)
    assert sum(ms for root, _, ms in got.values() if root == "r0") == 5


def test_a_long_chain_and_a_circle(spark):
    chain = [(f"n{i}", f"n{i - 1}" if i else None, i, 3000 - i) for i in range(1000)]
    circle = [("x", "y", 0, 10), ("y", "x", 0, 10), ("z", "y", 2, 5), ("own", "own", 0, 9)]
    got = results(frame(spark, chain + circle))
    assert got == walk(chain)
    assert got["n999"] == ("n0", 999, 1.002)


def test_no_spans(spark):
    assert results(frame(spark, [])) == {}


def test_links_lead_to_their_ends(spark):
    links = [(i, i + 1) for i in range(70)] + [(200, 201), (201, 200), (300, 200)]
    got = {r.node: (r.top, r.hops) for r in follow_links(spark.createDataFrame(links, "node long, up long")).collect()}
    assert got == {i: (70, 70 - i) for i in range(70)}
