"""Which calls of a request determined how long it took.

A span waits for its calls. Going back from its end, the call that ended last is what
it waited for, then the one that had ended before that call began, and so on."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.sources.staging import stage


def _awaited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The calls that their caller waited for; the rows come sorted by caller, the last ended first."""
    caller, time = None, 0
    for batch in batches:
        found = []
        for row, (above, start, end, limit) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(1, 5)))):
            if above != caller:
                caller, time = above, limit
            if end <= time:
                found.append(row)
                time = start
        yield batch.take(pa.array(found, pa.int64())).select([0, 1, 2, 3])


def follow_links(links: DataFrame) -> DataFrame:
    """(node, top, hops): where the links (node, up) lead in the end, and over how many of them.

    Each round doubles the distance that a row looks ahead, so a chain of a
    thousand links takes ten joins. Nodes on a circle, and those that lead into one, are left out."""
    ahead = stage(links.select("node", "up", F.lit(1).cast("long").alias("hops")), "links-ahead")
    before = None
    while True:
        further = ahead.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("hops").alias("more"))
        ahead = stage(ahead.join(further, "up", "left").select(
            "node", F.coalesce("next", "up").alias("up"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            F.col("next").isNotNull().alias("moved")), "links-ahead")
        moved = ahead.where("moved").count()
        if moved in (0, before):
            return ahead.where("not moved").select("node", F.col("up").alias("top"), "hops")
        before, ahead = moved, ahead.drop("moved")


def critical_calls(spans: DataFrame) -> DataFrame:
    """(span_id, root_id, trace_id, service, name, depth, critical_ms) of each root and each call that delayed it.

    A root has no parent among the spans and ends after it starts. ``critical_ms``
    is the time that a span spent without waiting for a call. These times add up to the duration of the root.
    Calls that began before or ended after their caller don't count as awaited.
    The calls of one span pass through a task row by row, however many there are."""
    start, end = F.unix_micros("start_ts"), F.unix_micros("end_ts")
    timed = spans.select("span_id", "parent_id", start.alias("start"), end.alias("end"))
    callers = timed.select(F.col("span_id").alias("parent_id"), F.col("start").alias("opened"),
                           F.col("end").alias("closed"))
    known = stage(timed.where("start < end").join(callers, "parent_id", "left"), "calls-and-callers")
    roots = known.where("closed is null").select("span_id", F.col("span_id").alias("root_id"),
                                                 F.lit(0).cast("long").alias("depth"), "start", "end")
    inside = known.where("opened <= start and end <= closed").select("span_id", "parent_id", "start", "end", "closed")
    awaited = stage(inside.repartition("parent_id").sortWithinPartitions("parent_id", F.desc("end"), "start", "span_id")
                    .mapInArrow(_awaited, "span_id string, parent_id string, start long, end long"), "awaited-calls")
    ways = follow_links(awaited.select(F.col("span_id").alias("node"), F.col("parent_id").alias("up")))
    calls = (ways.join(roots.select("root_id"), ways.top == F.col("root_id"))
             .join(awaited, ways.node == awaited.span_id).select("span_id", "root_id", F.col("hops").alias("depth"),
                                                                 "start", "end"))
    waiting = awaited.groupBy(F.col("parent_id").alias("span_id")).agg(F.sum(F.col("end") - F.col("start")).alias("waited"))
    timed_calls = roots.unionByName(calls).join(waiting, "span_id", "left").select(
        "span_id", "root_id", F.col("depth").cast("int").alias("depth"),
        ((F.col("end") - F.col("start") - F.coalesce("waited", F.lit(0))) / 1000).alias("critical_ms"))
    return timed_calls.join(spans.select("span_id", "trace_id", "service", "name"), "span_id").select(
        "span_id", "root_id", "trace_id", "service", "name", "depth", "critical_ms")
