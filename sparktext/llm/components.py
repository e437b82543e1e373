"""Connected components of a table of links, as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.sources.staging import stage


def _to_smallest(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest node among them and itself.

    ``keep_smaller``: neighbours below the node, and the node; else those above it."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    near = edges.join(least, "a")
    if keep_smaller:
        near = near.select("b", "m").union(least.select("a", "m"))
    else:
        near = near.where("b > a").select("b", "m")
    return near.toDF("a", "b").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a long, b long): the smallest node it reaches.

    Each round links a node's larger neighbours, then its smaller ones, to the
    smallest node it knows. The rounds grow with the logarithm of the longest
    path, and end when a round changes nothing: every node then links to the
    smallest of its component. Rounds are written to the shared folder, so that
    plans stay short and lost executors cost one round at most."""
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        both = edges.union(edges.select("b", "a"))
        edges = stage(_to_smallest(_to_smallest(both, False), True), "links")
    return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
