"""Whether a new model version is worse than the present one beyond chance.

Chance is judged by drawing the rows of both versions again, with replacement. What a
redrawn share or percentile is like follows from few numbers: the share from the count of hits, and
the percentile from the values around it, which are as many as the square root of the rows."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktext.operators.ordering import running_sums
from sparktext.plans.monitoring import labelled_pairs, predictions

CONTROL = "v2.1"
MIN_ROWS = 30
#: Redrawn results per version; the interval's ends are the 101st and the 3,901st of these.
DRAWS, LOW, HIGH = 4001, 101, 3901
TAIL = 0.95
#: Redrawn percentiles stay within so many standard deviations of their rank.
REACH = 9
GROUP = ["service", "version"]


def redrawn_shares(hits: int, n: int, rng: np.random.Generator) -> np.ndarray:
    return rng.binomial(n, hits / n, DRAWS) / n


def redrawn_percentiles(values: np.ndarray, upto: np.ndarray, n: int, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """The percentile of ``n`` values, and those of redrawn ones. ``upto`` counts the values up to each of ``values``.

    The ranks of redrawn values are uniform. So the relative rank of the k-th smallest has a beta
    distribution, and the next one is the least of those above it."""
    def at(rank: np.ndarray) -> np.ndarray:
        return values[np.minimum(np.searchsorted(upto, rank, side="right"), len(values) - 1)]

    place = TAIL * (n - 1)
    low, part = math.floor(place), place - math.floor(place)
    own = at(np.array([low, math.ceil(place)]))
    first = rng.beta(low + 1, n - low, DRAWS)
    second = 1 - (1 - first) * rng.random(DRAWS) ** (1 / (n - low - 1)) if part else first
    below, above = at(np.floor(first * n)), at(np.floor(second * n))
    return own[0] + (own[1] - own[0]) * part, below + (above - below) * part


def _rng(*names: str) -> np.random.Generator:
    """Draws depend on names alone, so reruns agree."""
    return np.random.default_rng(zlib.crc32("|".join(map(str, names)).encode()))


def _shares(batches):
    for rows in batches:
        rows["redrawn"] = [redrawn_shares(r.hits, r.n, _rng(r.service, r.version, r.metric)) for r in rows.itertuples()]
        rows["value"] = rows.hits / rows.n
        yield rows[["service", "version", "metric", "n", "value", "redrawn"]]


def _percentiles(batches):
    for rows in batches:
        found = [redrawn_percentiles(np.array([x["value"] for x in r.near]), np.array([x["upto"] for x in r.near]), r.n,
                                     _rng(r.service, r.version, "p95_latency")) for r in rows.itertuples()]
        yield pd.DataFrame({"service": rows.service, "version": rows.version, "metric": "p95_latency", "n": rows.n,
                            "value": [x[0] for x in found], "redrawn": [x[1] for x in found]})


def _redrawn(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """(service, version, metric, n, value, redrawn) of rows (service, version, latency_ms, failed) and judged (.., right)."""
    schema = "service string, version string, metric string, n long, value double, redrawn array<double>"

    def shares(table: DataFrame, hit: str, metric: str) -> DataFrame:
        return table.groupBy(*GROUP).agg(F.lit(metric).alias("metric"), F.count(F.lit(1)).alias("n"),
                                         F.count_if(F.col(hit)).alias("hits"))

    counted = rows.where("latency_ms is not null").groupBy(*GROUP, F.col("latency_ms").alias("value")).agg(
        F.count(F.lit(1)).alias("times"))
    placed = running_sums(counted, ["value"], ["times"], group=GROUP, prefix="all_")
    sized = placed.join(placed.groupBy(*GROUP).agg(F.sum("times").alias("n")), GROUP)
    reach = REACH * F.sqrt(F.col("n") * TAIL * (1 - TAIL)) + REACH
    place = (F.col("n") - 1) * TAIL
    near = sized.where((F.col("all_times") > place - reach) & (F.col("all_times") - F.col("times") < place + reach))
    near = near.groupBy(*GROUP, "n").agg(F.array_sort(F.collect_list(F.struct("value", F.col("all_times").alias("upto"))))
                                         .alias("near"))
    both = shares(rows, "failed", "error_rate").union(shares(judged, "right", "accuracy"))
    return both.where(F.col("n") >= MIN_ROWS).mapInPandas(_shares, schema).union(
        near.where(F.col("n") >= MIN_ROWS).mapInPandas(_percentiles, schema))


def compare_versions(rows: DataFrame, judged: DataFrame, control: str = CONTROL) -> DataFrame:
    """One row per service, candidate and metric: both values, the interval of their difference and the decision."""
    redrawn = _redrawn(rows, judged)
    old = redrawn.where(F.col("version") == control).select(
        "service", "metric", F.col("n").alias("n_control"), F.col("value").alias("control_value"),
        F.col("redrawn").alias("others"))
    pairs = redrawn.where(F.col("version") != control).join(old, ["service", "metric"])
    differences = F.array_sort(F.zip_with("redrawn", "others", lambda a, b: a - b))
    judged = pairs.withColumn("differences", differences).select(
        "service", F.col("version").alias("candidate"), "metric", F.col("n").alias("n_candidate"), "n_control",
        F.col("value").alias("candidate_value"), "control_value", (F.col("value") - F.col("control_value")).alias("diff"),
        F.element_at("differences", LOW).alias("low"), F.element_at("differences", HIGH).alias("high"))
    worse = F.when(F.col("metric") == "accuracy", F.col("high") < 0).otherwise(F.col("low") > 0)
    return judged.withColumn("worse", worse).withColumn(
        "rollback", F.max("worse").over(Window.partitionBy("service", "candidate")))


def rollback_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the tail latency, errors and accuracy of every model version with the present one's."""
    version = F.col("model_version").alias("version")
    rows = predictions(spark, tables_dir).select("service", version, "latency_ms",
                                                 (F.col("status_code") >= 500).alias("failed"))
    judged = labelled_pairs(spark, tables_dir).select("service", version,
                                                      (F.col("predicted_class") == F.col("label")).alias("right"))
    return compare_versions(rows, judged)
