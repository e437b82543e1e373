"""Slices of labelled predictions where a model fails without anyone noticing.

A service may be accurate as a whole and still fail one user, one hour, or one
model version for one class. Every slice by one or two attributes is compared
with the rows around it, and only clear differences are reported."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.plans.monitoring import CUTOVER, labelled_pairs
from sparktext.plans.monitoring_sql import CUT, LABELS_CTE
from sparktext.sources.staging import stage

ATTRIBUTES = ("hour", "model_version", "period", "predicted_class", "user_id")
SLICE = ["attributes", "values"]


def _slice(names: tuple[str, ...]):
    return F.struct(F.array(*map(F.lit, names)).cast("array<string>").alias("attributes"),
                    F.array(*map(F.col, names)).cast("array<string>").alias("values"))


def find_weak_slices(rows: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, min_rows: int = 30,
                     limit: float = -3.0) -> DataFrame:
    """(service, attributes, values, n, accuracy, service_accuracy, z) of ``rows`` (service, attributes, right).

    ``z`` tells by how many standard errors a slice is less accurate than the
    rest of a larger set. A slice by one attribute must pass ``limit`` within
    its service, one by two within both slices that hold it, so that it isn't
    weak merely because they are. Slice and rest need ``min_rows`` rows each.
    Rows without an attribute's value belong to none of its slices. Hot values
    do no harm: rows are counted before they are shuffled."""
    chosen = [names for size in range(3) for names in combinations(attributes, size)]
    dealt = rows.select("service", F.col("right").cast("int").alias("right"),
                        F.explode(F.array(*map(_slice, chosen))).alias("slice")).select("service", "right", "slice.*")
    counted = dealt.where(~F.exists("values", F.isnull)).groupBy("service", *SLICE).agg(
        F.count(F.lit(1)).alias("n"), F.sum("right").alias("hits"))
    # Smaller slices are neither weak nor around a weak one.
    large = stage(counted.where(F.col("n") >= min_rows), "slices")
    holders = F.transform(F.sequence(F.lit(1), F.size("attributes")), lambda i: F.struct(*(
        F.when(F.size(c) == 2, F.slice(c, i, 1)).otherwise(F.array().cast("array<string>")).alias(f"outer_{c}")
        for c in SLICE)))
    inner = large.where(F.size("attributes") > 0).withColumn("holder", F.explode(holders)).select("*", "holder.*")
    outer = large.select("service", *(F.col(c).alias(f"outer_{c}") for c in SLICE), F.col("n").alias("all_n"),
                         F.col("hits").alias("all_hits"))
    rest = F.col("all_n") - F.col("n")
    share = F.col("all_hits") / F.col("all_n")
    gap = F.col("hits") / F.col("n") - F.try_divide(F.col("all_hits") - F.col("hits"), rest)
    z = F.try_divide(gap, F.sqrt(share * (1 - share) * (1 / F.col("n") + F.try_divide(F.lit(1), rest))))
    judged = inner.join(outer, ["service", "outer_attributes", "outer_values"]).withColumn("z", z)
    weak = judged.groupBy("service", *SLICE, "n", "hits").agg(
        F.max("z").alias("z"), F.bool_and(F.coalesce((rest >= min_rows) & (F.col("z") < limit), F.lit(False))).alias("weak"))
    whole = large.where(F.size("attributes") == 0).select("service", (F.col("hits") / F.col("n")).alias("service_accuracy"))
    return weak.where("weak").join(whole, "service").select(
        "service", *SLICE, "n", (F.col("hits") / F.col("n")).alias("accuracy"), "service_accuracy", "z")


def weak_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slices of the labelled predictions that are clearly less accurate than the rows around them."""
    rows = labelled_pairs(spark, tables_dir).select(
        "service", F.date_format("ts", "HH").alias("hour"), "model_version",
        F.when(F.col("ts") < F.lit(CUTOVER).cast("timestamp"), "baseline").otherwise("current").alias("period"),
        "predicted_class", "user_id", (F.col("predicted_class") == F.col("label")).alias("right"))
    return find_weak_slices(rows)


WEAK_SLICES_SQL = "WITH " + LABELS_CTE + f""",
a AS (SELECT service, (predicted_class = label)::int AS ok,
             [strftime(ts AT TIME ZONE 'UTC', '%H'), model_version,
              CASE WHEN ts < {CUT} THEN 'baseline' ELSE 'current' END, predicted_class, user_id] AS x FROM pairs),
names AS (SELECT ['hour', 'model_version', 'period', 'predicted_class', 'user_id'] AS names),
i AS (SELECT range AS i FROM range(1, 6)),
total AS (SELECT service, count(*) AS n, sum(ok) AS ok FROM a GROUP BY ALL),
one AS (SELECT service, i, x[i] AS v, count(*) AS n, sum(ok) AS ok FROM a, i WHERE x[i] IS NOT NULL GROUP BY ALL),
two AS (SELECT service, i.i, j.i AS j, x[i.i] AS v, x[j.i] AS w, count(*) AS n, sum(ok) AS ok FROM a, i, i AS j
        WHERE i.i < j.i AND x[i.i] IS NOT NULL AND x[j.i] IS NOT NULL GROUP BY ALL),
sets AS (
  SELECT one.service, [names[i]] AS attributes, [v] AS values, one.n, one.ok, t.n AS all_n, t.ok AS all_ok
  FROM one JOIN total t USING (service), names
  UNION ALL
  SELECT two.service, [names[two.i], names[two.j]], [two.v, two.w], two.n, two.ok, o.n, o.ok
  FROM two JOIN one o ON o.service = two.service AND (o.i = two.i AND o.v = two.v OR o.i = two.j AND o.v = two.w), names),
z AS (SELECT *, all_n - n AS m, all_ok / all_n AS p FROM sets WHERE n >= 30),
judged AS (SELECT *, CASE WHEN m >= 30 AND p > 0 AND p < 1
                     THEN (ok / n - (all_ok - ok) / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)) END AS z FROM z)
SELECT service, attributes, values, n, ok / n AS accuracy, t.all_ok / t.all_n AS service_accuracy, z FROM (
  SELECT service, attributes, values, n, ok, max(z) AS z FROM judged GROUP BY ALL HAVING bool_and(coalesce(z < -3, false)))
JOIN (SELECT service, n AS all_n, ok AS all_ok FROM total) t USING (service)"""
