"""Usage of any period from hourly summaries that merge, without reading the log again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.plans.monitoring import predictions
from sparktext.sources.staging import stage

#: Size of the latency sketches: ranks are off by about 0.4%.
RANKS = 800
#: Binary logarithm of the size of the user sketches: counts are off by about 0.8%, and exact up to 16,000 users.
USERS = 14
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarize_hours(rows: DataFrame) -> DataFrame:
    """(service, hour, requests, timed, latencies, users): counts and sketches of each hour.

    Partial sketches are merged, so a busy service is no hot key."""
    return rows.groupBy("service", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count("latency_ms").alias("timed"),
        F.kll_sketch_agg_double("latency_ms", RANKS).alias("latencies"),
        F.theta_sketch_agg(F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id")), USERS).alias("users"))


def weeks(hours: DataFrame) -> DataFrame:
    """(start, end) of every week, from Monday, with a summary."""
    start = F.date_trunc("week", "hour")
    return hours.select(start.alias("start"), (start + F.expr("INTERVAL 7 DAYS")).alias("end")).distinct()


def usage_of_periods(hours: DataFrame, periods: DataFrame) -> DataFrame:
    """Requests, latency percentiles, users and returning users per service and period.

    ``periods`` (start, end) begin and end at full hours and may overlap. Returning users
    also occur in the equally long time before the start."""
    covered = periods.select("start", "end", F.expr(
        "explode(sequence(start - (`end` - start), `end` - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour"))
    inside = F.col("hour") >= F.col("start")
    merged = hours.join(covered, "hour").groupBy("service", "start", "end").agg(
        F.sum(F.when(inside, F.col("requests"))).alias("requests"), F.sum(F.when(inside, F.col("timed"))).alias("timed"),
        F.kll_merge_agg_double(F.when(inside & (F.col("timed") > 0), F.col("latencies")), RANKS).alias("latencies"),
        F.theta_union_agg(F.when(inside, F.col("users")), USERS).alias("users"),
        F.theta_union_agg(F.when(~inside, F.col("users")), USERS).alias("earlier")).where("requests > 0")
    both = F.theta_sketch_estimate(F.theta_intersection("users", "earlier"))
    return merged.select(
        "service", "start", "end", "requests",
        *(F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(p))).alias(name)
          for name, p in PERCENTILES.items()),
        F.coalesce(F.theta_sketch_estimate("users"), F.lit(0)).cast("long").alias("users"),
        F.coalesce(both, F.lit(0)).cast("long").alias("returning"))


def period_usage(spark: SparkSession, tables_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Summarize the log once per hour, store that, and answer ``periods`` (default: every week) from it."""
    hours = stage(summarize_hours(predictions(spark, tables_dir)), "hourly-usage")
    return usage_of_periods(hours, weeks(hours) if periods is None else periods)
