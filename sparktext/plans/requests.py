"""Requests and traces across services: each request's events in time order,
and where traces spend their own time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktext.operators.spans import critical_calls
from sparktext.plans.monitoring import predictions
from sparktext.session import read_table
from sparktext.sources.logs import parse_prediction_json_logs


def number_steps(events: DataFrame) -> DataFrame:
    """Number the events (request_id, at, source, ref_id) of each request from 1 by time, ties by
    source and ref_id, with the milliseconds since the event before. Events without a request are left out."""
    order = Window.partitionBy("request_id").orderBy("at", "source", "ref_id")
    gap = F.unix_micros("at") - F.lag(F.unix_micros("at")).over(order)
    return events.where(F.col("request_id").isNotNull()).select(
        "request_id", F.row_number().over(order).cast("long").alias("step"), "at", "source", "ref_id",
        (gap / 1000.0).alias("gap_ms"))


def request_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines, prediction records, recommendations and feedback of every request, in time order."""
    sources = [
        ("log", parse_prediction_json_logs(read_table(spark, tables_dir, "service_log_lines")), "ts", "line_id"),
        ("prediction", predictions(spark, tables_dir), "ts", "log_id"),
        ("recommendation", read_table(spark, tables_dir, "recommendations"), "shown_at", "recommendation_id"),
        ("feedback", read_table(spark, tables_dir, "feedback_labels"), "labelled_at", "feedback_id"),
    ]
    events = [rows.select("request_id", F.col(at).alias("at"), F.lit(name).alias("source"), F.col(ref).alias("ref_id"))
              for name, rows, at, ref in sources]
    return number_steps(reduce(DataFrame.unionByName, events))


def own_times(spans: DataFrame) -> DataFrame:
    """(service, name, status, own): the microseconds of each span that no child's interval covers.

    A span gathers the intervals of its direct children, which are as many as
    the calls that one operation makes. Spans that end at or before their start
    have no time of their own and cover nothing."""
    timed = spans.select("span_id", "parent_id", "service", "name", "status",
                         F.unix_micros("start_ts").alias("s"), F.unix_micros("end_ts").alias("e"))
    children = timed.where((F.col("e") > F.col("s")) & (F.col("parent_id") != F.col("span_id"))).groupBy(
        F.col("parent_id").alias("span_id")).agg(F.sort_array(F.collect_list(F.struct("s", "e"))).alias("calls"))
    covered = F.expr(
        "aggregate(calls, struct(s AS until, 0L AS total), (a, c) -> struct("
        "greatest(a.until, least(c.e, e)) AS until, "
        "a.total + greatest(0L, least(c.e, e) - greatest(c.s, a.until)) AS total), a -> a.total)")
    own = F.when(F.col("e") > F.col("s"), F.col("e") - F.col("s") - F.coalesce(covered, F.lit(0))).otherwise(0)
    return timed.join(children, "span_id", "left").select("service", "name", "status", own.alias("own"))


def trace_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own time per service and operation, and its share of all own time."""
    per = own_times(read_table(spark, tables_dir, "spans")).groupBy("service", "name").agg(
        F.count(F.lit(1)).alias("spans"), F.count_if(F.col("status") == "error").alias("errors"),
        F.sum("own").alias("own"))
    everything = F.sum("own").over(Window.partitionBy(F.lit(1)))  # one row per operation
    return per.select("service", "name", "spans", "errors", (F.col("own") / 1000.0).alias("own_ms"),
                      F.try_divide(F.col("own").cast("double"), everything).alias("share"))


def critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls that each request waited for, through all services, and the time that each one cost."""
    return critical_calls(read_table(spark, tables_dir, "spans"))
