"""Incidents: error alerts of all services that belong together, with their scope and likeliest cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktext.plans.monitoring import alert_runs, error_minutes, predictions
from sparktext.plans.monitoring_sql import SUSTAINED_ALERTS_SQL
from sparktext.session import read_table
from sparktext.sources.staging import stage

DAY_SECONDS = 86_400


def _minutes() -> Column:
    """The minutes from ``start`` to ``end``, one row each."""
    step = F.expr("INTERVAL 1 MINUTE")
    return F.explode(F.sequence("start", F.col("end") - step, step))


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """(start, end, services): alerts (service, start, end) whose intervals overlap or touch, also through others.

    Alerts begin and end on full minutes. So incidents are runs of consecutive
    minutes with an alert; only these minutes are numbered in one task, and they
    grow with time, not with the log or the number of services."""
    minutes = alerts.select(_minutes().alias("start")).distinct()
    number = F.row_number().over(Window.orderBy("start"))
    runs = minutes.withColumn("run", F.unix_seconds("start") / 60 - number)
    return alerts.join(runs, "start").groupBy("run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.array_sort(F.collect_set("service")).alias("services")).drop("run")


def _usual_rates(minutes: DataFrame, asked: DataFrame) -> DataFrame:
    """(start, usual_rate): share of errors among the rows of an incident's services in the day before ``start``.

    Differences of running totals per service, which has one row a minute."""
    points = asked.select("service", F.col("start").alias("minute"), F.lit(0).alias("rows"), F.lit(0).alias("errors"),
                          F.lit(True).alias("asked"))
    every = minutes.select("service", "minute", "rows", "errors", F.lit(False).alias("asked")).unionByName(points)
    order = Window.partitionBy("service").orderBy(F.unix_seconds("minute"))

    def before(column: str):
        def upto(seconds: int):
            return F.coalesce(F.sum(column).over(order.rangeBetween(Window.unboundedPreceding, -seconds)), F.lit(0))
        return upto(1) - upto(DAY_SECONDS + 1)

    totals = every.select("asked", F.col("minute").alias("start"), before("rows").alias("rows"), before("errors").alias("errors"))
    return totals.where("asked").groupBy("start").agg(F.try_divide(F.sum("errors"), F.sum("rows")).alias("usual_rate"))


def report_incidents(incidents: DataFrame, minutes: DataFrame, failed: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per incident (start, end, services) with its requests, users, usual error rate and suspect.

    ``minutes``: requests and errors per service and minute. ``failed``:
    (service, ts, user_id) of failed requests. The suspect is the operation of
    any service with most failed ``spans`` that started during the incident."""
    asked = incidents.select("start", F.explode("services").alias("service"))
    during = incidents.select("start", "services", _minutes().alias("minute"))
    own = during.select("start", "minute", F.explode("services").alias("service"))
    counts = minutes.join(own, ["service", "minute"]).groupBy("start").agg(
        F.sum("rows").alias("requests"), F.sum("errors").alias("failed"))
    users = failed.withColumn("minute", F.date_trunc("minute", "ts")).join(own, ["service", "minute"]) \
        .groupBy("start").agg(F.count_distinct("user_id").alias("users"))
    errors = spans.where("status = 'error'").select("service", "name", F.date_trunc("minute", "start_ts").alias("minute"))
    suspects = errors.join(during.select("start", "minute"), "minute").groupBy("start", "service", "name").agg(
        (-F.count(F.lit(1))).alias("rank")).groupBy("start").agg(F.min(F.struct("rank", "service", "name")).alias("suspect"))
    found = incidents
    for part in (counts, users, _usual_rates(minutes, asked), suspects):
        found = found.join(part, "start", "left")
    sizes = [F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "failed", "users")]
    return found.select("start", "end", "services", *sizes,
                        "usual_rate", F.col("suspect.service").alias("suspect_service"),
                        F.col("suspect.name").alias("suspect_name"))


def incident_report(spark: SparkSession, tables_dir: str, min_minutes: int = 5) -> DataFrame:
    """Incidents of all services, from alerts of ``min_minutes`` or more, each with its extent and likeliest cause."""
    minutes = stage(error_minutes(predictions(spark, tables_dir)), "error-minutes")
    incidents = stage(merge_alerts(alert_runs(minutes, min_minutes=min_minutes).select("service", "start", "end")), "incidents")
    failed = predictions(spark, tables_dir, "status_code >= 500").select("service", "ts", "user_id")
    return report_incidents(incidents, minutes, failed, read_table(spark, tables_dir, "spans"))


INCIDENT_REPORT_SQL = SUSTAINED_ALERTS_SQL.replace("SELECT * FROM r WHERE minutes >= 5", """,
al AS (SELECT service, start, "end" AS stop FROM r WHERE minutes >= 5),
reach AS (SELECT *, max(stop) OVER (ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM al),
numbered AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR start > before) OVER (ORDER BY start, stop
             ROWS UNBOUNDED PRECEDING) AS incident FROM reach),
inc AS (SELECT min(start) AS start, max(stop) AS stop, list_sort(list(DISTINCT service)) AS services
        FROM numbered GROUP BY incident),
rows_in AS (SELECT inc.start, count(*) AS requests, count(*) FILTER (WHERE status_code >= 500) AS failed,
                   count(DISTINCT user_id) FILTER (WHERE status_code >= 500) AS users
            FROM inc JOIN p ON p.ts >= inc.start AND p.ts < inc.stop AND list_contains(services, p.service) GROUP BY ALL),
usual AS (SELECT inc.start, avg((status_code >= 500)::int) AS usual_rate
          FROM inc JOIN p ON p.ts >= inc.start - INTERVAL 24 HOURS AND p.ts < inc.start
                         AND list_contains(services, p.service) GROUP BY ALL),
sus AS (SELECT inc.start, s.service, s.name, count(*) AS n
        FROM inc JOIN spans s ON s.start_ts >= inc.start AND s.start_ts < inc.stop AND s.status = 'error'
        GROUP BY inc.start, s.service, s.name
        QUALIFY row_number() OVER (PARTITION BY inc.start ORDER BY count(*) DESC, s.service, s.name) = 1)
SELECT inc.start, stop AS "end", services, requests, failed, users, usual_rate,
       sus.service AS suspect_service, sus.name AS suspect_name
FROM inc LEFT JOIN rows_in USING (start) LEFT JOIN usual USING (start) LEFT JOIN sus USING (start)""")
