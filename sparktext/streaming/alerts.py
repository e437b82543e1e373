"""Alerts on sustained errors while the events arrive.

Spark keeps the counts of each minute until the watermark has passed. Every
micro-batch brings the minutes that changed. The breaching minutes that may still
change, or whose run may still grow, are kept from one batch to the next, so a
batch costs the same however long the stream has run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktext.streaming import sinks

THRESHOLD, MIN_MINUTES = 0.01, 5
#: A row without service keeps the latest minute seen, so that each batch leaves a state.
STATE = "service string, minute timestamp, rate double, start timestamp, ended boolean"
ALERTS = ("service string, start timestamp, end timestamp, minutes bigint, peak_rate double, ended boolean")


def changed_minutes(stream: DataFrame, lateness: str) -> DataFrame:
    """Error rate per service and minute. Copies of a row count once. Counts are
    combined before they are shuffled, so a busy service is no hot key."""
    rows = stream.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["log_id"])
    counts = rows.groupBy("service", F.window("ts", "1 minute").alias("w")).agg(
        (F.count_if(F.col("status_code") >= 500) / F.count(F.lit(1))).alias("rate"))
    return counts.select("service", F.col("w.start").alias("minute"), "rate")


def _last_state(spark: SparkSession, area: str, before: int | None = None) -> DataFrame:
    """The state that the last batch (below ``before``) has left."""
    states = sinks.read_batches(spark, f"{area}/state", STATE)
    states = states if before is None else states.where(F.col("batch") < before)
    last = states.agg(F.max("batch")).first()[0]
    return states.where(F.col("batch") == F.lit(-1 if last is None else last)).drop("batch")


def update_alerts(changed: DataFrame, batch_id: int, area: str, lateness: str) -> None:
    """Take in the minutes of one micro-batch and store the alerts as they stand.

    A repeated batch starts from the same state and replaces what it stored before."""
    spark = changed.sparkSession
    sinks.write_batch(changed, f"{area}/minutes", batch_id)
    changed = sinks.read_batches(spark, f"{area}/minutes", "service string, minute timestamp, rate double").where(
        F.col("batch") == batch_id).drop("batch")
    known = changed.limit(0)
    if batch_id:
        known = _last_state(spark, area, batch_id).where("not ended").select("service", "minute", "rate")
    seen = known.select("minute").union(changed.select("minute")).agg(F.max("minute").alias("seen"))
    minutes = known.where("service is not null").join(changed, ["service", "minute"], "left_anti").union(
        changed.where(F.col("rate") > THRESHOLD))
    order = Window.partitionBy("service").orderBy("minute")
    number = F.unix_seconds("minute") / 60 - F.row_number().over(order)
    run = Window.partitionBy("service", "run")
    # The minute after a run's last one must be out of reach for late rows, too.
    closed = F.max("minute").over(run) + F.expr("INTERVAL 2 MINUTES") <= F.col("seen") - F.expr(f"INTERVAL {lateness}")
    state = minutes.withColumn("run", number).crossJoin(F.broadcast(seen)).select(
        "service", "minute", "rate", F.min("minute").over(run).alias("start"), closed.alias("ended"))
    mark = seen.select(F.lit(None).cast("string"), "seen", F.lit(None).cast("double"), F.lit(None).cast("timestamp"),
                       F.lit(False))
    sinks.write_batch(state.union(mark), f"{area}/state", batch_id)
    runs = sinks.read_batches(spark, f"{area}/state", STATE).where(
        (F.col("batch") == batch_id) & F.col("service").isNotNull())
    alerts = runs.groupBy("service", "start", "ended").agg(
        (F.max("minute") + F.expr("INTERVAL 1 MINUTE")).alias("end"), F.count(F.lit(1)).alias("minutes"),
        F.max("rate").alias("peak_rate")).where(F.col("minutes") >= MIN_MINUTES)
    sinks.write_batch(alerts.select("service", "start", "end", "minutes", "peak_rate", "ended"), f"{area}/alerts",
                      batch_id)


def alerts_query(stream: DataFrame, area: str, lateness: str):
    """A writer that keeps the alerts under ``area`` up to date with every micro-batch."""
    return (changed_minutes(stream, lateness).writeStream.outputMode("update")
            .option("checkpointLocation", f"{area}/checkpoint")
            .foreachBatch(lambda changed, batch_id: update_alerts(changed, batch_id, area, lateness)))


def read_alerts(spark: SparkSession, area: str) -> DataFrame:
    """The alerts as of the last micro-batch, one per service and start.

    ``ended`` alerts are final. The others may grow, or change with late rows."""
    last = sinks.read_batches(spark, f"{area}/state", STATE).agg(F.max("batch").alias("last"))
    alerts = sinks.read_batches(spark, f"{area}/alerts", ALERTS).crossJoin(F.broadcast(last))
    return alerts.where("ended or batch = last").select("service", "start", "end", "minutes", "peak_rate", "ended")
