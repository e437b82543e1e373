"""Streaming jobs over file sources. Each builder takes streaming DataFrames
and returns a started query; the ``run_*`` helpers drive a source to the end
of its input (``availableNow``) and read back the resolved sink table."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from sparktext.session import shared_dir
from sparktext.sources.prediction_logs import prediction_records
from sparktext.streaming import alerts, sinks

LATENESS = "72 hours"


def _area(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark).rstrip('/')}/sparktext-streams/{name}-{uuid.uuid4().hex}"


# ---- live service metrics -------------------------------------------------

METRICS_SCHEMA = ("service string, window_start timestamp, requests bigint, rps double, errors bigint, "
                  "error_rate double, mean_latency double")


def metrics_query(stream: DataFrame, sink: str, checkpoint: str, window: str = "5 minutes",
                  lateness: str = LATENESS):
    """Tumbling-window request rate, error rate and mean latency per service,
    upserted by (service, window_start) each micro-batch."""
    rows = stream.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["log_id"])
    rows = rows.withColumn("latency_ms", F.when(F.col("latency_ms") < 0, None).otherwise(F.col("latency_ms")))
    seconds = int(window.split()[0]) * 60
    agg = rows.groupBy("service", F.window("ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") >= 500).alias("errors"),
        F.avg("latency_ms").alias("mean_latency"))
    out = agg.select("service", F.col("w.start").alias("window_start"), "requests",
                     (F.col("requests") / float(seconds)).alias("rps"), "errors",
                     (F.col("errors") / F.col("requests")).alias("error_rate"), "mean_latency")
    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: sinks.write_batch(df, sink, bid)))


class DroppedRows(StreamingQueryListener):
    """Counts the rows that queries drop as too late, over all their micro-batches.

    A query itself keeps the progress of its last batches only."""

    def __init__(self):
        self.rows: dict[str, int] = {}
        self.ended: set[str] = set()
        self.change = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.runId)
        self.rows[run] = self.rows.get(run, 0) + sum(
            int(op.numRowsDroppedByWatermark) for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.change:
            self.ended.add(str(event.runId))
            self.change.notify_all()

    def of(self, query, patience: float = 300) -> int:
        """The count of a query that has ended, once its last event is in."""
        run = str(query.runId)
        with self.change:
            if not self.change.wait_for(lambda: run in self.ended, patience):
                raise RuntimeError("the events of the query did not arrive, so its dropped rows are unknown")
        return self.rows.get(run, 0)


def drain(spark: SparkSession, writer, arrivals: Iterable[int] | None = None) -> int:
    """Run a query to the end of its input and return the number of rows it dropped as too late.

    With ``arrivals``, the steps of a replayed table, it runs once per step.
    Such a table is complete, so a dropped row is an error."""
    dropped, late = 0, DroppedRows()
    spark.streams.addListener(late)
    try:
        for _ in [0] if arrivals is None else arrivals:
            q = writer.trigger(availableNow=True).start()
            q.awaitTermination()
            dropped += late.of(q)
            if dropped and arrivals is not None:
                raise RuntimeError(f"{dropped} rows arrived later than the watermark allows; the result would lack them")
    finally:
        spark.streams.removeListener(late)
    return dropped


def run_stream_metrics(spark: SparkSession, stream: DataFrame, area: str | None = None,
                       arrivals: Iterable[int] | None = None) -> DataFrame:
    area = area or _area(spark, "metrics")
    dropped = drain(spark, metrics_query(stream, f"{area}/sink", f"{area}/checkpoint"), arrivals)
    return sinks.read_latest(spark, f"{area}/sink", ["service", "window_start"], METRICS_SCHEMA).withColumn(
        "dropped", F.lit(dropped).cast("long"))


# ---- sustained alerts ---------------------------------------------------------

def run_stream_alerts(spark: SparkSession, stream: DataFrame, area: str | None = None,
                      arrivals: Iterable[int] | None = None, lateness: str = LATENESS) -> DataFrame:
    """The alerts after the last micro-batch, one per service and start. Each batch
    has stored them under ``area``, where ``alerts.read_alerts`` finds them at any time."""
    area = area or _area(spark, "alerts")
    drain(spark, alerts.alerts_query(stream, area, lateness), arrivals)
    return alerts.read_alerts(spark, area).drop("ended")


# ---- prediction and feedback matching -----------------------------------------

def label_join(predictions: DataFrame, feedback: DataFrame, max_delay: str = "7 days",
               lateness: str = LATENESS, feedback_lateness: str = "1 hour") -> DataFrame:
    """Stream-stream inner join on request_id with ts <= labelled_at <= ts +
    max_delay; the watermarks and the time bound let Spark drop join state."""
    p = prediction_records(predictions.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["log_id"])).select(
        "log_id", F.col("request_id").alias("_rq"), "service", "ts", "predicted_class")
    f = feedback.withWatermark("labelled_at", feedback_lateness).select(
        "feedback_id", "request_id", "true_class", "labelled_at")
    cond = ((p["_rq"] == f["request_id"]) & (f["labelled_at"] >= p["ts"])
            & (f["labelled_at"] <= p["ts"] + F.expr(f"INTERVAL {max_delay}")))
    j = p.join(f, cond, "inner")
    return j.select("log_id", "feedback_id", "service", "ts", "predicted_class", "true_class", "labelled_at",
                    (F.col("predicted_class") == F.col("true_class")).alias("correct"))


def run_label_join(spark: SparkSession, predictions: DataFrame, feedback: DataFrame,
                   area: str | None = None, arrivals: Iterable[int] | None = None) -> DataFrame:
    area = area or _area(spark, "labels")
    drain(spark, label_join(predictions, feedback).writeStream.outputMode("append")
          .option("checkpointLocation", f"{area}/checkpoint")
          .foreachBatch(lambda df, bid: sinks.write_batch(df, f"{area}/sink", bid)), arrivals)
    schema = ("log_id bigint, feedback_id bigint, service string, ts timestamp, predicted_class string, "
              "true_class string, labelled_at timestamp, correct boolean")
    return sinks.read_latest(spark, f"{area}/sink", ["log_id", "feedback_id"], schema)
