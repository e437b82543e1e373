"""Training sets from served predictions, with features as they were known at the time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.operators.ordering import running_sums
from sparktext.plans.monitoring import predictions, request_labels
from sparktext.session import read_table
from sparktext.sources.staging import stage

SUMS = ["requests", "errors", "timed", "latency", "calls", "tokens"]


def user_history(asked: DataFrame, logs: DataFrame, calls: DataFrame) -> DataFrame:
    """(log_id, requests, error_rate, mean_latency, calls, tokens, last_model) of each row of ``asked``
    (log_id, user_id, ts, and its own received_at, status_code and latency_ms).

    Counted are the user's other log rows received before ``ts`` and the chat calls
    ended before it. All three tables are put in one order by user and time,
    and sums run over it in ranges that hand on their totals. So neither a user with
    much of the log nor a long history is gathered in one task. A user's last call is the one
    whose number equals the count of calls. Rows without a user have no history."""
    def amounts(rows: DataFrame, at: str, kind: int, key: str, **values) -> DataFrame:
        return rows.where("user_id is not null").select(
            "user_id", F.col(at).alias("time"), F.lit(kind).alias("kind"), F.col(key).alias("id"),
            *((F.lit(0) if name not in values else values[name]).cast("double" if name == "latency" else "long")
              .alias(name) for name in SUMS),
            values.get("model", F.lit(None)).cast("string").alias("model"))

    failed = F.col("status_code") >= 500
    own = {"requests": F.lit(1), "errors": F.coalesce(failed.cast("int"), F.lit(0)),
           "timed": F.col("latency_ms").isNotNull().cast("int"), "latency": F.coalesce("latency_ms", F.lit(0.0))}
    # Questions come before all that happens at the same moment.
    events = [amounts(asked, "ts", 0, "log_id"), amounts(logs, "received_at", 1, "log_id", **own),
              amounts(calls, "ended_at", 2, "call_id", calls=F.lit(1),
                      tokens=F.col("prompt_tokens").cast("long") + F.col("completion_tokens"), model=F.col("model"))]
    placed = stage(running_sums(reduce(DataFrame.unionByName, events), ["time", "kind", "id"], SUMS,
                                group=["user_id"], prefix="all_"), "user-histories")
    models = placed.where("kind = 2").select("user_id", F.col("all_calls").alias("calls"),
                                             F.col("model").alias("last_model"))
    found = placed.where("kind = 0").select(F.col("id").alias("log_id"), "user_id",
                                            *(F.col(f"all_{name}").alias(name) for name in SUMS))
    found = found.join(models, ["user_id", "calls"], "left").drop("user_id")
    # A row that was received before its own time has counted itself.
    itself = (F.col("received_at") < F.col("ts")).cast("int")
    mine = asked.select("log_id", *((itself * value).alias(f"own_{name}") for name, value in own.items()))
    less = {name: F.coalesce(F.col(name) - F.col(f"own_{name}"), F.lit(0)) for name in own}
    return mine.join(found, "log_id", "left").select(
        "log_id", less["requests"].alias("requests"),
        F.try_divide(less["errors"].cast("double"), less["requests"]).alias("error_rate"),
        F.try_divide(less["latency"], less["timed"]).alias("mean_latency"),
        F.coalesce("calls", F.lit(0)).alias("calls"), F.coalesce("tokens", F.lit(0)).alias("tokens"), "last_model")


def point_in_time_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled prediction with its user's history up to that moment."""
    logs = stage(predictions(spark, tables_dir).select("log_id", "request_id", "user_id", "ts", "received_at",
                                                       "status_code", "latency_ms"), "prediction-records")
    labels = request_labels(read_table(spark, tables_dir, "feedback_labels"))
    asked = stage(logs.join(labels, "request_id"), "labelled-records")
    history = user_history(asked, logs, read_table(spark, tables_dir, "llm_calls"))
    return asked.select("log_id", "user_id", "ts", "label").join(history, "log_id")


POINT_IN_TIME_TRAINING_SET_SQL = """
WITH logs AS (
  SELECT DISTINCT log_id, ts, received_at, request_id, user_id, status_code,
         CASE WHEN latency_ms >= 0 THEN latency_ms END AS latency_ms
  FROM prediction_logs),
labels AS (
  SELECT request_id, true_class AS label FROM feedback_labels WHERE true_class IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY labelled_at DESC, feedback_id DESC) = 1),
asked AS (SELECT log_id, user_id, ts, label FROM logs JOIN labels USING (request_id)),
history AS (
  SELECT a.log_id, count(*) AS requests, avg(CASE WHEN l.status_code >= 500 THEN 1.0 ELSE 0.0 END) AS error_rate,
         avg(l.latency_ms) AS mean_latency
  FROM asked a JOIN logs l ON l.user_id = a.user_id AND l.received_at < a.ts AND l.log_id <> a.log_id
  GROUP BY a.log_id),
chats AS (
  SELECT a.log_id, c.model, c.prompt_tokens + c.completion_tokens AS tokens,
         row_number() OVER (PARTITION BY a.log_id ORDER BY c.ended_at DESC, c.call_id DESC) AS back
  FROM asked a JOIN llm_calls c ON c.user_id = a.user_id AND c.ended_at < a.ts),
chat_sums AS (
  SELECT log_id, count(*) AS calls, sum(tokens) AS tokens, max(CASE WHEN back = 1 THEN model END) AS last_model
  FROM chats GROUP BY log_id)
SELECT log_id, user_id, ts, label, coalesce(requests, 0) AS requests, error_rate, mean_latency,
       coalesce(calls, 0) AS calls, coalesce(tokens, 0) AS tokens, last_model
FROM asked LEFT JOIN history USING (log_id) LEFT JOIN chat_sums USING (log_id)
"""
