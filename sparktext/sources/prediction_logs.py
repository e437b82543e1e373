"""Structured prediction records: deduplication and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREDICTION_COLUMNS = ["log_id", "ts", "received_at", "level", "service", "request_id", "user_id",
                      "model_version", "status_code", "latency_ms", "predicted_class", "confidence", "valid"]


def clean_predictions(logs: DataFrame) -> DataFrame:
    """One cleaned row per log_id; redelivered copies are identical, so any copy serves."""
    return prediction_records(logs.dropDuplicates(["log_id"]))


def prediction_records(logs: DataFrame) -> DataFrame:
    """Cleaned records, copies included. Negative latency becomes null; predicted_class and confidence
    come from the prediction struct; valid marks a usable prediction."""
    cls = F.col("prediction.class")
    conf = F.col("prediction.confidence")
    valid = (F.col("prediction").isNotNull() & cls.isNotNull() & (cls != "UNKNOWN")
             & conf.isNotNull() & (conf >= 0) & (conf <= 1))
    return logs.select(
        "log_id", "ts", "received_at", "level", "service", "request_id", "user_id", "model_version",
        "status_code",
        F.when(F.col("latency_ms") < 0, F.lit(None)).otherwise(F.col("latency_ms")).alias("latency_ms"),
        cls.alias("predicted_class"), conf.alias("confidence"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        "input_chars",
    )
