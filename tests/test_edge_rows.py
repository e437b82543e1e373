"""Rows at the edge of what the jobs accept, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from sparktext.operators.tabular import fingerprint
from sparktext.plans import monitoring


def test_a_microsecond_changes_the_fingerprint(spark):
    prints = {fingerprint(spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0, n), [dt.datetime(2026, 1, 1, 0, 0, 0, m)])],
                                                "t timestamp, a array<timestamp>"), "x").first().fingerprint
              for n, m in ((1, 1), (2, 1), (1, 2))}
    assert len(prints) == 3


def _logs(spark, folder, rows):
    """A table of prediction records (day of March, latency); other fields are filled in."""
    data = [(i, dt.datetime(2026, 3, day), "ranker", None if i == 0 else "u", latency) for i, (day, latency) in enumerate(rows)]
    frame = spark.createDataFrame(data, "log_id long, ts timestamp, service string, user_id string, latency_ms double")
    frame.select("*", F.col("ts").alias("received_at"), F.lit("INFO").alias("level"), F.lit("r").alias("request_id"),
                 F.lit("v2.0").alias("model_version"), F.lit(200).alias("status_code"), F.lit(5).alias("input_chars"),
                 F.expr("named_struct('class', 'a', 'confidence', 0.5D)").alias("prediction")) \
        .write.parquet(f"{folder}/prediction_logs.parquet")
    return str(folder)


def test_imputation_without_a_baseline_keeps_every_row(spark, tmp_path):
    assert monitoring.impute_missing(spark, _logs(spark, tmp_path, [(20, 1.0), (21, None)])).count() == 2


def test_the_smallest_value_of_equal_gaps_is_reported(spark, tmp_path):
    # After 1, 2 and 3 the shares are 1/3 : 2/3, 2/3 : 1 and 1 : 1: the gap is 1/3 twice.
    rows = [(3, 1.0), (3, 2.0), (3, 3.0), (20, 1.0), (20, 1.0), (20, 2.0)]
    got = monitoring.drift_ks(spark, _logs(spark, tmp_path, rows)).where("column_name = 'latency_ms'").first()
    assert (round(got.ks, 9), got.at_value) == (0.333333333, 1.0)
