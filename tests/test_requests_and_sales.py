"""Request timelines, own time of spans, budgets, sales and people records against results worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktext.operators.ordering import exact_percentiles
from sparktext.plans import chat_usage, estimators, recommending, requests, scoring, vectors
from tests.helpers import data_dir, duck


def at(second, day=2):
    return dt.datetime(2026, 3, day) + dt.timedelta(seconds=second)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_steps_follow_time_then_source(spark):
    events = spark.createDataFrame(
        [("r", at(2), "prediction", 5), ("r", at(2), "log", 9), ("r", at(1), "feedback", 1), (None, at(0), "log", 2)],
        "request_id string, at timestamp, source string, ref_id long")
    got = [(r.step, r.source, r.gap_ms) for r in requests.number_steps(events).orderBy("step").collect()]
    assert got == [(1, "feedback", None), (2, "log", 1000.0), (3, "prediction", 0.0)]


def test_own_time_leaves_out_what_children_cover(spark):
    spans = spark.createDataFrame(
        [("a", None, "root", at(0), at(10)), ("b", "a", "x", at(1), at(4)), ("c", "a", "x", at(3), at(5)),
         ("d", "a", "late", at(9), at(12)), ("e", "a", "reversed", at(8), at(6)), ("f", "gone", "orphan", at(0), at(1))],
        "span_id string, parent_id string, name string, start_ts timestamp, end_ts timestamp").withColumns(
        {"service": F.lit("s"), "status": F.lit("ok")})
    got = rows(requests.own_times(spans).groupBy("name").agg((F.sum("own") / 1e6).alias("own")))
    assert got == [("late", 3.0), ("orphan", 1.0), ("reversed", 0.0), ("root", 5.0), ("x", 5.0)]


def test_budget_alert_falls_on_the_first_call_above_it(spark):
    costs = spark.createDataFrame(
        [(1, "u", at(1), Decimal("0.01")), (2, "u", at(2), Decimal("0.01")), (3, "u", at(3), None),
         (4, "u", at(4), Decimal("0.000000001")), (5, "u", at(5), Decimal("1")), (6, "v", at(1), Decimal("0.02")),
         (7, "u", at(1, day=3), Decimal("0.02"))],
        "call_id long, user_id string, started_at timestamp, cost decimal(20,9)")
    assert rows(chat_usage.over_budget(costs)) == [
        ("u", dt.date(2026, 3, 2), 4, at(4), Decimal("0.020000001"), Decimal("1.020000001"), 1)]


def test_earnings_of_recommended_lists(spark):
    lists = spark.createDataFrame(
        [(1, "v", ["a", "b"]), (2, "v", ["a", None, "b"]), (3, "v", None), (4, None, [])],
        "recommendation_id long, model_version string, items array<string>")
    outcomes = spark.createDataFrame(
        [(1, "click", None), (1, "click", None), (1, "purchase", Decimal("3.50")), (2, "click", None), (9, "click", None)],
        "recommendation_id long, kind string, revenue decimal(12,2)")
    got = recommending.earnings(recommending.list_results(lists, outcomes), {"v": F.col("model_version")})
    found = {r.v: tuple(r)[1:] for r in got.collect()}
    assert found["v"] == pytest.approx((3, 2 / 3, 1 / 3, 3.5, math.log(2)))
    assert found[None] == (1, 0.0, 0.0, 0.0, None)


def test_relations_are_always_twelve(spark):
    columns = ", ".join(f"{c} double" for c in recommending.TECHNICAL + recommending.BUSINESS)
    daily = spark.createDataFrame([(1., 0., None, 3., 2., 5., 1.), (2., 0., 1., 2., 4., 5., 1.), (3., 0., 1., 1., 6., 5., 1.)],
                                  columns)
    found = {(r.technical, r.business): (r.days, r.r) for r in recommending.relate(daily).collect()}
    assert len(found) == 12
    assert found["latency_ms", "click_through"] == (3, pytest.approx(-1.0))
    assert found["confidence", "conversion"] == (2, None) and found["latency_ms", "revenue"] == (3, None)
    assert {r.days for r in recommending.relate(daily.where("revenue < 0")).collect()} == {0}


# The people and their quotes are made up for these tests.
PEOPLE = "line_id long, split string, name string, location string, tokens array<string>"


def test_percentiles_with_one_value_on_most_rows(spark):
    data = spark.range(1000).select(F.when(F.col("id") < 900, 5.0).otherwise(F.col("id").cast("double")).alias("x"))
    got = exact_percentiles(data, "x", {"p50": 0.5, "p95": 0.95}).first()
    assert (got.n, got.p50) == (1000, 5.0) and got.p95 == pytest.approx(949.05)


def test_vectors_come_back_from_text(spark, tables_dir):
    got = vectors.word_vectors_round_trip(spark, tables_dir)
    stored = spark.read.parquet(f"{tables_dir}/word_vectors.parquet").select("word_id", F.col("vector").alias("stored"))
    counts = got.join(stored, "word_id").groupBy("outcome").agg(
        F.count_if(F.col("vector").isNotNull()).alias("back"), F.count_if(F.col("vector") == F.col("stored")).alias("equal"),
        F.count(F.lit(1)).alias("n"))
    found = {r.outcome: (r.back, r.equal, r.n) for r in counts.collect()}
    assert found["kept"][0] == found["kept"][1] == found["kept"][2] > 0
    assert all(v[0] == 0 for k, v in found.items() if k != "kept")


def test_every_unlabelled_review_is_predicted(spark, tables_dir):
    got = estimators.predict_unlabelled_reviews(spark, tables_dir).collect()
    want = duck(tables_dir).execute(
        "SELECT review_id FROM reviews WHERE split = 'unsup' AND regexp_matches(text, '\\S')").fetchall()
    assert sorted(r.review_id for r in got) == sorted(r[0] for r in want)
    assert all((r.probability > 0.5) == (r.predicted == 1) for r in got)


def test_filter_features_are_those_behind_the_logits(spark):
    tables = data_dir("sf0.001")
    features = {r.review_id: r.features for r in scoring.cnn_ngram_features(spark, tables).collect()}
    logits = {r.review_id: r.logits for r in scoring.score_cnn(spark, tables).collect()}
    w = scoring.S.weight_arrays(spark, [("cnn_fc", 2, 300), ("cnn_fc_b", 2, 1)])
    assert features.keys() == logits.keys()
    for key, f in features.items():
        assert len(f) == 300 and min(f) >= 0
        assert w["cnn_fc"] @ f + w["cnn_fc_b"][:, 0] == pytest.approx(logits[key])
