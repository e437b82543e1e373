"""Streaming scoring restarts from its checkpoint: files that arrive later are
scored once, earlier batches are not repeated, and the resolved output equals
the batch scorer on the same rows."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from sparktext.plans import streams
from sparktext.streaming import sinks
from tests.helpers import data_dir

PRED_SCHEMA = "review_id bigint, predicted int, probability double"


def _drop_file(df, staging, src, name):
    df.coalesce(1).write.mode("overwrite").parquet(staging)
    part = glob.glob(f"{staging}/part-*.parquet")[0]
    shutil.copy(part, f"{src}/{name}.parquet")


def test_stream_scoring_survives_restart(spark, tmp_path):
    tables = data_dir("sf0.001")
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    src, area = tmp_path / "src", str(tmp_path / "area")
    src.mkdir()
    scorer = streams.ReviewScorer(spark, tables)
    _drop_file(reviews.where(F.col("review_id") % 2 == 0), str(tmp_path / "a"), src, "first")

    def run():
        stream = sinks.file_stream(spark, str(src), reviews.schema)
        streams.score_review_stream(spark, stream, scorer, area).awaitTermination()

    run()
    run()  # a restart with nothing new must not add batches
    after_first = sinks.read_batches(spark, f"{area}/predictions", PRED_SCHEMA)
    assert after_first.count() == after_first.select("review_id").distinct().count()

    _drop_file(reviews.where(F.col("review_id") % 2 == 1), str(tmp_path / "b"), src, "second")
    run()
    got = {r["review_id"]: (r["predicted"], r["probability"]) for r in
           sinks.read_latest(spark, f"{area}/predictions", ["review_id"], PRED_SCHEMA).collect()}
    everything = sinks.read_batches(spark, f"{area}/predictions", PRED_SCHEMA)
    assert everything.count() == len(got)
    want = {r["review_id"]: (r["predicted"], r["probability"]) for r in scorer.score(reviews)[0].collect()}
    assert got.keys() == want.keys()
    for key, (cls, prob) in want.items():
        assert got[key][0] == cls
        assert abs(got[key][1] - prob) < 1e-9


def test_stream_metrics_restart_equals_batch(spark, tmp_path):
    from sparktext.plans import streams_sql
    from sparktext.streaming import jobs
    from tests.helpers import duck, norm

    tables = data_dir("sf0.001")
    logs = spark.read.parquet(f"{tables}/prediction_logs.parquet")
    cut = logs.selectExpr("percentile_approx(received_at, 0.5) AS c").first()["c"]
    src = tmp_path / "src"
    src.mkdir()
    area = str(tmp_path / "area")
    _drop_file(logs.where(F.col("received_at") <= F.lit(cut)), str(tmp_path / "a"), src, "first")

    def run():
        return jobs.run_stream_metrics(spark, sinks.file_stream(spark, str(src), logs.schema), area)

    run()
    _drop_file(logs.where(F.col("received_at") > F.lit(cut)), str(tmp_path / "b"), src, "second")
    cols = ["service", "window_start", "requests", "errors", "mean_latency"]
    got = sorted(tuple(norm(r[c]) for c in cols) for r in run().collect())
    res = duck(tables).execute(streams_sql.STREAM_PREDICTION_METRICS_SQL)
    names = [d[0] for d in res.description]
    want = sorted(tuple(norm(row[names.index(c)]) for c in cols) for row in res.fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert (g[4] is None and w[4] is None) or abs(g[4] - w[4]) < 1e-9


def test_streams_take_tables_of_many_files_in_order_of_arrival(spark, tmp_path, monkeypatch):
    """The latest rows lie in the oldest files, and there are thousands of them."""
    import pyarrow.parquet as pq

    from sparktext.plans import streams_sql
    from sparktext.streaming import replay
    from tests.helpers import duck, norm

    tables = data_dir("sf0.01")
    for name, time, files in (("prediction_logs", "received_at", 2100), ("feedback_labels", "labelled_at", 20)):
        rows = pq.read_table(f"{tables}/{name}.parquet").sort_by([(time, "descending")])
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        size = -(-len(rows) // files)
        for i in range(0, len(rows), size):
            path = folder / f"part-{i:06}.parquet"
            pq.write_table(rows.slice(i, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    monkeypatch.setattr(replay, "SLICE_ROWS", 3000, raising=False)
    con = duck(tables)
    for run, sql, cols in (
            (streams.stream_prediction_metrics, streams_sql.STREAM_PREDICTION_METRICS_SQL,
             ["service", "window_start", "requests", "errors", "dropped"]),
            (streams.stream_label_join, streams_sql.STREAM_LABEL_JOIN_SQL,
             ["log_id", "feedback_id", "service", "ts", "labelled_at"])):
        res = con.execute(sql)
        names = [d[0] for d in res.description]
        want = sorted(tuple(norm(row[names.index(c)]) for c in cols) for row in res.fetchall())
        got = sorted(tuple(norm(r[c]) for c in cols) for r in run(spark, str(tmp_path)).collect())
        assert got == want


def test_dropped_rows_of_early_batches_are_counted(spark, tmp_path):
    """The late rows come in the third batch, and the query keeps the progress of the last two of many."""
    from sparktext.streaming import jobs

    logs = spark.read.parquet(f"{data_dir('sf0.001')}/prediction_logs.parquet")
    src = tmp_path / "src"
    src.mkdir()
    last, first = (logs.orderBy(F.col("ts").desc() if d else "ts").limit(5) for d in (True, False))
    for i, rows in enumerate([last, last, first, last, last, last]):
        _drop_file(rows, str(tmp_path / f"s{i}"), src, f"part-{i}")
        os.utime(src / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    setting = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(setting, 2)
    try:
        stream = sinks.file_stream(spark, str(src), logs.schema, max_files=1)
        dropped = {r["dropped"] for r in jobs.run_stream_metrics(spark, stream, str(tmp_path / "area")).collect()}
    finally:
        spark.conf.unset(setting)
    assert dropped == {5}
