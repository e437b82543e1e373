"""Jobs that store their output: reruns replace instead of appending, merges
are idempotent, quarantines hold the rejected rows, and written files read
back to the same values."""

import glob

from pyspark.sql import functions as F

from sparktext.plans import corpus, monitoring, vectors
from sparktext.sources import vectors as SV
from tests.helpers import data_dir


def _tables():
    return data_dir("odd")


def test_review_corpus_rerun_replaces(spark, tmp_path):
    out = str(tmp_path / "reviews")
    first = corpus.store_review_corpus(spark, _tables(), out).count()
    second = corpus.store_review_corpus(spark, _tables(), out).count()
    assert first == second == corpus.review_corpus(spark, _tables()).count()
    rejects = spark.read.parquet(f"{out}/rejects")
    reasons = {r["reason"] for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {"null_text", "blank_text", "bad_label"} and reasons
    kept = corpus.review_corpus(spark, _tables()).select("review_id")
    assert rejects.join(kept, "review_id").count() == 0
    assert sorted(p.split("=")[-1] for p in glob.glob(f"{out}/corpus/split=*")) == ["test", "train", "valid"]


def test_encoded_reviews_read_back_equal(spark, tmp_path):
    stored = corpus.store_encoded_reviews(spark, _tables(), str(tmp_path / "enc"))
    direct = corpus.encode_reviews(spark, _tables()).select(*stored.columns)
    assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_prediction_merge_is_idempotent(spark, tmp_path):
    target = str(tmp_path / "predictions")
    monitoring.store_prediction_logs(spark, _tables(), target)
    twice = monitoring.store_prediction_logs(spark, _tables(), target)
    raw = spark.read.parquet(f"{_tables()}/prediction_logs.parquet")
    assert twice.count() == raw.select("log_id").distinct().count()
    assert twice.groupBy("log_id").count().where(F.col("count") > 1).count() == 0


def test_vector_export_round_trip(spark, tmp_path):
    out = str(tmp_path / "export")
    lines = vectors.export_word_vectors_file(spark, _tables(), out)
    back = SV.read_word_vectors(spark, f"{out}/vectors.txt")
    written = {r["word"]: r["vector"] for r in back.collect()}
    clean = {r["word"]: r["vector"] for r in SV.ascii_only(vectors.clean_vectors(spark, _tables())).collect()}
    assert written == clean
    order = [r["word"] for r in back.orderBy("word_id").collect()]
    assert order == [r["word"] for r in lines.orderBy("word_id").collect()]


def test_tree_is_stored_with_its_tokens_and_forest_importances_sum_to_one(spark, tmp_path):
    from sparktext.plans import estimators
    tables = data_dir("sf0.01")
    tree_dir, forest_dir = str(tmp_path / "tree"), str(tmp_path / "forest")
    scored = estimators.fit_and_store_tree(spark, tables, tree_dir)
    tests = corpus.question_corpus(spark, tables).where(F.col("split") == "test").count()
    assert scored.count() == tests
    tokens = spark.read.parquet(f"{tree_dir}/tokens")
    assert tokens.count() > 0 and sorted(tokens.columns) == ["feature", "token"]
    estimators.fit_forest_with_importances(spark, tables, forest_dir, trees=10).count()
    imp = spark.read.parquet(f"{forest_dir}/importances")
    assert imp.where(F.col("importance") < 0).count() == 0
    assert abs(imp.agg(F.sum("importance")).first()[0] - 1.0) < 1e-9
