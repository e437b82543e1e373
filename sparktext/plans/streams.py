"""Streaming jobs over the tables read as file streams, driven to the end of
their input; each returns the resolved sink table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.functions.text import basic_tokens, truncate
from sparktext.operators import scoring as S
from sparktext.operators import vocab as V
from sparktext.plans import corpus as CP
from sparktext.plans.scoring import _bias, predict_from_logits
from sparktext.session import read_table, shared_dir
from sparktext.sources.corpus import scoring_rows
from sparktext.sources.staging import stage
from sparktext.streaming import jobs, sinks
from sparktext.streaming.replay import replay


def _table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int = 1000) -> DataFrame:
    schema = read_table(spark, tables_dir, name).schema
    return sinks.file_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schema, max_files=max_files)


class ReviewScorer:
    """The pooled model with its vocabulary fixed beforehand: batch and
    stream score rows with the same tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.vocab = CP.staged_review_vocab(spark, tables_dir)
        self.projection = stage(S.vocab_projection(self.vocab, "emb", "fc", 300, 2), "bow_projection")
        self.bias = _bias(spark, "fc_b", 2)

    def score(self, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(predictions: review_id, predicted, probability; rejects: review_id, reason)."""
        good, bad = scoring_rows(reviews)
        toks = good.select("review_id", truncate(basic_tokens(F.col("text")), CP.MAX_TOKENS).alias("tokens"))
        enc = V.encode_tokens(toks, self.vocab, key="review_id")
        logits = S.pooled_logits(enc, self.projection, self.bias, key="review_id")
        return predict_from_logits(logits), bad


def score_reviews_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch result the stream must reproduce."""
    preds, _ = ReviewScorer(spark, tables_dir).score(read_table(spark, tables_dir, "reviews"))
    return preds


def score_review_stream(spark: SparkSession, stream: DataFrame, scorer: ReviewScorer, area: str):
    def each(batch: DataFrame, batch_id: int) -> None:
        preds, bad = scorer.score(batch)
        sinks.write_batch(preds, f"{area}/predictions", batch_id)
        sinks.write_batch(bad, f"{area}/quarantine", batch_id)
    return (stream.writeStream.option("checkpointLocation", f"{area}/checkpoint").foreachBatch(each)
            .trigger(availableNow=True).start())


def stream_score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    area = f"{shared_dir(spark).rstrip('/')}/sparktext-streams/reviews-{uuid.uuid4().hex}"
    scorer = ReviewScorer(spark, tables_dir)
    q = score_review_stream(spark, _table_stream(spark, tables_dir, "reviews"), scorer, area)
    q.awaitTermination()
    return sinks.read_latest(spark, f"{area}/predictions", ["review_id"],
                             "review_id bigint, predicted int, probability double")


def _replay(spark: SparkSession, tables_dir: str, **arrival: list[str]) -> tuple[list[DataFrame], Iterator[int]]:
    area = f"{shared_dir(spark).rstrip('/')}/sparktext-streams/replay-{uuid.uuid4().hex}"
    return replay(spark, area, {f"{tables_dir.rstrip('/')}/{name}.parquet": c for name, c in arrival.items()})


def stream_prediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    (logs,), arrivals = _replay(spark, tables_dir, prediction_logs=["received_at", "ts"])
    return jobs.run_stream_metrics(spark, logs, arrivals=arrivals)


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    (logs,), arrivals = _replay(spark, tables_dir, prediction_logs=["received_at", "ts"])
    return jobs.run_stream_alerts(spark, logs, arrivals=arrivals)


def stream_label_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    (logs, feedback), arrivals = _replay(
        spark, tables_dir, prediction_logs=["received_at", "ts"], feedback_labels=["labelled_at"])
    return jobs.run_label_join(spark, logs, feedback, arrivals=arrivals)
