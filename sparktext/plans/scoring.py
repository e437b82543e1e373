"""Scoring jobs: pooled, convolutional, recurrent and encoder models with
generated weights, predictions from logits, losses and ranking quality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.operators import models as M
from sparktext.operators import scoring as S
from sparktext.operators.batching import bucket_batches
from sparktext.operators.ordering import running_sums
from sparktext.plans import corpus as CP
from sparktext.plans import sequences as SQ
from sparktext.sources.staging import stage


def _bias(spark, name, rows):
    return S.weight_arrays(spark, [(name, rows, 1)])[name][:, 0].tolist()


def bow_logits(spark: SparkSession, encoded: DataFrame, vocab: DataFrame) -> DataFrame:
    proj = stage(S.vocab_projection(vocab, "emb", "fc", 300, 2), "bow_projection")
    return S.pooled_logits(encoded, proj, _bias(spark, "fc_b", 2), key="review_id")


def score_bow(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = CP.staged_review_vocab(spark, tables_dir)
    return bow_logits(spark, CP.encode_reviews(spark, tables_dir, vocab), vocab)


def score_bigram_bow(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = stage(SQ.bigram_vocab(spark, tables_dir), "bigram_vocab")
    from sparktext.operators import vocab as V
    enc = V.encode_tokens(SQ._grams(spark, tables_dir), vocab, key="review_id", tokens_col="grams")
    proj = stage(S.vocab_projection(vocab, "bg_emb", "bg_fc", 100, 1), "bigram_projection")
    out = S.pooled_logits(enc, proj, _bias(spark, "bg_fc_b", 1), key="review_id")
    return out.select("review_id", F.col("logits")[0].alias("logit"))


def cnn_logits(spark: SparkSession, inputs: DataFrame, widths=(3, 4, 5), filters: int = 100,
               dim: int = 100, features_only: bool = False) -> DataFrame:
    """(review_id, logits), or with ``features_only`` (review_id, features): the largest activation
    of every filter, which the linear layer turns into logits."""
    specs = [("cnn_fc", 2, filters * len(widths)), ("cnn_fc_b", 2, 1)]
    for k in widths:
        specs += [(f"conv{k}", filters, k * dim), (f"conv{k}_b", filters, 1)]
    w = {**S.weight_arrays(spark, specs), "cnn_emb": S.GeneratedRows("cnn_emb", dim)}

    def score(pdf, w):
        conv = {k: w[f"conv{k}"] for k in widths}
        bias = {k: w[f"conv{k}_b"][:, 0] for k in widths}
        out = []
        for ids in pdf["ids_padded"]:
            feats = M.conv_max_features(w["cnn_emb"][np.asarray(ids, dtype=np.int64)], conv, bias)
            out.append((feats if features_only else w["cnn_fc"] @ feats + w["cnn_fc_b"][:, 0]).tolist())
        return out
    return S.run_scorer(inputs, "review_id", ["ids_padded"], w, score, "array<double>",
                        "features" if features_only else "logits")


def cnn_ngram_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features that the convolutional scorer takes from every encoded review."""
    return cnn_logits(spark, CP.cnn_inputs(spark, tables_dir), features_only=True)


def score_cnn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cnn_logits(spark, CP.cnn_inputs(spark, tables_dir))


def rnn_logits(spark: SparkSession, encoded: DataFrame, dim: int = 100, hidden: int = 256) -> DataFrame:
    w = S.weight_arrays(spark, [("rnn_ih", hidden, dim), ("rnn_hh", hidden, hidden), ("rnn_ih_b", hidden, 1),
                                ("rnn_hh_b", hidden, 1), ("rnn_fc", 1, hidden), ("rnn_fc_b", 1, 1)])
    w["rnn_emb"] = S.GeneratedRows("rnn_emb", dim)

    def score(pdf, w):
        xs = [w["rnn_emb"][np.asarray(ids, dtype=np.int64)] for ids in pdf["ids"]]
        states = M.rnn_final_states(xs, w["rnn_ih"], w["rnn_ih_b"][:, 0], w["rnn_hh"], w["rnn_hh_b"][:, 0])
        return (states @ w["rnn_fc"][0] + w["rnn_fc_b"][0, 0]).tolist()
    return S.run_scorer(encoded, "review_id", ["ids"], w, score, "double", "logit")


def score_rnn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rnn_logits(spark, CP.review_ids(*CP.staged_tokens_and_vocab(spark, tables_dir)))


def lstm_logits(spark: SparkSession, encoded: DataFrame, dim: int = 100, hidden: int = 64, layers: int = 2) -> DataFrame:
    """Two-way stacked LSTM over each review's true length; the top layer's
    forward and backward final states, in that order, feed a linear layer."""
    specs = [("lstm_fc", 1, 2 * hidden), ("lstm_fc_b", 1, 1)]
    for layer in range(layers):
        width = dim if layer == 0 else 2 * hidden
        for sfx in ("", "_rev"):
            specs += [(f"lstm_ih_l{layer}{sfx}", 4 * hidden, width), (f"lstm_hh_l{layer}{sfx}", 4 * hidden, hidden),
                      (f"lstm_b_l{layer}{sfx}", 4 * hidden, 1)]
    w = {**S.weight_arrays(spark, specs), "lstm_emb": S.GeneratedRows("lstm_emb", dim)}

    def score(pdf, w):
        stack = [{"w_ih": w[f"lstm_ih_l{l}"], "w_hh": w[f"lstm_hh_l{l}"], "b": w[f"lstm_b_l{l}"][:, 0],
                  "w_ih_rev": w[f"lstm_ih_l{l}_rev"], "w_hh_rev": w[f"lstm_hh_l{l}_rev"],
                  "b_rev": w[f"lstm_b_l{l}_rev"][:, 0]} for l in range(layers)]
        xs = [w["lstm_emb"][np.asarray(ids, dtype=np.int64)] for ids in pdf["ids"]]
        final = M.bilstm_final(xs, stack)
        return (final @ w["lstm_fc"][0] + w["lstm_fc_b"][0, 0]).tolist()
    return S.run_scorer(encoded, "review_id", ["ids"], w, score, "double", "logit",
                        max_tokens=S.MAX_TOKENS // 2)  # layers hold their states for every token


def score_lstm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lstm_logits(spark, CP.review_ids(*CP.staged_tokens_and_vocab(spark, tables_dir)))


ENCODER_DIM = 32
ENCODER_MAX = 512


def encoder_weights(spark: SparkSession, hidden: int = ENCODER_DIM) -> dict:
    """Weights of the stand-in encoder: piece and position embeddings and one
    self-attention layer. A pre-trained encoder is passed the same way."""
    layers = S.weight_arrays(spark, [("enc_pos", ENCODER_MAX, hidden), ("enc_q", hidden, hidden),
                                     ("enc_k", hidden, hidden), ("enc_v", hidden, hidden)])
    return {**layers, "enc_emb": S.GeneratedRows("enc_emb", hidden)}


def stand_in_encoder(ids: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    return M.attention_encoder(ids, w["enc_emb"], w["enc_pos"], w["enc_q"], w["enc_k"], w["enc_v"])


def encoder_logits(spark: SparkSession, inputs: DataFrame, weights: dict[str, np.ndarray],
                   encoder=stand_in_encoder, hidden: int = ENCODER_DIM) -> DataFrame:
    """First-position state of the supplied encoder, tanh, then a linear head."""
    head = S.weight_arrays(spark, [("enc_fc", 1, hidden), ("enc_fc_b", 1, 1)])
    w = {**weights, **head}

    def score(pdf, w):
        out = []
        for ids in pdf["input_ids"]:
            states = encoder(np.asarray(ids, dtype=np.int64), w)
            out.append(float(np.tanh(states[0]) @ w["enc_fc"][0] + w["enc_fc_b"][0, 0]))
        return out
    return S.run_scorer(inputs, "review_id", ["input_ids"], w, score, "double", "logit")


def score_encoder(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = SQ.encoder_inputs(spark, tables_dir)
    return encoder_logits(spark, inputs, encoder_weights(spark))


def encoder_gru_logits(spark: SparkSession, inputs: DataFrame, weights: dict[str, np.ndarray],
                       encoder=stand_in_encoder, hidden: int = ENCODER_DIM, gru: int = 32) -> DataFrame:
    """Frozen encoder states through a GRU; its final state feeds a linear head.
    Encoder and head run in the same task, so token states are never shuffled."""
    head = S.weight_arrays(spark, [("egru_ih", 3 * gru, hidden), ("egru_hh", 3 * gru, gru),
                                   ("egru_ih_b", 3 * gru, 1), ("egru_hh_b", 3 * gru, 1),
                                   ("egru_fc", 1, gru), ("egru_fc_b", 1, 1)])
    w = {**weights, **head}

    def score(pdf, w):
        states = [encoder(np.asarray(ids, dtype=np.int64), w) for ids in pdf["input_ids"]]
        final = M.gru_final_states(states, w["egru_ih"], w["egru_hh"], w["egru_ih_b"][:, 0], w["egru_hh_b"][:, 0])
        return (final @ w["egru_fc"][0] + w["egru_fc_b"][0, 0]).tolist()
    return S.run_scorer(inputs, "review_id", ["input_ids"], w, score, "double", "logit")


def score_encoder_gru(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = SQ.encoder_inputs(spark, tables_dir)
    return encoder_gru_logits(spark, inputs, encoder_weights(spark))


def predict_from_logits(scored: DataFrame, key: str = "review_id") -> DataFrame:
    """(key, predicted, probability): argmax (ties to the lowest) and its softmax probability."""
    return scored.select(key, S.argmax_col(F.col("logits")).alias("predicted"),
                         S.softmax_top(F.col("logits")).alias("probability"))


def predict_from_logit(scored: DataFrame, key: str = "review_id") -> DataFrame:
    """(key, predicted, probability): class 1 when z > 0; probability of class 1."""
    z = F.col("logit")
    return scored.select(key, (z > 0).cast("int").alias("predicted"), S.sigmoid(z).alias("probability"))


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_from_logits(score_bow(spark, tables_dir))


def evaluate_scores(spark: SparkSession, tables_dir: str, batch_size: int = 64) -> DataFrame:
    vocab = CP.staged_review_vocab(spark, tables_dir)
    enc = stage(CP.encode_reviews(spark, tables_dir, vocab), "encoded_reviews")
    logits = bow_logits(spark, enc, vocab)
    batches = bucket_batches(enc.select("review_id", "split", "length"), "review_id", "length", batch_size)
    rows = logits.join(enc.select("review_id", "label"), on="review_id").join(
        batches.select("review_id", "split", "batch_id"), on="review_id")
    rows = rows.select("split", "batch_id", S.cross_entropy(F.col("logits"), F.col("label")).alias("loss"),
                       (S.argmax_col(F.col("logits")) == F.col("label")).cast("double").alias("right"))
    by_row = rows.groupBy("split").agg(
        F.lit("row").alias("weighting"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_id").alias("batches"), F.avg("loss").alias("loss"), F.avg("right").alias("accuracy"))
    per_batch = rows.groupBy("split", "batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("loss").alias("_l"), F.avg("right").alias("_a"))
    by_batch = per_batch.groupBy("split").agg(
        F.lit("batch").alias("weighting"), F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("batches"), F.avg("_l").alias("loss"), F.avg("_a").alias("accuracy"))
    return by_row.unionByName(by_batch)


def evaluate_binary_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    z = score_bigram_bow(spark, tables_dir)
    rows = z.join(CP.review_corpus(spark, tables_dir).select("review_id", "split", "label"), on="review_id")
    y = F.col("label").cast("double")
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(S.binary_log_loss(F.col("logit"), y)).alias("loss"),
        F.avg(((F.col("logit") > 0).cast("int") == F.col("label")).cast("double")).alias("accuracy"))


SCORE_DECIMALS = 12


def ranking_metrics(scored: DataFrame, score: str = "score", label: str = "label",
                    group: tuple[str, ...] = ("split",)) -> DataFrame:
    """(group..., positives, negatives, roc_auc, average_precision). Tied
    scores are grouped first; running counts over descending scores come from
    ``running_sums``, so no group is sorted in one task."""
    group = list(group)
    per = scored.groupBy(*group, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("tp"), F.count_if(F.col(label) == 0).alias("fp"))
    cum = running_sums(per, [F.desc("s")], ["tp", "fp"], group=group)
    totals = per.groupBy(*group).agg(F.sum("tp").alias("positives"), F.sum("fp").alias("negatives"))
    j = cum.join(totals, on=group)
    # Negatives scoring strictly below s: all negatives minus those >= s.
    neg_below = F.col("negatives") - F.col("cum_fp")
    auc_part = F.col("tp") * (neg_below + 0.5 * F.col("fp"))
    recall_step = F.try_divide(F.col("tp"), F.col("positives"))
    precision = F.try_divide(F.col("cum_tp"), F.col("cum_tp") + F.col("cum_fp"))
    agg = j.groupBy(*group, "positives", "negatives").agg(
        F.sum(auc_part).alias("_auc"), F.sum(recall_step * precision).alias("_ap"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(*group, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      F.when(both, F.try_divide(F.col("_auc"), F.col("positives") * F.col("negatives"))).alias("roc_auc"),
                      F.when(F.col("positives") > 0, F.col("_ap")).alias("average_precision"))


def ranking_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred = predict_sentiment(spark, tables_dir)
    p1 = F.when(F.col("predicted") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    # Scores are compared at 12 decimals: equal texts must tie even when the
    # order of a distributed sum leaves them a few ulps apart.
    rows = pred.select("review_id", F.round(p1, SCORE_DECIMALS).alias("score")).join(
        CP.review_corpus(spark, tables_dir).select("review_id", "split", "label"), on="review_id")
    return ranking_metrics(rows)
