"""Sequence preparation jobs: batches, collation, bigrams, word pieces and
encoder inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.functions.text import add_special_ids, append_bigrams, basic_tokens, truncate
from sparktext.operators import batching as B
from sparktext.operators import subword as SW
from sparktext.operators import vocab as V
from sparktext.plans import corpus as CP
from sparktext.sources.staging import stage


def shuffle_batches(spark: SparkSession, tables_dir: str, batch_size: int = 512, seed: int = 1234,
                    epochs=range(5)) -> DataFrame:
    train = CP.review_corpus(spark, tables_dir).where(F.col("split") == "train")
    return B.shuffle_batches(train, "review_id", batch_size, seed, list(epochs))


def _lengths(spark, tables_dir):
    return CP.review_corpus(spark, tables_dir).select(
        "review_id", "split", "label",
        F.size(truncate(basic_tokens(F.col("text")), CP.MAX_TOKENS)).cast("int").alias("length"))


def bucket_batches(spark: SparkSession, tables_dir: str, batch_size: int = 64) -> DataFrame:
    out = B.bucket_batches(_lengths(spark, tables_dir), "review_id", "length", batch_size)
    return out.select("split", "review_id", "batch_id", "pos_in_batch", "length")


def sorted_batches(spark: SparkSession, tables_dir: str, batch_size: int = 64) -> DataFrame:
    rows = CP.corpus_tokens(spark, tables_dir).select("review_id", "split", "tokens")
    out = B.assign_batches(rows, ["tokens", "review_id"], batch_size, group=["split"])
    return out.select("split", "review_id", "batch_id", "pos_in_batch")


def pad_collate(spark: SparkSession, tables_dir: str, batch_size: int = 64) -> DataFrame:
    enc = CP.encode_reviews(spark, tables_dir)
    batches = B.bucket_batches(enc, "review_id", "length", batch_size)
    return B.pad_collate(batches)


BIGRAM_VOCAB_SIZE = 25_000


def _grams(spark, tables_dir):
    toks = CP.review_corpus(spark, tables_dir).select(
        "review_id", "split", basic_tokens(F.col("text")).alias("tokens"))
    return toks.select("review_id", "split", append_bigrams(F.col("tokens")).alias("grams"))


def bigram_vocab(spark: SparkSession, tables_dir: str, max_size: int = BIGRAM_VOCAB_SIZE) -> DataFrame:
    freqs = V.token_frequencies(_grams(spark, tables_dir).where(F.col("split") == "train"), "grams")
    return V.build_vocab(freqs, min_freq=1, max_size=max_size)


def bigram_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = stage(bigram_vocab(spark, tables_dir), "bigram_vocab")
    enc = V.encode_tokens(_grams(spark, tables_dir), vocab, key="review_id", tokens_col="grams", carry=["split"])
    return enc.select("review_id", "split", "grams", "ids")


def review_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(SW.piece_table(CP.staged_review_vocab(spark, tables_dir)), "review_pieces")


def subword_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = CP.review_corpus(spark, tables_dir).select("review_id", SW.piece_words(F.col("text")).alias("words"))
    return SW.tokenize_pieces(rows, review_pieces(spark, tables_dir), "review_id")


def encoder_inputs(spark: SparkSession, tables_dir: str, max_length: int = 512, start_id: int = 1,
                   end_id: int = 2) -> DataFrame:
    pieces = subword_tokenize(spark, tables_dir)
    ids = add_special_ids(F.col("ids"), start_id, end_id, max_length)
    return pieces.select("review_id", ids.alias("input_ids"), F.size(ids).cast("int").alias("length"))
