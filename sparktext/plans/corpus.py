"""Corpus jobs: clean corpora, splits, fingerprints, frequencies, vocabularies
and encoded reviews."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.functions.text import basic_tokens, cased_tokens, truncate
from sparktext.operators import vocab as V
from sparktext.sources import corpus as C
from sparktext.sources.staging import stage
from sparktext.session import read_table, run_folder, shared_dir

MAX_TOKENS = 256
MIN_FREQ = 5


def review_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted train/valid/test reviews: review_id, split, text, label."""
    clean, _ = C.load_review_corpus(read_table(spark, tables_dir, "reviews"))
    return clean


def review_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected reviews with their reason."""
    _, rejects = C.load_review_corpus(read_table(spark, tables_dir, "reviews"))
    return rejects


def write_review_corpus(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Store the clean corpus partitioned by split and the rejects beside it."""
    rows = C.review_rows(read_table(spark, tables_dir, "reviews")).persist()
    C.write_partitioned(rows.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/corpus")
    C.write_table(rows.where(F.col("reason").isNotNull()).select("review_id", "reason"),
                  f"{out_dir}/rejects")
    rows.unpersist()


def question_corpus(spark: SparkSession, tables_dir: str, level: str = "coarse") -> DataFrame:
    encoded, _ = C.load_question_corpus(read_table(spark, tables_dir, "questions"), level)
    return encoded


def question_labels(spark: SparkSession, tables_dir: str, level: str = "coarse") -> DataFrame:
    _, labels = C.load_question_corpus(read_table(spark, tables_dir, "questions"), level)
    return labels


def write_question_corpus(spark: SparkSession, tables_dir: str, out_dir: str, level: str = "coarse") -> None:
    encoded, labels = C.load_question_corpus(read_table(spark, tables_dir, "questions"), level)
    C.write_table(labels, f"{out_dir}/labels")
    C.write_partitioned(encoded, f"{out_dir}/corpus")


def corpus_split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = review_corpus(spark, tables_dir).select(
        F.lit("reviews").alias("corpus"), "split", F.col("label").alias("_label"))
    questions = question_corpus(spark, tables_dir).select(
        F.lit("questions").alias("corpus"), "split", F.col("label_id").alias("_label"))
    both = reviews.unionByName(questions)
    counts = both.groupBy("corpus", "split").agg(
        F.count(F.lit(1)).alias("examples"), F.count_distinct("_label").alias("classes"))
    from pyspark.sql import Window
    total = F.sum("examples").over(Window.partitionBy("corpus"))
    return counts.select("corpus", "split", "examples", "classes",
                         (F.col("examples") / total).alias("share"))


def dataset_fingerprint(spark: SparkSession, tables_dir: str, tables=("reviews",)) -> DataFrame:
    from sparktext.operators.tabular import fingerprint
    parts = [fingerprint(read_table(spark, tables_dir, t), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_tokens(spark: SparkSession, tables_dir: str, max_tokens: int | None = MAX_TOKENS) -> DataFrame:
    """review_id, tokens of the train split (first ``max_tokens`` basic tokens)."""
    toks = basic_tokens(F.col("text"))
    if max_tokens:
        toks = truncate(toks, max_tokens)
    return review_corpus(spark, tables_dir).where(F.col("split") == "train").select(
        "review_id", toks.alias("tokens"))


def token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    freqs = V.token_frequencies(train_tokens(spark, tables_dir))
    return V.rank_frequencies(freqs).select("token", "freq", "rank")


def cased_token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, freq, rank): occurrences of each cased word token over the
    whole texts of the training split, most frequent first (ties by token)."""
    train = review_corpus(spark, tables_dir).where(F.col("split") == "train")
    freqs = V.token_frequencies(train.select(cased_tokens(F.col("text")).alias("tokens")))
    return V.rank_frequencies(freqs).select("token", "freq", "rank")


def write_tokenized(tokens: DataFrame, path: str) -> None:
    """Store tokenized rows as JSON lines partitioned by split, so later jobs
    read tokens instead of tokenizing again; a rerun replaces the table."""
    C.write_partitioned(tokens, path, fmt="json")


def read_tokenized(spark: SparkSession, path: str, key: str = "review_id") -> DataFrame:
    """Read a table written by ``write_tokenized`` with its declared schema."""
    return spark.read.schema(f"{key} long, label int, tokens array<string>, split string").json(path)


def tokenized_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, split, label, tokens): the truncated basic tokens of every
    clean review, written as JSON lines under the shared folder and read back."""
    path = f"{shared_dir(spark).rstrip('/')}/sparktext-tokenized/{uuid.uuid4().hex}"
    rows = review_corpus(spark, tables_dir).select(
        "review_id", "label", truncate(basic_tokens(F.col("text")), MAX_TOKENS).alias("tokens"), "split")
    write_tokenized(rows, path)
    return read_tokenized(spark, path).select("review_id", "split", "label", "tokens")


def review_vocab(spark: SparkSession, tables_dir: str, min_freq: int = MIN_FREQ,
                 max_size: int | None = None) -> DataFrame:
    freqs = V.token_frequencies(train_tokens(spark, tables_dir))
    return V.build_vocab(freqs, min_freq=min_freq, max_size=max_size)


def staged_review_vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review vocabulary as a written table (see ``sources.staging``)."""
    return stage(review_vocab(spark, tables_dir), "review_vocab")


def corpus_tokens(spark: SparkSession, tables_dir: str, max_tokens: int | None = MAX_TOKENS) -> DataFrame:
    toks = basic_tokens(F.col("text"))
    if max_tokens:
        toks = truncate(toks, max_tokens)
    return review_corpus(spark, tables_dir).select("review_id", "split", "label", toks.alias("tokens"))


def review_vocab_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = staged_review_vocab(spark, tables_dir)
    return V.vocab_coverage(corpus_tokens(spark, tables_dir), vocab).select(
        "split", "documents", "tokens", "unknown", "unknown_share")


def staged_tokens_and_vocab(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``corpus_tokens`` and their ``review_vocab`` as written tables; texts are tokenized once."""
    rows = stage(corpus_tokens(spark, tables_dir), "review_tokens")
    freqs = stage(V.token_frequencies(rows.where(F.col("split") == "train")), "token_frequencies")
    return rows, stage(V.build_vocab(freqs, min_freq=MIN_FREQ), "review_vocab")


def review_ids(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """(review_id, split, label, ids) of tokenized reviews, for models that don't read the tokens."""
    return V.encode_tokens(rows, vocab, key="review_id", carry=["split", "label"], keep_tokens=False)


def encode_reviews(spark: SparkSession, tables_dir: str, vocab: DataFrame | None = None) -> DataFrame:
    vocab = vocab if vocab is not None else staged_review_vocab(spark, tables_dir)
    enc = V.encode_tokens(corpus_tokens(spark, tables_dir), vocab, key="review_id",
                          carry=["split", "label"])
    return enc.select("review_id", "split", "label", "tokens",
                      F.size("tokens").cast("int").alias("length"), "ids")


def staged_encoded_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage(encode_reviews(spark, tables_dir), "encoded_reviews")


def write_encoded_reviews(encoded: DataFrame, path: str) -> None:
    """Store encoded reviews as JSON lines partitioned by split."""
    C.write_partitioned(encoded, path, fmt="json")


def read_encoded_reviews(spark: SparkSession, path: str) -> DataFrame:
    schema = "review_id bigint, label int, tokens array<string>, length int, ids array<int>, split string"
    return spark.read.schema(schema).json(path).select(
        "review_id", "split", "label", "tokens", "length", "ids")


def decode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = staged_review_vocab(spark, tables_dir)
    enc = encode_reviews(spark, tables_dir, vocab)
    return V.decode(enc, vocab, key="review_id").select("review_id", "decoded")


def cnn_inputs(spark: SparkSession, tables_dir: str, min_length: int = 5, pad_id: int = V.PAD_ID) -> DataFrame:
    from sparktext.functions.text import pad_right
    enc = review_ids(*staged_tokens_and_vocab(spark, tables_dir))
    return enc.select("review_id", pad_right(F.col("ids"), min_length, pad_id).alias("ids_padded"),
                      F.size("ids").alias("length"))


def label_vocab_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    questions = read_table(spark, tables_dir, "questions")
    labels = C.label_table(questions, "coarse")
    return C.encode_labels_strict(questions, labels, "coarse").select("question_id", "label_id")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import Window
    q = read_table(spark, tables_dir, "questions")
    counts = q.groupBy("split", F.col("coarse").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("split")))


def store_review_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and split the reviews; write the clean corpus partitioned by
    split to ``<out_dir>/corpus`` and the rejects with their reason to
    ``<out_dir>/rejects`` (a rerun replaces both); return the stored corpus."""
    out = out_dir or run_folder(spark, "review-corpus")
    write_review_corpus(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/corpus").select("review_id", "split", "text", "label")


def store_question_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          level: str = "coarse") -> DataFrame:
    """Write the label table (label_id, label_name, count) and the encoded
    question corpus; return the stored corpus."""
    out = out_dir or run_folder(spark, "question-corpus")
    write_question_corpus(spark, tables_dir, out, level)
    return spark.read.parquet(f"{out}/corpus").select("question_id", "split", "text", "label_name", "label_id")


def store_review_vocab(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the review vocabulary (id, token, freq) and return it."""
    out = out_dir or run_folder(spark, "review-vocab")
    C.write_table(review_vocab(spark, tables_dir), f"{out}/vocab")
    return spark.read.parquet(f"{out}/vocab").select("id", "token", "freq")


ENCODED_SCHEMA = "review_id long, label int, tokens array<string>, length int, ids array<int>, split string"


def store_encoded_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every clean review, write the rows as JSON lines partitioned by
    split, and return them as read back with their declared schema."""
    out = out_dir or run_folder(spark, "encoded-reviews")
    enc = encode_reviews(spark, tables_dir).select("review_id", "label", "tokens", "length", "ids", "split")
    write_encoded_reviews(enc, f"{out}/encoded")
    back = spark.read.schema(ENCODED_SCHEMA).json(f"{out}/encoded")
    return back.select("review_id", "split", "label", "tokens", "length", "ids")


def store_label_vocab_encode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the label table fitted on the train split, then replace every
    question's label by its id; a label missing from the table fails the job."""
    out = out_dir or run_folder(spark, "question-labels")
    questions = read_table(spark, tables_dir, "questions")
    C.write_table(C.label_table(questions, "coarse"), f"{out}/labels")
    labels = spark.read.parquet(f"{out}/labels")
    return C.encode_labels_strict(questions, labels, "coarse").select("question_id", "label_id")


def review_rejects_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(review_id, split, reason): labelled reviews kept out of the corpus, with
    why (null_text, blank_text, bad_label), so a data team can see what the
    acceptance rules remove from each original split."""
    reviews = read_table(spark, tables_dir, "reviews")
    _, rejects = C.load_review_corpus(reviews)
    return rejects.join(reviews.select("review_id", "split"), on="review_id").select("review_id", "split", "reason")


QUESTION_MIN_FREQ = 2


def question_vocab_coverage(spark: SparkSession, tables_dir: str, min_freq: int = QUESTION_MIN_FREQ) -> DataFrame:
    """(split, documents, tokens, unknown, unknown_share) for the question
    corpus under a vocabulary of its train split's basic tokens seen at least
    ``min_freq`` times: how much of held-out text the vocabulary misses."""
    rows = question_corpus(spark, tables_dir).select(
        F.col("question_id"), "split", basic_tokens(F.col("text")).alias("tokens"))
    vocab = stage(V.build_vocab(V.token_frequencies(rows.where(F.col("split") == "train")), min_freq=min_freq),
                  "question_vocab")
    return V.vocab_coverage(rows, vocab, key="question_id").select(
        "split", "documents", "tokens", "unknown", "unknown_share")
