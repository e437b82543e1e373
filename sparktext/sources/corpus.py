"""Labelled corpora: validation, label normalisation, splits and label tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktext.functions.hashing import seeded_unit

_EDGE_SPACE = r"^\s+|\s+$"


def _strip(col):
    return F.regexp_replace(col, _EDGE_SPACE, "")


def review_rows(reviews: DataFrame, seed: int = 1234, train_share: float = 0.75) -> DataFrame:
    """Labelled reviews (train and test splits) with a reject reason, or null
    when the row is accepted. Unlabelled (unsup) rows are left out entirely."""
    labelled = reviews.where(F.col("split").isin("train", "test"))
    label = F.lower(_strip(F.col("label")))
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("text").rlike(r"^\s*$"), F.lit("blank_text"))
        .when(label.isNull() | ~label.isin("pos", "neg"), F.lit("bad_label"))
    )
    split = (
        F.when(F.col("split") == "test", F.lit("test"))
        .when(seeded_unit(seed, "split", F.col("review_id")) < train_share, F.lit("train"))
        .otherwise(F.lit("valid"))
    )
    return labelled.select(
        "review_id",
        split.alias("split"),
        "text",
        F.when(label == "pos", 1).when(label == "neg", 0).cast("int").alias("label"),
        reason.alias("reason"),
    )


def load_review_corpus(reviews: DataFrame, seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """(clean corpus, rejects). Clean: review_id, split (train/valid/test), text
    byte for byte, label 1 = pos, 0 = neg. Rejects: review_id, reason."""
    rows = review_rows(reviews, seed)
    clean = rows.where(F.col("reason").isNull()).drop("reason")
    rejects = rows.where(F.col("reason").isNotNull()).select("review_id", "reason")
    return clean, rejects


def scoring_rows(reviews: DataFrame, seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """Like ``load_review_corpus`` but unlabelled rows are scored too (label
    null): accepted rows need only a non-blank text; labelled rows also a good label."""
    label = F.lower(_strip(F.col("label")))
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("text").rlike(r"^\s*$"), F.lit("blank_text"))
        .when((F.col("split") != "unsup") & (label.isNull() | ~label.isin("pos", "neg")),
              F.lit("bad_label"))
    )
    split = (
        F.when(F.col("split").isin("test", "unsup"), F.col("split"))
        .when(seeded_unit(seed, "split", F.col("review_id")) < 0.75, F.lit("train"))
        .otherwise(F.lit("valid"))
    )
    rows = reviews.select(
        "review_id", split.alias("split"), "text",
        F.when(label == "pos", 1).when(label == "neg", 0).cast("int").alias("label"),
        reason.alias("reason"))
    return (rows.where(F.col("reason").isNull()).drop("reason"),
            rows.where(F.col("reason").isNotNull()).select("review_id", "reason"))


def label_table(df: DataFrame, label_col: str, split_col: str = "split",
                fit_split: str = "train") -> DataFrame:
    """label_id, label_name, count: distinct names of the fitting split numbered
    from 0 by count descending, then name in byte order. One row per label, so
    the window over it is small."""
    counts = (df.where(F.col(split_col) == fit_split).where(F.col(label_col).isNotNull())
              .groupBy(F.col(label_col).alias("label_name")).agg(F.count(F.lit(1)).alias("count")))
    order = Window.orderBy(F.desc("count"), F.col("label_name"))
    return counts.select((F.row_number().over(order) - 1).cast("int").alias("label_id"),
                         "label_name", "count")


def encode_labels(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Add label_id by joining the label table; unknown names give null."""
    return df.join(labels.select(F.col("label_name").alias(label_col), "label_id"),
                   on=label_col, how="left")


def load_question_corpus(questions: DataFrame, level: str = "coarse") -> tuple[DataFrame, DataFrame]:
    """(encoded corpus, label table) with coarse or fine labels as dense ids."""
    if level not in ("coarse", "fine"):
        raise ValueError("level is 'coarse' or 'fine'")
    rows = questions.select("question_id", "split", "text", F.col(level).alias("label_name"))
    labels = label_table(rows, "label_name")
    encoded = encode_labels(rows, labels, "label_name").select(
        "question_id", "split", "text", "label_name", "label_id")
    return encoded, labels


def encode_labels_strict(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Replace label names by ids; a name missing from the label table fails the job."""
    joined = encode_labels(df, labels, label_col)
    return joined.withColumn(
        "label_id",
        F.when(F.col("label_id").isNotNull(), F.col("label_id")).otherwise(
            F.raise_error(F.concat(F.lit("unseen label: "), F.coalesce(F.col(label_col), F.lit("<null>"))))
        ).cast("int"),
    )


def write_partitioned(df: DataFrame, path: str, partition_by: str = "split", fmt: str = "parquet") -> None:
    """Write a table partitioned by ``partition_by``; a rerun replaces it."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_by).format(fmt).save(path))


def write_table(df: DataFrame, path: str) -> None:
    """Write (replace) an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)
