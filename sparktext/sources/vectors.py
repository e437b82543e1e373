"""Pre-trained word vectors: validation, text export and text import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktext.operators.ordering import global_rank


def vector_rows(vectors: DataFrame, dim: int) -> DataFrame:
    """word_id, word, vector, reason (null when kept). Among valid rows with
    the same word only the smallest word_id is kept."""
    v = F.col("vector")
    bad_value = F.exists(v, lambda x: x.isNull() | F.isnan(x))
    reason = (F.when(v.isNull(), "null_vector").when(F.size(v) != dim, "bad_dimension")
              .when(bad_value, "bad_value").when(F.col("word").rlike(r"\s"), "space_in_word"))
    checked = vectors.withColumn("reason", reason)
    first = F.min(F.when(F.col("reason").isNull(), F.col("word_id"))).over(Window.partitionBy("word"))
    return checked.withColumn("reason", F.when(
        F.col("reason").isNull() & (F.col("word_id") != first), F.lit("duplicate_word")).otherwise(F.col("reason")))


def load_word_vectors(vectors: DataFrame, dim: int = 50) -> tuple[DataFrame, DataFrame]:
    """(clean vectors: word_id, word, vector; quarantine: word_id, reason)."""
    rows = vector_rows(vectors, dim)
    return (rows.where(F.col("reason").isNull()).select("word_id", "word", "vector"),
            rows.where(F.col("reason").isNotNull()).select("word_id", "reason"))


def ascii_only(vectors: DataFrame) -> DataFrame:
    """Keep words the text format can hold: ASCII only, no white space."""
    return vectors.where((F.length("word") == F.octet_length("word")) & ~F.col("word").rlike(r"\s"))


def vector_lines(vectors: DataFrame) -> DataFrame:
    """word_id, word, line: the word then its values, single spaces between.
    A float prints with the fewest digits that read back as the same float."""
    values = F.transform("vector", lambda x: x.cast("string"))
    return ascii_only(vectors).select(
        "word_id", "word", F.concat_ws(" ", F.col("word"), F.array_join(values, " ")).alias("line"))


def write_word_vectors(vectors: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the text format in word_id order. By default the file is a folder
    of range-sorted parts whose name order is the word order; ``single_file``
    writes one part, which suits tables that fit one task."""
    lines = vector_lines(vectors)
    if single_file:
        lines.repartition(1).sortWithinPartitions("word_id").select("line").write.mode("overwrite").text(path)
    else:
        lines.orderBy("word_id").select("line").write.mode("overwrite").text(path)


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """word_id (file order from 0), word, vector from the text format."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_f"), F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_m"), F.split("value", " ").alias("_p"))
    ranked = global_rank(raw, ["_f", "_b", "_m"], name="word_id")
    return ranked.select(
        "word_id", F.col("_p")[0].alias("word"),
        F.transform(F.slice("_p", 2, F.size("_p") - 1), lambda x: x.cast("float")).alias("vector"))
