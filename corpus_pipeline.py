"""Training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with their columns; the last adds their shard. ``run`` writes every stage's
result to the shared folder and reads it again for the next, so a lost executor
costs part of one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.llm import decontamination, mixing, placement, quality, simhash
from sparktext.llm.queries import SHARDS
from sparktext.llm.text import word_count
from sparktext.session import read_table, run_folder
from sparktext.sources.staging import stage


def _identified(docs: DataFrame) -> DataFrame:
    """(row struct, id long, text): documents by what they hold, so that null or repeated doc_ids do no harm."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("id"), "text")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines of navigation, punctuation and boilerplate, and documents that the rules reject."""
    judged = quality.assess(docs.select(F.struct("*").alias("row"), "text"), "row", "text").where("kept")
    changed = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    return judged.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id."""
    keyed = _identified(docs)
    ranked = keyed.select(F.struct("row.doc_id", "id").alias("key"), "text")
    found = simhash.near_duplicates(ranked, "key", "text")
    first = found.where(F.col("key") == F.col("component_id")).select(F.col("key.id").alias("id")).distinct()
    return keyed.select("row", "id").join(first, "id", "left_semi").dropDuplicates(["id"]).select("row.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold most of a benchmark item."""
    keyed = _identified(docs)
    leaks = decontamination.find_leaks(keyed, "id", "text", read_table(spark, tables_dir, "benchmark"), "item_id", "text")
    return keyed.select("row", "id").join(leaks.select("id").distinct(), "id", "left_anti").select("row.*")


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its share of the words."""
    sized = stage(docs.select("source", word_count(F.col("text")).alias("size"),
                              mixing.document_hash(F.col("doc_id")).alias("hash")), "mix-sizes")
    return mixing.repeat_rows(docs, "doc_id", "source", mixing.fit_mix(sized))


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the training shard of each document."""
    return placement.place(docs, "doc_id", SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, apply) in enumerate(STAGES):
        path = f"{folder}/{number}"
        apply(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
