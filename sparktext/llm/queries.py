"""The jobs over the tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.llm import (archives, decontamination, language, line_index, minhash, mixing, phrases, placement, quality,
                            secret_scan, simhash, substrings)
from sparktext.llm.text import word_count
from sparktext.session import read_table, run_folder
from sparktext.sources.staging import stage

#: Names of the training shards that documents are placed on.
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality.assess(read_table(spark, tables_dir, "documents"), "doc_id", "text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_failed_lines", "lost_chars")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    documents = read_table(spark, tables_dir, "documents")
    sized = stage(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    mix = mixing.fit_mix(sized.select("source", "size", mixing.document_hash(F.col("doc_id")).alias("hash")))
    return mixing.with_copies(sized, "doc_id", "source", mix).select(
        "row.doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("copies")).alias("taken"),
        "copies")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shard of every document."""
    return placement.place(read_table(spark, tables_dir, "documents").select("doc_id"), "doc_id", SHARDS)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest document it is a near copy of."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document are shared by ten or more, and a digest of the others."""
    cleaned = line_index.drop_shared_lines(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, access keys, long hexadecimal strings and other secrets."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    base = ("assign", "access", "hex")
    counts = [secret_scan.count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(secret_scan.span_list(F.col("secrets"), base), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every page in web archives and return what they hold, read back and validated.

    Pages without an id come back without one."""
    folder = run_folder(spark, "archives")
    archives.write_archives(read_table(spark, tables_dir, "pages"), "page_id", "url", "html", folder)
    return archives.read_archives(spark, folder).select(
        F.col("record_key").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"), "problem")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold most of a benchmark item, with the item and its covered share."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), "doc_id", "text",
                                      read_table(spark, tables_dir, "benchmark"), "item_id", "text")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, by its text, declared language, address and host."""
    model = language.fit(read_table(spark, tables_dir, "documents"), "doc_id", "text", "lang")
    return language.identify(read_table(spark, tables_dir, "pages"), "page_id", "url", "html", model)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that earlier documents hold."""
    kept = substrings.drop_repeats(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest document that each one shares most of its three-word runs with; it alone is kept."""
    found = minhash.near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text", shingle=3, percent=85)
    return found.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"), "text", "lang")
