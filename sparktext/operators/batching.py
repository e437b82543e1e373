"""Batch assignment and collation: seeded shuffles, sorted and length-bucketed
batches, padded id rows. Positions come from ``global_rank``, so results do
not depend on partitioning and no step gathers a split into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktext.functions.hashing import unit_hash
from sparktext.operators.ordering import global_rank


def assign_batches(df: DataFrame, order: Sequence[Column | str], batch_size: int,
                   group: Sequence[str] = ()) -> DataFrame:
    """Add batch_id (position div batch_size) and pos_in_batch (position mod
    batch_size) under ``order`` within ``group``; only the last batch may be short."""
    ranked = global_rank(df, order, group=group, name="_p")
    return ranked.withColumn("batch_id", (F.col("_p") / batch_size).cast("long")).withColumn(
        "pos_in_batch", (F.col("_p") % batch_size).cast("int")).drop("_p")


def shuffle_batches(df: DataFrame, key: str, batch_size: int, seed: int, epochs: Sequence[int]) -> DataFrame:
    """(epoch, key, batch_id, pos_in_batch): each epoch orders rows by
    u(seed:epoch:key), ties by key, so the order changes every epoch and is
    the same on any cluster."""
    spark = df.sparkSession
    ep = spark.createDataFrame([(int(e),) for e in epochs], "epoch int")
    rows = df.select(key).crossJoin(F.broadcast(ep)).withColumn(
        "_u", unit_hash(F.lit(f"{seed}:"), F.col("epoch"), F.lit(":"), F.col(key)))
    out = assign_batches(rows, ["_u", key], batch_size, group=["epoch"])
    return out.select("epoch", key, "batch_id", "pos_in_batch")


def bucket_batches(df: DataFrame, key: str, length_col: str, batch_size: int,
                   group: Sequence[str] = ("split",)) -> DataFrame:
    """Batches of similar length: rows ordered by length then key; inside a
    batch, pos_in_batch orders by length descending then key. A batch holds at
    most ``batch_size`` rows, so the per-batch window is small."""
    group = list(group)
    out = assign_batches(df, [length_col, key], batch_size, group=group)
    w = Window.partitionBy(*group, "batch_id").orderBy(F.desc(length_col), F.col(key))
    return out.withColumn("pos_in_batch", (F.row_number().over(w) - 1).cast("int"))


def pad_collate(batched: DataFrame, ids_col: str = "ids", pad_id: int = 1,
                group: Sequence[str] = ("split",), label_col: str = "label",
                length_col: str = "length") -> DataFrame:
    """(group..., batch_id, ids array<array<int>>, labels, lengths): one row per
    batch, rows in pos_in_batch order, each right-padded to the batch's
    longest ids."""
    group = list(group)
    agg = batched.groupBy(*group, "batch_id").agg(
        F.array_sort(F.collect_list(F.struct("pos_in_batch", F.col(ids_col).alias("_ids"),
                                             F.col(label_col).alias("_l"), F.col(length_col).alias("_n")))).alias("_r"),
        F.max(F.size(ids_col)).alias("_w"))
    padded = F.transform("_r", lambda r: F.concat(r["_ids"], F.array_repeat(F.lit(pad_id), F.col("_w") - F.size(r["_ids"]))))
    return agg.select(*group, "batch_id", padded.alias("ids"),
                      F.transform("_r", lambda r: r["_l"]).alias("labels"),
                      F.transform("_r", lambda r: r["_n"]).alias("lengths"))
