"""Idempotent micro-batch sinks and the keyed merge of prediction records.

``write_batch`` stores each micro-batch under its batch id, replacing that
folder if the batch is retried after a failure, so a restarted query never
double counts. ``read_latest`` resolves the table: for each key the row of the
highest batch id (merge on read)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``<path>/batch=<id>``, replacing a retried batch."""
    (df.withColumn("batch", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch long")
    return reader.parquet(path)


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """For each key, the row written by the highest batch id."""
    rows = read_batches(spark, path, schema)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def file_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """A file stream over a folder, a glob, or a single file (given as a glob
    that matches only it)."""
    src = path.rstrip("/")
    if "*" not in src and "[" not in src:
        src = src[:-1] + "[" + src[-1] + "]"
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(src)


def merge_by_key(updates: DataFrame, target: str, key: str, partition_col: str, staging_root: str) -> None:
    """Upsert ``updates`` into the Parquet table at ``target``, partitioned by
    ``partition_col``: rows of the touched partitions are combined with the
    new rows, one row kept per key (new rows win), and only those partitions
    are replaced. The merged partitions are staged first, since a table
    cannot be overwritten while it is read. Rerunning with the same input
    leaves the table unchanged."""
    spark = updates.sparkSession
    stage_path = f"{staging_root.rstrip('/')}/merge-{uuid.uuid4().hex}"
    fresh = updates.withColumn("_new", F.lit(1))
    try:
        old = spark.read.parquet(target)
        touched = fresh.select(partition_col).distinct()
        old = old.join(F.broadcast(touched), on=partition_col, how="left_semi").withColumn("_new", F.lit(0))
        combined = fresh.unionByName(old)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        combined = fresh
    w = Window.partitionBy(key).orderBy(F.desc("_new"))
    merged = combined.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "_new")
    merged.write.mode("overwrite").parquet(stage_path)
    (spark.read.parquet(stage_path).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(target))
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(stage_path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
