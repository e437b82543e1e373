"""Session helpers: a local session for tests and timing, table loading, and
the shared folder used for checkpoints and staging."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "sparktext") -> SparkSession:
    """A local-mode session with the settings the library assumes: UTC time,
    adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage output use it; nothing falls back to a
    machine-local folder."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> str:
    """Use ``path`` for checkpoints only when the session names none."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    os.makedirs(path, exist_ok=True)
    spark.sparkContext.setCheckpointDir(path)
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's default parallelism when a scan yields
    fewer partitions, as a file stored in one row group does, so heavy
    per-row work uses every core. A table that already scans in that many
    partitions passes through with no shuffle. Use it only before work that
    outweighs the extra exchange, such as regular-expression masking of long
    texts; for light per-row work the exchange costs more than it saves."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the shared folder."""
    import uuid
    return f"{shared_dir(spark).rstrip('/')}/sparktext-runs/{name}-{uuid.uuid4().hex}"
