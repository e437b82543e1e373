"""Written intermediate tables in the shared folder.

Writing a fitted table (a vocabulary, a label table, weights) and reading it
back cuts lineage, survives lost executors, and gives the planner the table's
real file size, so a join broadcasts it only when it is small enough
(``spark.sql.autoBroadcastJoinThreshold``) and sort-merge joins it otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sparktext.session import shared_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``<spark.checkpoint.dir>/sparktext-staging`` and read it back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/sparktext-staging/{name}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
