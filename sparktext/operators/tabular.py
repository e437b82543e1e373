"""Tabular profiling and preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Timestamps are written in full; by default, JSON cuts them to milliseconds.
MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def fingerprint(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, rows, fingerprint): an order-independent hash of the
    multiset of rows. Each row is hashed from its JSON form (a null field is
    absent, an empty string is present), and two 60-bit slices of the hashes
    are summed exactly, so reordering or repartitioning keeps the value while
    any change, addition, removal or repeat of a row alters it."""
    row_hash = F.md5(F.to_json(F.struct(*[F.col(c) for c in df.columns]), MICROSECONDS))
    hi = F.conv(F.substring(row_hash, 1, 15), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(row_hash, 16, 15), 16, 10).cast("decimal(38,0)")
    agg = df.select(hi.alias("_hi"), lo.alias("_lo")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_hi").alias("_shi"), F.sum("_lo").alias("_slo"))
    return agg.select(
        F.lit(table_name).alias("table_name"), "rows",
        F.sha2(F.concat_ws(":", F.col("rows").cast("string"),
                           F.coalesce(F.col("_shi").cast("string"), F.lit("0")),
                           F.coalesce(F.col("_slo").cast("string"), F.lit("0"))), 256).alias("fingerprint"))
