"""Replay of stored tables as file streams, in order of arrival.

A file stream takes files by their modification time, which copies and hash
partitions don't keep in step with the rows. Once a watermark has passed, rows
that come out of order are lost. Large tables are therefore cut into slices of
arrival time, and a slice is written to the stream's folder only when the
query has finished the one before it. A slice is one micro-batch."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sparktext.streaming import sinks

#: Rows of all tables together that one micro-batch takes.
SLICE_ROWS = 10_000_000


def _micros(arrival: list[str]) -> Column:
    return F.unix_micros(F.coalesce(*arrival))


def replay(spark: SparkSession, area: str, tables: dict[str, list[str]],
           slice_rows: int | None = None) -> tuple[list[DataFrame], Iterator[int]]:
    """A stream for each table path, and the steps in which their rows arrive.

    ``tables`` names the columns of arrival time, the first one filled counts.
    Run the query to the end of its input once per step: taking a step writes
    the rows of its slice. All tables share the limits of the slices, so none
    runs ahead of the others. Small tables arrive in one step, from where they are."""
    stored = {path: spark.read.parquet(path) for path in tables}
    times = None
    for path, arrival in tables.items():
        time = stored[path].select(_micros(arrival).alias("time"))
        times = time if times is None else times.unionByName(time)
    slices = math.ceil(times.count() / (slice_rows or SLICE_ROWS))
    if slices <= 1:
        return [sinks.file_stream(spark, path, rows.schema) for path, rows in stored.items()], iter([0])
    limits = times.agg(F.percentile_approx("time", [i / slices for i in range(1, slices)])).first()[0]

    cut, streams = [], []
    for number, (path, arrival) in enumerate(tables.items()):
        rows, time = stored[path], _micros(arrival)
        before = F.filter(F.array(*map(F.lit, limits)), lambda limit: limit <= time)
        (rows.withColumn("arrival_slice", F.size(before)).repartitionByRange(time)
         .write.partitionBy("arrival_slice").parquet(f"{area}/slices-{number}"))
        kept = StructType([*rows.schema.fields, StructField("arrival_slice", IntegerType())])
        cut.append(spark.read.schema(kept).parquet(f"{area}/slices-{number}"))
        streams.append(sinks.file_stream(spark, f"{area}/arrived-{number}", rows.schema))

    def steps() -> Iterator[int]:
        for step in range(slices):
            for number, rows in enumerate(cut):
                rows.where(F.col("arrival_slice") == step).drop("arrival_slice") \
                    .write.mode("append").parquet(f"{area}/arrived-{number}")
            yield step
    return streams, steps()
