"""Exact global positions and running sums without a single-partition window.

``Window.orderBy`` without ``partitionBy`` moves every row into one task. Here
the rows are range-partitioned on the full sort key (Spark samples the key to
balance the ranges, and the key is unique, so no range is hot), numbered inside
each range partition, and shifted by the row counts of the earlier ranges. The
count table has one row per (range, group): tiny, whatever the data size.

The range-partitioned rows are checkpointed (a reliable checkpoint in
``spark.checkpoint.dir``) before they are counted and numbered: range bounds
come from sampling, so two evaluations of the same plan could draw different
bounds, and the counts must describe exactly the rows being numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_count(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = (),
                name: str = "position", num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the zero-based position of each row within its ``group``
    under ``order``. ``order`` must be a total order (end it with a key)."""
    group = list(group)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    keys = [F.col(g) for g in group] + order
    n = _range_count(df, num_ranges)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.col("_range").cast("long") * F.lit(1 << 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_range", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(offsets.select("_range", *group, "_offset", "_first"),
                         on=["_range", *group], how="inner")
    return joined.withColumn(
        name, F.col("_offset") + F.col("_local") - F.col("_first")
    ).drop("_range", "_local", "_offset", "_first")


def dense_ids(df: DataFrame, order: Sequence[Column | str], start: int = 0,
              name: str = "id") -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` (int)."""
    ranked = global_rank(df, order, name="_pos")
    return ranked.withColumn(name, (F.col("_pos") + F.lit(start)).cast("int")).drop("_pos")


def running_sums(df: DataFrame, order: Sequence[Column | str], sums: Sequence[str],
                 group: Sequence[str] = (), prefix: str = "cum_",
                 num_ranges: int | None = None) -> DataFrame:
    """Add ``<prefix><col>``: the inclusive running sum of each column in
    ``sums`` within ``group`` under ``order`` (a total order).

    Rows are range-partitioned on (group, order); each range is summed on its
    own (a window over one range, which is bounded however hot a group is),
    and shifted by the totals of the earlier ranges of the same group."""
    group = list(group)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    n = _range_count(df, num_ranges)
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group], *order).withColumn(
        "_range", F.spark_partition_id()).checkpoint(eager=True)
    inside = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(inside).alias(f"_l_{c}") for c in sums])
    totals = local.groupBy("_range", *group).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *group, *[
        F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums])
    joined = local.join(offsets, on=["_range", *group], how="inner")
    out = joined.select("*", *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{prefix}{c}") for c in sums])
    return out.drop("_range", *[f"_l_{c}" for c in sums], *[f"_o_{c}" for c in sums])


def exact_percentiles(df: DataFrame, value: str, ps: dict[str, float],
                      group: Sequence[str] = ()) -> DataFrame:
    """(group..., n, <name>...): for each named p, the value interpolated
    linearly between zero-based ranks floor(h) and ceil(h), h = p * (n - 1),
    of the group's sorted non-null values.

    Equal values are counted first and the counts summed in order, so neither a
    hot group nor a hot value is gathered into one task."""
    group = list(group)
    counted = df.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    placed = running_sums(counted, ["_v"], ["_c"], group=group, prefix="_to")
    sizes = placed.groupBy(*group).agg(F.sum("_c").alias("n"))
    with_n = placed.join(sizes, on=group, how="inner") if group else placed.crossJoin(sizes)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("_to_c") - F.col("_c")) & (rank < F.col("_to_c")), F.col("_v")))

    picks, results = [], []
    for name, p in ps.items():
        h = F.lit(p) * (F.col("n") - 1)
        picks += [at(F.floor(h)).alias(f"_lo_{name}"), at(F.ceil(h)).alias(f"_hi_{name}")]
        low, high = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        results.append((low + (high - low) * (h - F.floor(h))).alias(name))
    return with_n.groupBy(*group, "n").agg(*picks).select(*group, "n", *results)
