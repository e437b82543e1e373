"""What changed between two versions of a dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.plans.monitoring import CUTOVER
from sparktext.session import read_table

#: Groups of keys whose digests are compared before any rows are.
GROUPS = 1 << 16


def _grouped(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    return rows.select(F.pmod(F.xxhash64(key), F.lit(GROUPS)).alias("group"), F.col(key).alias("key"),
                       F.struct(*columns).alias("values"))


def _digests(rows: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """One number per group, which doesn't depend on the order of its rows."""
    # A null leaves a hash as it is, so the hash also covers which values are null.
    values = [F.col(f"values.{column}") for column in columns]
    whole = F.xxhash64("key", *values, *(value.isNull() for value in values))
    return rows.groupBy("group").agg(F.sum(whole.cast("decimal(38, 0)")).alias(name))


def table_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, change, changed_columns, then old_ and new_ of each column) of every row that differs.

    ``change`` is added, removed or changed. Both tables have each key once. The keys
    fall into groups, and only rows of groups with different digests are
    joined, so a small change costs two scans and hardly a shuffle. Two different groups look
    alike once in 2^64 cases."""
    before, after = _grouped(old, key, columns), _grouped(new, key, columns)
    differing = _digests(before, columns, "was").join(_digests(after, columns, "is"), "group", "full").where(
        ~F.col("was").eqNullSafe(F.col("is"))).select("group")
    before, after = (rows.join(F.broadcast(differing), "group", "left_semi").drop("group")
                     for rows in (before, after))  # at most GROUPS numbers
    both = before.alias("o").join(after.alias("n"), F.col("o.key").eqNullSafe(F.col("n.key")), "full")
    removed, added = F.col("n.values").isNull(), F.col("o.values").isNull()
    names = F.filter(F.array(*(F.when(~F.col(f"o.values.{c}").eqNullSafe(F.col(f"n.values.{c}")), c) for c in columns)),
                     lambda name: name.isNotNull())
    change = F.when(removed, "removed").when(added, "added").otherwise("changed")
    sides = [F.col(f"{side}.values.{c}").alias(f"{name}_{c}") for c in columns for side, name in (("o", "old"), ("n", "new"))]
    return both.select(
        F.coalesce("o.key", "n.key").alias(key), change.alias("change"),
        F.when(removed | added, F.array().cast("array<string>")).otherwise(names).alias("changed_columns"), *sides).where(
        "change <> 'changed' or size(changed_columns) > 0")


def label_version(feedback: DataFrame) -> DataFrame:
    """(request_id, true_class, source) of the last label of each request; withdrawn labels are left out."""
    last = F.max_by(F.struct("true_class", "source"), F.struct("labelled_at", "feedback_id"))
    return feedback.groupBy("request_id").agg(last.alias("last")).select("request_id", "last.*").where(
        "true_class is not null")


def dataset_changes(spark: SparkSession, tables_dir: str, since: str = CUTOVER) -> DataFrame:
    """The labelled requests that differ between ``since`` and now."""
    feedback = read_table(spark, tables_dir, "feedback_labels")
    old = feedback.where(F.col("labelled_at") < F.lit(since).cast("timestamp"))
    return table_changes(label_version(old), label_version(feedback), "request_id", ["true_class", "source"])


DATASET_CHANGES_SQL = """
WITH new AS (
  SELECT request_id, true_class, source FROM feedback_labels
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY labelled_at DESC, feedback_id DESC) = 1),
old AS (
  SELECT request_id, true_class, source FROM feedback_labels WHERE labelled_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY labelled_at DESC, feedback_id DESC) = 1),
o AS (SELECT * FROM old WHERE true_class IS NOT NULL),
n AS (SELECT * FROM new WHERE true_class IS NOT NULL)
SELECT coalesce(o.request_id, n.request_id) AS request_id,
       CASE WHEN n.request_id IS NULL THEN 'removed' WHEN o.request_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN n.request_id IS NULL OR o.request_id IS NULL THEN []
            ELSE list_filter([CASE WHEN o.true_class IS DISTINCT FROM n.true_class THEN 'true_class' END,
                              CASE WHEN o.source IS DISTINCT FROM n.source THEN 'source' END], lambda x: x IS NOT NULL)
       END AS changed_columns,
       o.true_class AS old_true_class, n.true_class AS new_true_class, o.source AS old_source, n.source AS new_source
FROM o FULL JOIN n ON o.request_id = n.request_id
WHERE o.request_id IS NULL OR n.request_id IS NULL OR o.true_class IS DISTINCT FROM n.true_class
      OR o.source IS DISTINCT FROM n.source
"""
