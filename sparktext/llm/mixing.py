"""Mixing sources to target weights by hash thresholds.

A source that should give more words than it has is taken whole once or more
often; what remains of its target is met by the documents whose hash lies
under a threshold. The threshold comes from a histogram of words by source and
hash bucket: the bucket in which the running sum crosses the budget is cut into
finer buckets, and only that one, until it holds a single hash. No documents
are sorted, and the choice doesn't depend on partitioning or reruns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktext.operators.ordering import global_rank, running_sums
from sparktext.sources.staging import stage

#: Bits of the document hash, and how many of them each histogram resolves.
HASH_BITS, LEVEL_BITS = 60, 12


def document_hash(key: Column) -> Column:
    """A uniform hash of the key in ``HASH_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit("mix")), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` of all words by weight. A target stops at ``max_epochs``
    times its source's size and the others share the excess by weight. That
    level is the largest of (budget left - caps before) / (weights left) over
    the sources ordered by cap per weight, so running sums give it."""
    ranked = global_rank(sizes.withColumn("_null", F.col("source").isNull()), ["_null", "source"], name="_at")
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("_at", F.lit(len(weights))).cast("int"))
    capped = ranked.select("source", "source_size", "_at", turn.alias("_w"),
                           (F.col("source_size") * F.lit(float(max_epochs))).alias("_cap"))
    summed = running_sums(capped.withColumn("_ratio", F.col("_cap") / F.col("_w")), ["_ratio", "_at"], ["_cap", "_w"])
    whole = capped.agg(F.sum("source_size").alias("_all"), F.sum("_w").alias("_weights"))
    level = summed.crossJoin(F.broadcast(whole)).agg(F.max(
        (F.least(F.lit(total_share), F.lit(float(max_epochs))) * F.col("_all") - (F.col("cum__cap") - F.col("_cap")))
        / (F.col("_weights") - (F.col("cum__w") - F.col("_w")))).alias("_level"))
    return capped.crossJoin(F.broadcast(level)).select(
        "source", "source_size", F.least("_cap", F.col("_level") * F.col("_w")).alias("target"))


def mix_thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, epochs, threshold) for ``rows`` (source, size, hash).

    A document is taken ``epochs`` times, and once more if its hash is below
    ``threshold``. The words taken miss the target by half of the boundary
    document at most (documents with equal keys count as one)."""
    empty = F.col("source_size") == 0
    plan = targets.withColumn("epochs", F.when(empty, 0).otherwise(F.floor(F.col("target") / F.col("source_size")))) \
        .withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size"))
    edge = plan.select(F.col("source").alias("_source"), "left")
    inside = rows
    found = None
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = inside.withColumn("bucket", F.shiftright("hash", shift))
        histogram = inside.groupBy("source", "bucket").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        running = Window.partitionBy("source").orderBy("bucket")
        crossed = histogram.withColumn("sum", F.sum("size").over(running)) \
            .join(edge, F.expr("source <=> _source")) \
            .where((F.col("sum") > F.col("left")) & (F.col("sum") - F.col("size") <= F.col("left")) & (F.col("size") > 0))
        crossed = stage(crossed.select(
            "source", "bucket", "n", (F.col("left") - F.col("sum") + F.col("size")).alias("rest"),
            "size"), "mix-boundary")
        # The document at the boundary is taken if that comes nearer to the target.
        taken = F.when((F.col("n") == 1) | F.lit(shift == 0),
                       (F.col("size") - F.col("rest") < F.col("rest")).cast("long")).otherwise(0)
        level = crossed.select("source", F.shiftleft(F.col("bucket") + taken, shift).alias("threshold"),
                               ((F.col("n") == 1) | F.lit(shift == 0)).alias("done"))
        done = level.where("done").select("source", "threshold")
        found = done if found is None else found.unionByName(done)
        open_ = crossed.where("n > 1")
        if shift == 0 or open_.isEmpty():
            break
        edge = open_.select(F.col("source").alias("_source"), F.col("rest").alias("left"))
        cut = open_.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"))
        inside = inside.join(cut, F.expr("source <=> _source AND bucket = _bucket"), "left_semi")
    return plan.alias("p").join(found.alias("f"), F.expr("p.source <=> f.source"), "left").select(
        "p.source", "source_size", "target", F.col("epochs").cast("long").alias("epochs"),
        F.coalesce("threshold", F.lit(0)).alias("threshold"))


def fit_mix(rows: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
            max_epochs: float = 2.0) -> DataFrame:
    """The stored thresholds of ``rows`` (source, size, hash), one row per source."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(sizes, weights, total_share, max_epochs), "mix-targets")
    return stage(mix_thresholds(rows, targets), "mix-thresholds")


def with_copies(rows: DataFrame, key: str, source: str, mix: DataFrame) -> DataFrame:
    """(row struct, source_size, target, copies): how often the mix takes each row.

    Spark broadcasts the table of sources if it is small, and else splits the
    partitions of a source with many rows."""
    keyed = rows.select(F.struct("*").alias("row"), F.col(source).alias("_source"),
                        document_hash(F.col(key)).alias("_hash"))
    return keyed.join(mix, F.expr("_source <=> source"), "left").select(
        "row", "source_size", "target",
        (F.col("epochs") + (F.col("_hash") < F.col("threshold")).cast("long")).alias("copies"))


def repeat_rows(rows: DataFrame, key: str, source: str, mix: DataFrame) -> DataFrame:
    """The mixed rows themselves: each repeated as often as the mix takes it, or left out."""
    taken = with_copies(rows, key, source, mix).where("copies > 0")
    repeated = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
    return repeated.select("row.*")
