"""Near duplicates by the overlap of their sets of shingles, found through MinHash signatures.

A signature has 40 symbols of 16 bits. Two sets agree in each symbol with a
probability that equals their similarity. The symbols form eight chunks of five, and a
chunk may differ in one symbol: it is indexed five times, each time without another
symbol. So all pairs are found whose signatures differ in at most 15 symbols, and
most of those beyond. For sets with 85% in common, one pair in two million is missed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktext.llm.components import components
from sparktext.llm.rolling import mix
from sparktext.llm.simhash import shingle_hashes
from sparktext.llm.text import slices
from sparktext.sources.staging import stage

CHUNKS, WIDTH = 8, 5
SEEDS = np.random.default_rng(42).integers(1 << 63, size=CHUNKS * WIDTH).astype(np.uint64)
#: Of the symbols' last bits, as many differ by chance with 3 in 10 million pairs of sets with 85% in common.
MOST_BITS = 13
BLOCK_BYTES = 2 << 20
#: Short hashes of texts. A table of them has at most so many rows, which bounds what is broadcast.
SLOTS = 1 << 20


def _sets(texts: list[bytes], shingle: int) -> list[np.ndarray]:
    return [np.unique(np.fromiter(shingle_hashes(text, shingle), np.uint64)) for text in texts]


def _node(found: np.ndarray) -> int | None:
    """What stands for a set of shingles: a 64-bit hash of it, or nothing for an empty one."""
    return int(np.uint64(xxhash.xxh64_intdigest(found.tobytes())).view(np.int64)) if len(found) else None


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The symbols of each set that isn't empty, one column each: hashes of its smallest elements in 40 orders."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    elements = np.concatenate(sets)
    smallest = np.stack([np.minimum.reduceat(mix(elements ^ seed), starts) for seed in SEEDS])
    return mix(smallest) >> np.uint64(48)


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """For each column the keys of its chunks, each without one of its symbols."""
    keys = []
    for chunk in symbols.reshape(CHUNKS, WIDTH, -1):
        for left_out in range(WIDTH):
            key = np.full(chunk.shape[1], len(keys), np.uint64)
            for place in set(range(WIDTH)) - {left_out}:
                key = mix(key ^ chunk[place]) * np.uint64(0x100000001B3)
            keys.append(key)
    return np.stack(keys)


def _marks(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2, BLOCK_BYTES):
            sets = _sets(part.column(2).to_pylist(), shingle)
            full = [found for found in sets if len(found)]
            keys, bits = [None] * len(sets), [None] * len(sets)
            if full:
                symbols = signatures(full)
                places = np.arange(len(symbols), dtype=np.uint64)[:, None]
                last_bits = ((symbols & np.uint64(1)) << places).sum(axis=0, dtype=np.uint64).tolist()
                rows = iter(zip(index_keys(symbols).T.view(np.int64), last_bits))
                for i, found in enumerate(sets):
                    if len(found):
                        keys[i], bits[i] = next(rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(map(len, sets), pa.int64()),
                 pa.array(map(_node, sets), pa.int64()), pa.array(bits, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["key", "source", "n_shingles", "node", "bits", "keys"])
    return run


def _read_sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0, BLOCK_BYTES):
            sets = _sets(part.column(0).to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_node, sets), pa.int64()), pa.array([s.view(np.int64) for s in sets],
                                                                  pa.list_(pa.int64()))], ["node", "shingles"])
    return run


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and last bits allow that two sets are similar."""
    sizes = [F.col(f"{side}.n_shingles") for side in (a, b)]
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & (F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits"))) <= MOST_BITS))


def _sets_of(nodes: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """(node, shingles) of the given nodes, read again from one text each.

    Texts are first compared by short hashes, so that most others aren't shuffled."""
    sources = stage(classes.join(nodes, "node", "left_semi").select("source"), "candidate-texts")
    slot = F.pmod("source", F.lit(SLOTS))
    slots = F.broadcast(sources.select(slot.alias("slot")).distinct())
    likely = texts.join(slots, slot == F.col("slot"), "left_semi")
    whole = likely.join(sources, "source", "left_semi").groupBy("source").agg(F.first("text").alias("text"))
    return stage(whole.select("text").mapInArrow(_read_sets(shingle), "node long, shingles array<long>"),
                 "shingle-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    both = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b")
    shared = F.size(F.array_intersect("one", "other"))
    return both.where(100 * shared >= percent * (F.size("one") + F.size("other") - shared)).select("a", "b")


def _pairs_with_rare_shingles(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """The pairs of different components whose sets may be similar by where their first common shingle stands.

    Each set is ordered from its rarest shingle on. What similar sets have in common
    begins early in both, and is as long as the rest after it at most."""
    entries = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counted = entries.withColumn("owners", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
    placed = counted.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("owners", "shingle")))
    early = stage(placed.where((F.col("owners") > 1) & (100 * (F.col("place") - 1) <= (100 - percent) * F.col("size")))
                  .join(components, "node").select("shingle", "node", "component", "size", "place"), "rare-shingles")
    common = 1 + F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    return early.alias("x").join(early.alias("y"), F.expr(
        "x.shingle = y.shingle and x.node < y.node and x.component <> y.component")
        & ((100 + percent) * common >= percent * (F.col("x.size") + F.col("y.size")))).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def similar_sets(classes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(node, component) of all sets with a similar one.

    First, sets under one key are compared with a neighbour, in five random orders.
    That connects most of a large group of near copies without forming its pairs.
    Then every set that has a likely partner in another component, under any key, is
    compared with those that share a rare shingle, so no link is missed."""
    under = Window.partitionBy("key")
    entries = classes.select("node", "n_shingles", "bits", F.posexplode("keys").alias("place", "key"))
    entries = stage(entries.withColumn("owners", F.count(F.lit(1)).over(under)).where("owners > 1").drop("owners"),
                    "shared-keys")
    order = Window.partitionBy("key").orderBy(F.xxhash64("node", F.col("place") % WIDTH), "node")
    row = F.struct("node", "n_shingles", "bits")
    neighbours = entries.select(row.alias("x"), F.lag(row).over(order).alias("y")).where(_may_link("x", "y", percent))
    near = stage(neighbours.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
                 .distinct(), "similar-neighbours")
    partnered = stage(entries.alias("x").join(
        entries.alias("y"), F.expr("x.key = y.key and x.node <> y.node") & _may_link("x", "y", percent), "left_semi")
        .select("node").distinct(), "sets-with-likely-partners")
    sets = _sets_of(partnered, classes, texts, shingle)
    links = stage(_confirmed(near, sets, percent), "similar-pairs")
    joined = stage(components(links), "joined-neighbours")
    named = entries.join(partnered, "node", "left_semi").join(joined, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    apart = stage(named.withColumn("least", F.min("component").over(under))
                  .withColumn("most", F.max("component").over(under)).where("least <> most")
                  .select("key", "node", "component", "n_shingles", "bits"), "sets-apart")
    likely = apart.alias("x").join(apart.alias("y"), F.expr("x.key = y.key and x.component <> y.component")
                                   & _may_link("x", "y", percent), "left_semi")
    likely = stage(likely.select("node", "component").distinct(), "sets-with-partners-apart")
    rare = _pairs_with_rare_shingles(sets.join(likely, "node", "left_semi"), likely, percent)
    return components(links.union(_confirmed(rare, sets, percent)))


def near_duplicates(rows: DataFrame, key: str, text: str, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id): the smallest key that is reachable over similar texts.

    Two texts are similar if their sets of ``shingle``-word runs have ``percent`` of their union in common.
    A shorter text has one run, all its words. Null and empty texts are similar to
    none. Rows with equal keys keep one row each. Null keys are never a
    component's smallest, unless it has no others."""
    texts = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    texts = texts.select("key", F.xxhash64("text").alias("source"), "text")
    kind = texts.schema["key"].dataType.simpleString()
    marked = stage(texts.mapInArrow(_marks(shingle), f"key {kind}, source long, n_shingles long, node long, "
                                                     "bits long, keys array<long>"), "shingle-signatures")
    classes = stage(marked.where("node is not null").groupBy("node").agg(
        F.min("key").alias("least"), *(F.first(c).alias(c) for c in ("source", "n_shingles", "bits", "keys"))),
        "distinct-shingle-sets")
    linked = stage(similar_sets(classes, texts.select("source", "text"), shingle, percent), "similar-sets")
    named = classes.join(linked, "node", "left").select(
        "node", "least", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(named.join(smallest, "component").select("node", "component_id"), "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("node").isNull(), F.col("key")).otherwise(
            F.col("component_id")).alias("component_id"))
