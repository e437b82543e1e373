"""Placement of rows on training shards through a permutation-filled table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming its next free slot, until the table
is full. Slots are thus spread evenly (their numbers differ by one at most),
and adding or removing a shard moves few rows besides those it gains or loses.
A row's slot is a hash of its key, so placement needs one lookup and no sort,
count or shuffle, and a key with many rows needs no special care."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table, a prime; its size bounds what is broadcast.
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it.

    ``size`` must be a prime, so that every preference order visits all slots,
    and at least the number of shards. Shard names must differ."""
    if not _is_prime(size):
        raise ValueError(f"the table size must be a prime, not {size}")
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("between one shard and one per slot are needed, with different names")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        steps.append((int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1))
    at = [offset for offset, _ in steps]
    table, free = [-1] * size, size
    while free:
        for shard, (_, skip) in enumerate(steps):
            slot = at[shard]
            while table[slot] >= 0:
                slot = (slot + skip) % size
            table[slot] = shard
            at[shard] = (slot + skip) % size
            free -= 1
            if not free:
                break
    return table


def slot_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows (slot int, shard string)."""
    claimed = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(claimed).alias("slot", "_shard")).select(
        "slot", F.get(names, F.col("_shard").cast("int")).alias("shard"))


def place(rows: DataFrame, key: str, shards: Sequence[str], name: str = "shard",
          size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with the column ``name``: the shard of each row.

    Rows with equal keys share a shard, null keys too. Other columns are kept
    as they are; one that is already called ``name`` is replaced."""
    slots = slot_table(rows.sparkSession, shards, size)
    keyed = rows.select(F.struct("*").alias("row"),
                        F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int").alias("slot"))
    placed = keyed.join(F.broadcast(slots), "slot")
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c != name]
    return placed.select(*kept, F.col("shard").alias(name))
