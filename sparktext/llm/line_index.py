"""Removal of lines that many documents share, through an index instead of a join.

The lines' hashes are counted over all documents. Those found in enough of them
get a place in a minimal perfect hash, in shards by hash: each level keeps a
bit for every position that one hash alone claims, and passes the others on.
The rank of a hash's bit is its place in two compact arrays, fingerprints and
counts. Documents are then read once, and every line looks itself up there."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.llm.text import slices
from sparktext.sources.staging import stage

#: Hashes per shard, about 2.5 MB, and bytes of shards that are broadcast at once.
SHARD_KEYS, PASS_BYTES = 200_000, 64 << 20
BLOCK_BYTES = 8 << 20


def line_keys(text: bytes) -> list[bytes]:
    """Each line without ASCII whitespace at its ends and with A-Z lower-cased."""
    return [line.strip().lower() for line in text.split(b"\n")]


def hash_lines(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes as two columns of 64 bits."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">u8").reshape(-1, 2).astype(np.uint64)


def _position(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = hashes[:, 0] ^ (hashes[:, 1] * np.uint64(2 * level + 1))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gives each of n distinct hashes its own place from 0 to n - 1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # packed bits
        self.ranks, before = [], 0
        for bits in levels:
            ones = np.bitwise_count(bits).astype(np.int64)
            self.ranks.append(before + np.cumsum(ones) - ones)
            before += int(ones.sum())

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels, left = [], hashes
        while len(left):
            size = 8 * math.ceil(len(left) / 4)
            at = _position(left, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            left = left[~alone[at]]
        return cls(levels)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, -1 for some of those that were not indexed."""
        place = np.full(len(hashes), -1, np.int64)
        open_ = np.arange(len(hashes))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = _position(hashes[open_], level, 8 * len(bits))
            byte, bit = bits[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 == 1
            below = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            place[open_[hit]] = (ranks[at >> 3] + below)[hit]
            open_ = open_[~hit]
        return place


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 0, BLOCK_BYTES):
        found: Counter[bytes] = Counter()
        for text in part.column(0).to_pylist():
            found.update(set(line_keys(text)))
        found.pop(b"", None)
        hashes = hash_lines(list(found)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(list(found.values()), pa.int64())],
            ["h1", "h2", "n"])


def _build_shard(table: pa.Table) -> pa.Table:
    hashes = np.stack([table.column(c).to_numpy() for c in ("h1", "h2")], 1).view(np.uint64)
    index = PerfectHash.build(hashes)
    place = index.find(hashes)
    fingerprints, counts = np.empty(len(hashes), np.uint64), np.empty(len(hashes), np.int64)
    fingerprints[place], counts[place] = hashes[:, 1], table.column("n").to_numpy()
    return pa.table({"shard": table.column("shard")[:1], "levels": pa.array([[x.tobytes() for x in index.levels]]),
                     "fingerprints": [fingerprints.tobytes()], "counts": [counts.tobytes()]})


def build_index(rows: DataFrame, text: str, min_documents: int) -> tuple[DataFrame, int]:
    """The stored shards of all lines found in ``min_documents`` rows or more, and their number."""
    counted = rows.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("t")).mapInArrow(
        _count_lines, "h1 long, h2 long, n long")
    shared = stage(counted.groupBy("h1", "h2").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents),
                   "shared-lines")
    shards = math.ceil(shared.count() / SHARD_KEYS)
    sharded = shared.withColumn("shard", F.pmod("h1", F.lit(max(1, shards))).cast("int"))
    return stage(sharded.groupBy("shard").applyInArrow(
        _build_shard, "shard int, levels array<binary>, fingerprints binary, counts binary"), "line-index"), shards


def _drop_lines(shards, n_shards: int, min_documents: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {number: (PerfectHash([np.frombuffer(x, np.uint8) for x in levels]),
                          np.frombuffer(fingerprints, np.uint64), np.frombuffer(counts, np.int64))
                 for number, levels, fingerprints, counts in shards.value}
        for part in slices(batches, 1, BLOCK_BYTES):
            texts = part.column(1).to_pylist()
            keys = [line_keys(text) for text in texts]
            hashes = hash_lines([key for own in keys for key in own])
            shard = hashes[:, 0].view(np.int64) % n_shards
            drop = np.zeros(len(hashes), bool)
            for number, (places, fingerprints, counts) in index.items():
                own = np.flatnonzero(shard == number)
                place = places.find(hashes[own])
                known = (place >= 0) & (fingerprints[place] == hashes[own, 1])
                drop[own] = known & (counts[place] >= min_documents)
            at, kept, dropped = 0, [], []
            for text, own in zip(texts, keys):
                gone = drop[at:at + len(own)]
                at += len(own)
                dropped.append(int(gone.sum()))
                kept.append(text if not dropped[-1] else
                            b"\n".join(line for line, x in zip(text.split(b"\n"), gone.tolist()) if not x))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(kept, pa.binary()), part.column(2),
                 pa.array(np.array(dropped, np.int64) + part.column(3).to_numpy())], part.schema.names)
    return run


def drop_shared_lines(rows: DataFrame, key: str, text: str, min_documents: int = 10) -> DataFrame:
    """(key, text, n_lines, n_dropped): the texts without lines found in ``min_documents`` rows or more.

    Lines are compared without whitespace at the ends and without the case of
    A-Z; blank lines always stay. A null text is one empty line. Rows with
    equal keys count and are cleaned one by one. If the index outgrows
    ``PASS_BYTES``, the texts are cleaned in several passes, each with the
    shards that fit."""
    spark = rows.sparkSession
    index, n_shards = build_index(rows, text, min_documents)
    full = F.coalesce(F.col(text), F.lit(""))
    cleaned = rows.select(F.col(key).alias("key"), full.cast("binary").alias("text"),
                          F.size(F.split(full, "\n", -1)).cast("long").alias("n_lines"),
                          F.lit(0).cast("long").alias("n_dropped"))
    per_pass = max(1, PASS_BYTES // (SHARD_KEYS * 20))
    for first in range(0, n_shards, per_pass):
        shards = index.where(F.col("shard").between(first, first + per_pass - 1)).collect()
        held = spark.sparkContext.broadcast([tuple(x) for x in shards])
        cleaned = cleaned.mapInArrow(_drop_lines(held, n_shards, min_documents), cleaned.schema)
        if first + per_pass < n_shards:
            cleaned = stage(cleaned, "line-pass")
    return cleaned.select(F.col("key").alias(key), F.col("text").cast("string").alias("text"), "n_lines", "n_dropped")
