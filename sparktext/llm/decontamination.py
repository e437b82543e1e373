"""Search for benchmark items in documents by greedy string tiling.

Runs of five words that a document shares with an item are the seeds. For each
document and item with a common seed, the longest common runs of words are
marked one after the other, without overlap. The share of the item's words
that end up marked tells how much of it the document holds, in any order.

Tiles that cover enough of an item hold a known number of its seeds at least.
So as many of its most common seeds, less one, can't be all that a document
has of it, and aren't looked up: phrases that most documents and items share
pair none of them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktext.llm.rolling import BASE, INVERSE, mix, powers, running_sums
from sparktext.llm.text import slices
from sparktext.sources.staging import stage

BLOCK_BYTES = 2 << 20
#: Bits of the filter that keeps words away from the join if no item has them: 2 MB, for any benchmark.
FILTER_BITS = 1 << 24
#: Bytes of words: ASCII letters and digits, and all of other scripts. Other bytes separate words.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MODULUS = (1 << 61) - 1


def seeds(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words: text, first word's number, first and last byte, and hash of each.

    Sums of bytes times powers give the hash of any stretch as a difference."""
    joined = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    ends_at = np.cumsum([len(t) + 1 for t in texts])
    inside = WORD_BYTE[joined]
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    first, last = edges[::2], edges[1::2]
    sums = running_sums(joined)
    word = mix((sums[last] - sums[first]) * powers(INVERSE, len(joined) + 1)[first])
    owner = np.searchsorted(ends_at, first, "right")
    n = max(0, len(word) - size + 1)
    run = np.zeros(n, np.uint64)
    for i in range(size):
        run = run * BASE + word[i:i + n]
    number = np.arange(len(word)) - np.searchsorted(owner, owner)
    whole = np.flatnonzero(owner[:n] == owner[size - 1:size - 1 + n])
    starts = ends_at - np.array([len(t) + 1 for t in texts])
    base = starts[owner[whole]]
    return owner[whole], number[whole], first[whole] - base, last[whole + size - 1] - base, mix(run[whole])


def _shared_runs(size: int, held: np.ndarray | None):
    """The stretches of each text whose seeds pass the filter: key, place, words, seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, BLOCK_BYTES):
            texts = part.column(1).to_pylist()
            owner, number, first, last, found = seeds(texts, size)
            if held is not None:
                bit = found % np.uint64(FILTER_BITS)
                known = np.flatnonzero((held[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
                owner, number, first, last, found = (x[known] for x in (owner, number, first, last, found))
            cuts = np.flatnonzero((np.diff(owner) != 0) | (np.diff(number) != 1)) + 1 if len(owner) else []
            bounds = np.r_[0, cuts, len(owner)].astype(np.int64) if len(owner) else np.zeros(1, np.int64)
            begin, end = bounds[:-1], bounds[1:] - 1
            words = [texts[o][a:b].lower() for o, a, b in zip(owner[begin], first[begin], last[end])]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(owner[begin])), pa.array(number[begin].astype(np.int32)),
                 pa.array(words, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found.view(np.int64)))],
                ["key", "place", "words", "seeds"])
    return run


def _runs(rows: DataFrame, key: str, text: str, size: int, held: np.ndarray | None = None) -> DataFrame:
    texts = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(_shared_runs(size, held), f"key {kind}, place int, words binary, seeds array<long>")


def _filter_of(items: DataFrame) -> np.ndarray:
    """A bitmap of all seeds of the items, built by Spark; its size doesn't depend on them.

    Bits count from 1, as Spark's bitmap functions expect."""
    bits = items.select(F.explode("seeds").alias("seed")).select((F.pmod("seed", F.lit(FILTER_BITS)) + 1).alias("bit"))
    buckets = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    held = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, bits in buckets.collect():
        held[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bits, np.uint8)
    return held


def _windows(words: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """Start and rolling hash of every run of ``size`` words that are all unmarked."""
    top = pow(1_000_003, size, MODULUS)
    value = length = 0
    for i, word in enumerate(words):
        if not free[i]:
            value = length = 0
            continue
        value, length = (value * 1_000_003 + word) % MODULUS, length + 1
        if length > size:
            value = (value - words[i - size] * top) % MODULUS
        if length >= size:
            yield i - size + 1, value


def tile(runs: list[list[bytes]], item: list[bytes], least: int) -> list[tuple[int, int]]:
    """Non-overlapping stretches (start, length) of ``item`` that ``runs`` hold, the longest first.

    Each round finds the longest length at which unmarked words of both still
    agree, by halving, and marks the matches of that length."""
    number: dict[bytes, int] = {}
    target = [number.setdefault(w, len(number) + 1) for w in item]
    text: list[int] = []
    for run in runs:
        text += [number.get(w, 0) for w in run] + [0]
    free, open_ = [True] * len(target), [w > 0 for w in text]

    def common(size: int) -> list[tuple[int, int]]:
        known: dict[int, list[int]] = {}
        for start, value in _windows(target, free, size):
            known.setdefault(value, []).append(start)
        return [(q, p) for p, value in _windows(text, open_, size) for q in known.get(value, ())
                if target[q:q + size] == text[p:p + size]]

    tiles, longest = [], len(target)
    while longest >= least:
        low, high, best = least, longest, []
        while low <= high:
            middle = (low + high + 1) // 2 if low < high else low
            if found := common(middle):
                low, best, size = middle + 1, found, middle
            else:
                high = middle - 1
        if not best:
            break
        for q, p in best:
            if all(free[q:q + size]) and all(open_[p:p + size]):
                free[q:q + size], open_[p:p + size] = [False] * size, [False] * size
                tiles.append((q, size))
        longest = size
    return tiles


def least_seeds(words: int, size: int, coverage: float) -> int:
    """How many of an item's seeds lie in tiles that cover this share of its ``words``.

    A tile of n words holds n - size + 1 seeds, which is one for ``size`` words at least."""
    return max(1, math.ceil((words * coverage - 1e-6) / size))


def _cover(size: int, coverage: float):
    """Tile every candidate item of a document with the runs that share its seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                runs = sorted(batch.column(1)[row].as_py(), key=lambda r: (r["place"], r["words"]))
                holders: dict[int, list[int]] = {}
                for number, held in enumerate(runs):
                    for seed in set(held["seeds"]):
                        holders.setdefault(seed, []).append(number)
                split: dict[int, list[bytes]] = {}
                for item in batch.column(2)[row].as_py():
                    words = WORD.findall(item["words"])
                    common = [s for s in item["seeds"] if s in holders]
                    if len(common) < least_seeds(len(words), size, coverage):
                        continue
                    wanted = sorted({number for seed in set(common) for number in holders[seed]})
                    for number in wanted:
                        if number not in split:
                            split[number] = WORD.findall(runs[number]["words"])
                    tiles = tile([split[number] for number in wanted], words, size)
                    found.append((row, item["key"], sum(n for _, n in tiles), len(tiles), len(words)))
            rows, keys, *counts = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(keys, batch.schema.field(2).type.value_type.field("key").type),
                 *(pa.array(x, pa.int32()) for x in counts)],
                ["key", "item", "covered_words", "tiles", "item_words"])
    return run


def _telling_seeds(known: DataFrame, shared: DataFrame, size: int, coverage: float) -> DataFrame:
    """(item, seed): the rarest seeds of each item, of which every document that holds enough of it has one."""
    common = shared.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
    counted = known.select("item", F.size("seeds").alias("positions"), F.explode("seeds").alias("seed")).join(common, "seed")
    least = F.greatest(F.lit(1), F.ceil(((F.col("positions") + size - 1) * coverage - 1e-6) / size))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("n"), "seed"))
    return counted.select("item", "seed", rank.alias("rank"), least.alias("least")).where("rank >= least") \
        .select("item", "seed").distinct()


def find_leaks(rows: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str,
               least_words: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """(key, item key, covered_words, tiles, item_words, coverage) where a text holds ``min_coverage`` of an item.

    Words are compared without case (A-Z) and punctuation, in common runs of
    ``least_words`` or more. Items with fewer words are too short to tell and
    never match, nor do null or empty texts. Items are told apart by key and
    text, so several may share a key or have none, and each is searched for.
    Texts with equal keys count as one, and repeated items as one."""
    known = stage(_runs(items, item_key, item_text, least_words).withColumn("item", F.xxhash64("key", "words"))
                  .dropDuplicates(["item"]), "benchmark-items")
    shared = stage(_runs(rows, key, text, least_words, _filter_of(known)), "benchmark-runs")
    pairs = shared.select("key", F.explode("seeds").alias("seed")) \
        .join(_telling_seeds(known, shared, least_words, min_coverage), "seed").select("key", "item").distinct()
    entry = known.select("item", F.struct("key", "words", "seeds").alias("entry"))
    run = F.struct("place", "words", "seeds")
    # One grouping brings a text's runs and its candidates together, also under a null key.
    sides = shared.select("key", run.alias("run")).unionByName(
        pairs.join(entry, "item").select("key", "entry"), allowMissingColumns=True)
    texts = sides.groupBy("key").agg(F.collect_list("run").alias("runs"), F.collect_list("entry").alias("items")) \
        .where(F.size("items") > 0)
    types = [x.schema["key"].dataType.simpleString() for x in (shared, known)]
    covered = texts.mapInArrow(_cover(least_words, min_coverage),
                               f"key {types[0]}, item {types[1]}, covered_words int, tiles int, item_words int")
    share = F.col("covered_words") / F.col("item_words")
    name = item_key if item_key != key else f"item_{item_key}"
    return covered.where(share >= min_coverage).select(
        F.col("key").alias(key), F.col("item").alias(name), "covered_words", "tiles", "item_words",
        share.alias("coverage"))
