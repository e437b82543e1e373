"""Near duplicates by SimHash fingerprints.

A fingerprint is cut into segments of two bits. The counts of ones in the
segments place it in a space where the Manhattan distance is never above the
number of differing bits. Close fingerprints are thus found with a range join
on a grid in that space, and verified bit by bit."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.llm.components import components
from sparktext.llm.text import slices
from sparktext.sources.staging import stage

BLOCK_BYTES = 2 << 20
LOW_BITS = np.uint64(0x5555555555555555)
BYTE_ONES = np.uint64(0x0101010101010101)
#: Cells with more fingerprints are searched outwards from one after the other.
SMALL_CELL = 32


def shingle_hashes(text: bytes, size: int) -> Iterator[int]:
    """XXH64 with seed 42 of every run of ``size`` lower-cased words, joined by spaces."""
    found = text.lower().split()
    runs = map(b" ".join, zip(*(found[i:] for i in range(size)))) if len(found) >= size else [b" ".join(found)]
    return map(xxhash.xxh64_intdigest, runs if found else (), repeat(42))


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each group of ``lengths`` hashes, the bits that are set in over half of them.

    Eight counters share a word: bytes hold sums of up to 255 hashes, which are
    then added up per group."""
    result = np.zeros(len(lengths), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return result
    size = lengths[full]
    pieces = -(-size // 255)
    first_piece = np.cumsum(pieces) - pieces
    within = np.arange(pieces.sum()) - np.repeat(first_piece, pieces)
    starts = np.repeat(np.cumsum(size) - size, pieces) + 255 * within
    bits = np.zeros(len(full), np.uint64)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & BYTE_ONES, starts)
        counts = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_piece)
        for byte in range(8):
            bits |= (2 * counts[:, byte] > size).astype(np.uint64) << np.uint64(8 * byte + shift)
    result[full] = bits
    return result


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, BLOCK_BYTES):
            hashes = [np.fromiter(shingle_hashes(text, shingle), np.uint64) for text in part.column(1).to_pylist()]
            bits = majority_bits(np.concatenate(hashes), np.array([len(h) for h in hashes]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits.view(np.int64))], ["key", "fingerprint"])
    return run


def fingerprints(rows: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """(key, fingerprint long) of every row; a text without words has fingerprint zero."""
    texts = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(_fingerprints(shingle), f"key {kind}, fingerprint long")


def _cells(bands: int):
    """The grid cells of each fingerprint: its own in every band, and those one step up."""
    width = -(-32 // bands)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy().view(np.uint64)
            ones = (bits & LOW_BITS) + ((bits >> np.uint64(1)) & LOW_BITS)
            for band in range(bands):
                segments = range(band * width, min(32, (band + 1) * width))
                place = ones & np.uint64(sum(3 << 2 * s for s in segments))
                cells, owners, home = [place], [bits], [np.ones(len(bits), bool)]
                for s in segments:
                    free = (ones >> np.uint64(2 * s)) & np.uint64(3) < 2
                    cells.append(place[free] + (np.uint64(1) << np.uint64(2 * s)))
                    owners.append(bits[free])
                    home.append(np.zeros(int(free.sum()), bool))
                cell = np.concatenate(cells) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell.view(np.int64)), pa.array(np.concatenate(owners).view(np.int64)),
                     pa.array(np.concatenate(home))], ["cell", "fingerprint", "home"])
    return run


def _search_cell(bits: np.ndarray, home: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join what is close within a large cell: one for each fingerprint reached."""
    left = np.arange(len(bits))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = (np.bitwise_count(bits[left] ^ bits[at]) <= distance) & (home[left] | home[at])
            if near.any():
                yield bits[at], bits[left[near]]
                reached.extend(left[near])
                left = left[~near]


def _close_pairs(cell: np.ndarray, bits: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    lived_in = np.add.reduceat(home.astype(np.int64), starts) > 0
    a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for k in np.flatnonzero(lived_in & (sizes > SMALL_CELL)):
        own = slice(starts[k], starts[k] + sizes[k])
        for one, others in _search_cell(bits[own], home[own], distance):
            a.append(np.full(len(others), one))
            b.append(others)
    small = np.repeat(lived_in & (sizes > 1) & (sizes <= SMALL_CELL), sizes)
    cell, bits, home = cell[small], bits[small], home[small]
    for step in range(1, SMALL_CELL):
        same = np.flatnonzero(cell[step:] == cell[:-step])
        if not len(same):
            break
        near = (np.bitwise_count(bits[same] ^ bits[same + step]) <= distance) & (home[same] | home[same + step])
        a.append(bits[same[near]])
        b.append(bits[same[near] + step])
    return np.concatenate(a), np.concatenate(b)


def _join_cells(distance: int):
    """Compare the fingerprints of each cell; the rows come sorted by cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[list[np.ndarray]] = []

        def compare(parts):
            cell, bits, home = (np.concatenate(x) for x in zip(*parts))
            a, b = _close_pairs(cell, bits.view(np.uint64), home, distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            if not len(columns[0]):
                continue
            cut = int(np.searchsorted(columns[0], columns[0][-1]))  # the last cell may go on in the next batch
            if cut:
                yield compare([*rest, [c[:cut] for c in columns]])
                rest = []
            elif rest and rest[-1][0][-1] != columns[0][0]:
                yield compare(rest)
                rest = []
            rest.append([c[cut:] for c in columns])
        if rest:
            yield compare(rest)
    return run


def close_fingerprints(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart, directly or through others.

    The segments form ``distance // 2 + 1`` bands. Over all bands the Manhattan
    distance is at most ``distance``, so that of one band is at most 1: there
    the two lie in the same cell, or one lies one step above the other. Dense
    cells give one link for each fingerprint instead of all their pairs."""
    cells = distinct.select("fingerprint").mapInArrow(
        _cells(distance // 2 + 1), "cell long, fingerprint long, home boolean")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _join_cells(distance), "a long, b long").distinct()


def near_duplicates(rows: DataFrame, key: str, text: str, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(key, fingerprint long, component_id): the smallest key that is reachable over close fingerprints.

    Null and empty texts have fingerprint zero and are linked like others. Rows
    with equal keys keep one row each. Null keys are never a component's
    smallest, unless it has no others."""
    marked = stage(fingerprints(rows, key, text, shingle), "fingerprints")
    distinct = stage(marked.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct-fingerprints")
    linked = stage(components(close_fingerprints(distinct, distance)), "fingerprint-components")
    named = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
