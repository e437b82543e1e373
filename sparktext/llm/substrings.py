"""Removal of long strings that earlier documents hold, by suffix sorting.

A string of 50 bytes is found by the seed it contains: of its 20-byte parts,
the one with the smallest hash. Equal strings have equal seeds, so it is enough
to compare strings around seeds that several documents share. These pieces of
text are dealt out by seed and sorted in suffix arrays; suffixes with a common
prefix of 50 bytes are then neighbours, and the smallest key among them tells
which copies go.

Texts, seeds and pieces move between tasks as packed arrays, one row for many
of them. No task holds more than a bucket: about ``BUCKET_BYTES`` of text, the
seeds or pieces of that many bytes, and what documents share one seed."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.llm.rolling import BASE, INVERSE, mix, powers, running_sums
from sparktext.llm.suffixes import equal_prefixes, packed_words, suffix_array

SEED_BYTES = 20
BUCKET_BYTES, BLOCK_BYTES, SORT_BYTES = 12 << 20, 1 << 20, 1 << 20
PLACE_BITS = np.uint64((1 << 24) - 1)
NOBODY = np.iinfo(np.int64).max

PIECES = "bucket int, owners binary, keys binary, starts binary, seeds binary, sizes binary, texts binary"
SPANS = "home int, owners binary, starts binary, ends binary"


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined bytes of several texts, where each ends, its number, and its offset in its text.

    Long texts are cut into parts that overlap by 50 bytes less one."""
    parts, size = [], 0

    def join():
        data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
        return data, np.cumsum([len(p[2]) for p in parts]), np.array([p[0] for p in parts]), np.array([p[1] for p in parts])

    for number, text in enumerate(texts):
        whole = text.as_py()
        for offset in range(0, max(1, len(whole) - 49), BLOCK_BYTES):
            part = whole[offset:offset + BLOCK_BYTES + 49]
            if parts and size + len(part) > BLOCK_BYTES:
                yield join()
                parts, size = [], 0
            parts.append((number, offset, part))
            size += len(part)
    if parts:
        yield join()


def _seeds(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same seed: text, first string, end of the last string, and the seed's hash."""
    n = len(data) - length + 1
    nothing = np.empty(0, np.int64)
    if n <= 0:
        return nothing, nothing, nothing, nothing.astype(np.uint64)
    sums = running_sums(data)
    hashes = mix((sums[SEED_BYTES:] - sums[:-SEED_BYTES]) * powers(INVERSE, len(data) - SEED_BYTES + 1))
    least = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, length - SEED_BYTES + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    # Strings that run over the end of their text don't count.
    sizes = np.diff(ends, prepend=0)
    valid = np.ones(n, bool)
    for end, size in zip(ends.tolist(), sizes.tolist()):
        valid[max(0, end - min(size, length - 1)):end] = False
    starts = np.flatnonzero(valid & np.r_[True, (least[1:n] != least[:n - 1]) | ~valid[:-1]])
    stops = np.flatnonzero(valid & np.r_[(least[1:n] != least[:n - 1]) | ~valid[1:], True])
    found = hashes[(least[starts] & PLACE_BITS).astype(np.int64)]
    return np.searchsorted(ends, starts, "right"), starts, stops + length, mix(found * BASE + np.uint64(1))


def _deal(bucket: np.ndarray, arrays: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """One row per bucket with the packed values of each array."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    starts = np.r_[0, cuts] if len(bucket) else np.empty(0, np.int64)
    packed = [[part.tobytes() for part in np.split(a[order], cuts)] if len(bucket) else [] for a in arrays]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[starts].astype(np.int32)), *(pa.array(p, pa.binary()) for p in packed)], names)


def _unpack(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _deal_seeds(length: int, buckets: int):
    """Every text's seeds, dealt out by hash; 32 bits each tell them apart within a bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = batch.column("owner").to_numpy()
            for data, ends, numbers, _ in _blocks(batch.column("text")):
                text, _, _, seeds = _seeds(data, ends, length)
                own = numbers[text]
                order = np.lexsort((own, seeds))
                seeds, own = seeds[order], own[order]
                new = np.r_[True, (seeds[1:] != seeds[:-1]) | (own[1:] != own[:-1])][:len(seeds)]
                seeds, own = seeds[new], own[new]
                yield _deal((seeds >> np.uint64(32)) % np.uint64(buckets),
                            [seeds.astype(np.uint32), owner[own]], ["bucket", "seeds", "owners"])
    return run


def _shared_seeds(buckets: int):
    """Send seeds that several texts hold back to these texts."""
    def run(table: pa.Table) -> pa.Table:
        seeds, owners = _unpack(table, "seeds", np.uint32), _unpack(table, "owners", np.int64)
        order = np.argsort(seeds, kind="stable")
        seeds, owners = seeds[order], owners[order]
        starts = np.flatnonzero(np.r_[True, seeds[1:] != seeds[:-1]])
        several = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(owners, starts)
        shared = np.repeat(several, np.diff(np.r_[starts, len(seeds)]))
        seeds, owners = seeds[shared], owners[shared]
        bucket = np.full(len(seeds), table.column("bucket")[0].as_py(), np.uint64)
        return pa.Table.from_batches([_deal(
            owners % buckets, [owners, bucket << np.uint64(32) | seeds], ["home", "owners", "seeds"])])
    return run


def _deal_pieces(length: int, buckets: int):
    """The text around shared seeds, dealt out by seed."""
    def run(texts: pa.Table, shared: pa.Table) -> pa.Table:
        known = _unpack(shared, "owners", np.int64).astype(np.uint64) * BASE ^ mix(_unpack(shared, "seeds", np.uint64))
        known.sort()
        owner, key = texts.column("owner").to_numpy(), texts.column("rank").to_numpy()
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        pieces: list[bytes] = []
        for data, ends, numbers, offsets in _blocks(texts.column("text")) if len(known) else ():
            text, starts, stops, seeds = _seeds(data, ends, length)
            number, bucket = numbers[text], (seeds >> np.uint64(32)) % np.uint64(buckets)
            wanted = owner[number].astype(np.uint64) * BASE ^ mix(bucket << np.uint64(32) | seeds & np.uint64(0xFFFFFFFF))
            at = np.searchsorted(known, wanted)
            held = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == wanted)
            own_start = starts[held] - (ends - np.diff(ends, prepend=0))[text[held]] + offsets[text[held]]
            for column, values in zip(columns, (
                    bucket[held], owner[number[held]], key[number[held]], own_start.astype(np.int32),
                    seeds[held].astype(np.uint32), (stops - starts)[held].astype(np.uint16))):
                column.append(values)
            raw = data.tobytes()
            pieces += [raw[a:b] for a, b in zip(starts[held].tolist(), stops[held].tolist())]
        if not pieces:
            return pa.table({n: pa.array([], t) for n, t in zip(
                ["bucket", "owners", "keys", "starts", "seeds", "sizes", "texts"], [pa.int32()] + [pa.binary()] * 6)})
        bucket, *arrays = (np.concatenate(c) for c in columns)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        compressor = zstandard.ZstdCompressor(level=1)
        joined = [compressor.compress(b"".join(pieces[i] for i in part.tolist())) for part in np.split(order, cuts)]
        batch = _deal(bucket, arrays, ["bucket", "owners", "keys", "starts", "seeds", "sizes"])
        return pa.Table.from_batches([batch.append_column("texts", pa.array(joined, pa.binary()))])
    return run


def _earliest(text: np.ndarray, sizes: np.ndarray, keys: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes in the pieces, the smallest key of a piece that holds it."""
    piece = np.repeat(np.arange(len(sizes)), sizes)
    valid = np.arange(len(text)) <= (np.cumsum(sizes) - length)[piece]
    order = suffix_array(text, length)
    order = order[valid[order]]
    group = np.flatnonzero(~equal_prefixes(order, packed_words(text), length))
    least = np.minimum.reduceat(keys[piece[order]], group)
    result = np.full(len(text), NOBODY)
    result[order] = np.repeat(least, np.diff(np.r_[group, len(order)]))
    return result[valid]


def _find_repeats(length: int, buckets: int):
    """Sort the pieces of a bucket and send the stretches to remove back to their texts."""
    def run(table: pa.Table) -> pa.Table:
        owners, keys = _unpack(table, "owners", np.int64), _unpack(table, "keys", np.int64)
        places = _unpack(table, "starts", np.int32).astype(np.int64)
        seeds, sizes = _unpack(table, "seeds", np.uint32), _unpack(table, "sizes", np.uint16).astype(np.int64)
        text = b"".join(map(zstandard.ZstdDecompressor().decompress, table.column("texts").to_pylist()))
        begin = (np.cumsum(sizes) - sizes).tolist()
        number: dict[tuple[int, bytes], int] = {}
        piece = np.array([number.setdefault((s, text[b:b + n]), len(number))
                          for s, b, n in zip(seeds.tolist(), begin, sizes.tolist())])
        least = np.full(len(number), NOBODY)
        np.minimum.at(least, piece, keys)
        found = sorted(number, key=lambda x: x[0])
        rank = np.empty(len(found), np.int64)
        rank[[number[x] for x in found]] = np.arange(len(found))
        of_piece = np.argsort(rank)
        piece, least = rank[piece], least[of_piece]
        bounds, size = [0], 0
        for i, (seed, content) in enumerate(found):  # whole seeds share a suffix array
            if size > SORT_BYTES and seed != found[i - 1][0]:
                bounds.append(i)
                size = 0
            size += len(content)
        earliest, counts = [], np.array([len(x[1]) - length + 1 for x in found])
        for a, b in zip(bounds, [*bounds[1:], len(found)]):
            contents = [x[1] for x in found[a:b]]
            earliest.append(_earliest(np.frombuffer(b"".join(contents), np.uint8),
                                      np.array([len(x) for x in contents]), least[a:b], length))
        first = np.concatenate(earliest)
        offset = np.cumsum(counts) - counts
        lowest, highest = np.minimum.reduceat(first, offset), np.maximum.reduceat(first, offset)
        whole = np.flatnonzero(highest[piece] < keys)
        out = [(owners[whole], places[whole], places[whole] + counts[piece[whole]] + length - 1)]
        partly = np.flatnonzero((lowest[piece] < keys) & (highest[piece] >= keys))
        for some in np.array_split(partly, max(1, counts[piece[partly]].sum() // SORT_BYTES)):
            n = counts[piece[some]]
            entry = np.repeat(np.arange(len(some)), n)
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            goes = first[offset[piece[some]][entry] + within] < keys[some][entry]
            edge = np.r_[True, entry[1:] != entry[:-1]][:len(entry)]
            starts = np.flatnonzero(goes & (edge | ~np.r_[False, goes[:-1]][:len(goes)]))
            stops = np.flatnonzero(goes & (np.r_[edge[1:], True][:len(entry)] | ~np.r_[goes[1:], False][:len(goes)]))
            at = places[some][entry]
            out.append((owners[some][entry[starts]], at[starts] + within[starts], at[stops] + within[stops] + length))
        owners, starts, ends = (np.concatenate(x) for x in zip(*out))
        return pa.Table.from_batches([_deal(owners % buckets, [owners, starts.astype(np.int32), ends.astype(np.int32)],
                                            ["home", "owners", "starts", "ends"])])
    return run


def _cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """The texts without the given stretches."""
    owners = _unpack(spans, "owners", np.int64)
    starts, ends = (_unpack(spans, c, np.int32).astype(np.int64) for c in ("starts", "ends"))
    order = np.lexsort((starts, owners))
    owners, starts, ends = owners[order], starts[order], ends[order]
    own = texts.column("owner").to_numpy()
    low, high = np.searchsorted(owners, own, "left").tolist(), np.searchsorted(owners, own, "right").tolist()
    kept, removed, runs = [], [], []
    for text, a, b in zip(texts.column("text"), low, high):
        text = text.as_py()
        if a < b:
            reach = np.maximum.accumulate(ends[a:b])
            new = np.flatnonzero(np.r_[True, starts[a + 1:b] > reach[:-1]])
            begin, stop = starts[a:b][new].tolist(), reach[np.r_[new[1:] - 1, b - a - 1]].tolist()
            text = b"".join(text[x:y] for x, y in zip([0, *stop], [*begin, len(text)]))
            removed.append(sum(stop) - sum(begin))
            runs.append(len(begin))
        else:
            removed.append(0)
            runs.append(0)
        kept.append(text)
    return pa.table({"key": texts.column("key"), "kept": pa.array(kept, pa.binary()),
                     "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64())})


def drop_repeats(rows: DataFrame, key: str, text: str, length: int = 50) -> DataFrame:
    """(key, kept binary, n_bytes, n_removed, n_spans): texts without what smaller keys hold already.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    in a row with a smaller key; strings may overlap and never cross texts, and
    all are judged on the input. ``key`` is an integer, and null is above all
    others. Rows with equal keys don't count for each other. Null texts are
    empty. ``n_spans`` counts the stretches removed. ``kept`` is binary, since
    cuts may fall within a character."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    total = rows.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    buckets = max(8, math.ceil(total / BUCKET_BYTES))
    texts = rows.select(F.col(key).cast("long").alias("key"), data.alias("text")).select(
        "key", F.coalesce("key", F.lit(NOBODY - 1)).alias("rank"), F.xxhash64("key", "text").alias("owner"), "text") \
        .withColumn("home", F.pmod("owner", F.lit(buckets)).cast("int"))
    seeds = texts.select("owner", "text").mapInArrow(
        _deal_seeds(length, buckets), "bucket int, seeds binary, owners binary")
    shared = seeds.groupBy("bucket").applyInArrow(_shared_seeds(buckets), "home int, owners binary, seeds binary")
    pieces = texts.groupBy("home").cogroup(shared.groupBy("home")).applyInArrow(_deal_pieces(length, buckets), PIECES)
    spans = pieces.groupBy("bucket").applyInArrow(_find_repeats(length, buckets), SPANS)
    cut = texts.groupBy("home").cogroup(spans.groupBy("home")).applyInArrow(
        _cut, "key long, kept binary, n_removed long, n_spans long")
    return cut.select(F.col("key").alias(key), "kept", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                      "n_removed", "n_spans")
