"""Batch assignment and collation: complete, disjoint, sized and ordered."""

from collections import Counter

import pytest

from sparktext.operators.batching import assign_batches, bucket_batches, pad_collate, shuffle_batches


def _rows(spark, n=1000):
    rows = [(i, "train" if i % 4 else "valid", list(range(i % 17)), i % 2) for i in range(n)]
    df = spark.createDataFrame(rows, "review_id long, split string, ids array<int>, label int")
    return df.selectExpr("*", "size(ids) AS length")


def test_shuffle_batches_cover_every_row_once_per_epoch(spark):
    df = _rows(spark)
    out = shuffle_batches(df, "review_id", 64, 1234, [0, 1]).collect()
    for epoch in (0, 1):
        rows = [r for r in out if r["epoch"] == epoch]
        assert sorted(r["review_id"] for r in rows) == list(range(1000))
        sizes = Counter(r["batch_id"] for r in rows)
        assert sorted(sizes) == list(range(16))
        assert all(sizes[b] == 64 for b in range(15)) and sizes[15] == 1000 - 15 * 64
        assert len({(r["batch_id"], r["pos_in_batch"]) for r in rows}) == 1000
    first = {r["review_id"]: r["batch_id"] for r in out if r["epoch"] == 0}
    second = {r["review_id"]: r["batch_id"] for r in out if r["epoch"] == 1}
    assert first != second


@pytest.mark.parametrize("parts", [1, 7])
def test_sorted_batches_do_not_depend_on_partitioning(spark, parts):
    df = _rows(spark).repartition(parts)
    got = {(r["review_id"]): (r["batch_id"], r["pos_in_batch"])
           for r in assign_batches(df, ["review_id"], 10, group=["split"]).collect()}
    for split in ("train", "valid"):
        keys = sorted(k for k in range(1000) if (k % 4 != 0) == (split == "train"))
        for i, k in enumerate(keys):
            assert got[k] == (i // 10, i % 10)


def test_bucket_batches_hold_similar_lengths_longest_first(spark):
    df = _rows(spark)
    out = bucket_batches(df, "review_id", "length", 32).collect()
    for split in ("train", "valid"):
        rows = [r for r in out if r["split"] == split]
        by_batch = {}
        for r in rows:
            by_batch.setdefault(r["batch_id"], []).append(r)
        ordered = sorted(rows, key=lambda r: (r["length"], r["review_id"]))
        for i, r in enumerate(ordered):
            assert r["batch_id"] == i // 32
        for members in by_batch.values():
            inside = sorted(members, key=lambda r: r["pos_in_batch"])
            assert [m["pos_in_batch"] for m in inside] == list(range(len(inside)))
            assert [(-m["length"], m["review_id"]) for m in inside] == sorted((-m["length"], m["review_id"]) for m in inside)


def test_pad_collate_pads_to_longest_in_batch(spark):
    rows = [(1, "t", [5, 6, 7], 1, 0, 0), (2, "t", [8], 0, 0, 1), (3, "t", [], 1, 1, 0)]
    df = spark.createDataFrame(rows, "review_id long, split string, ids array<int>, label int, batch_id long, "
                                     "pos_in_batch int").selectExpr("*", "size(ids) AS length")
    got = {r["batch_id"]: r for r in pad_collate(df).collect()}
    assert got[0]["ids"] == [[5, 6, 7], [8, 1, 1]]
    assert got[0]["labels"] == [1, 0] and got[0]["lengths"] == [3, 1]
    assert got[1]["ids"] == [[]] and got[1]["lengths"] == [0]
