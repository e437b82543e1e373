"""Spreading a narrow scan over the cores: wide scans are left alone, and the
rows are the same either way."""

from sparktext.session import read_table, spread
from tests.helpers import data_dir


def test_narrow_scan_is_spread_and_wide_scan_is_kept(spark):
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == target
    assert sorted(r["id"] for r in spread(narrow).collect()) == list(range(100))
    wide = spark.range(0, 100, numPartitions=target + 3)
    assert spread(wide).rdd.getNumPartitions() == target + 3


def test_spread_table_keeps_every_row(spark):
    path = data_dir("sf0.001")
    raw = spark.read.parquet(f"{path}/reviews.parquet")
    table = spread(read_table(spark, path, "reviews"))
    assert table.count() == raw.count()
    assert table.exceptAll(raw).count() == 0
