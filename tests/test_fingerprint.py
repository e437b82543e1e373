"""Dataset fingerprints ignore row order and partitioning and change with any
change of content, including a repeated row and null turned into empty text."""

from sparktext.operators.tabular import fingerprint

ROWS = [(1, "good film", 7), (2, "", None), (3, None, 2), (4, "bad", 1)]
SCHEMA = "id long, text string, rating int"


def _fp(spark, rows, parts=1):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    r = fingerprint(df, "t").first()
    return r["rows"], r["fingerprint"]


def test_order_and_partitioning_do_not_matter(spark):
    base = _fp(spark, ROWS)
    assert _fp(spark, list(reversed(ROWS)), parts=3) == base
    assert base[0] == 4


def test_any_content_change_alters_the_fingerprint(spark):
    base = _fp(spark, ROWS)[1]
    changed = [
        ROWS[:3] + [(4, "bad", 2)],
        ROWS + [ROWS[0]],
        ROWS[:3],
        [(1, "good film", 7), (2, None, None), (3, None, 2), (4, "bad", 1)],
        [(1, "good film", 7), (2, "", None), (3, "", 2), (4, "bad", 1)],
    ]
    prints = {_fp(spark, rows)[1] for rows in changed}
    assert base not in prints and len(prints) == len(changed)
