"""Tokenizers and token-array transforms on rows built here, odd ones included."""

from pyspark.sql import functions as F

from sparktext.functions.text import add_special_ids, append_bigrams, basic_tokens, pad_right, truncate, whitespace_tokens


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def test_basic_tokens(spark):
    text = 'He said "Great!"<br />It\'s fine; really: (ok), 10.5?'
    assert _one(spark, basic_tokens(F.col("x")), text) == [
        "he", "said", "great", "!", "it", "'", "s", "fine", "really", "(", "ok", ")", ",", "10", ".", "5", "?"]


def test_basic_tokens_edge_rows(spark):
    assert _one(spark, basic_tokens(F.col("x")), None) is None
    assert _one(spark, basic_tokens(F.col("x")), "") == []
    assert _one(spark, basic_tokens(F.col("x")), "   ") == []
    assert _one(spark, basic_tokens(F.col("x")), "Été ÇA") == ["été", "ça"]


def test_whitespace_tokens(spark):
    assert _one(spark, whitespace_tokens(F.col("x")), "  a  b\tc\n") == ["a", "b", "c"]
    assert _one(spark, whitespace_tokens(F.col("x")), "") == []


def test_truncate_keeps_prefix(spark):
    assert _one(spark, truncate(F.col("x"), 2), ["a", "b", "c"], "x array<string>") == ["a", "b"]
    assert _one(spark, truncate(F.col("x"), 5), ["a"], "x array<string>") == ["a"]


def test_bigrams_distinct_in_first_occurrence_order(spark):
    out = _one(spark, append_bigrams(F.col("x")), ["a", "b", "a", "b", "c"], "x array<string>")
    assert out == ["a", "b", "a", "b", "c", "a b", "b a", "b c"]
    assert _one(spark, append_bigrams(F.col("x")), ["a"], "x array<string>") == ["a"]
    assert _one(spark, append_bigrams(F.col("x")), [], "x array<string>") == []


def test_pad_right_never_cuts(spark):
    assert _one(spark, pad_right(F.col("x"), 5, 1), [7, 8], "x array<int>") == [7, 8, 1, 1, 1]
    assert _one(spark, pad_right(F.col("x"), 2, 1), [7, 8, 9], "x array<int>") == [7, 8, 9]
    assert _one(spark, pad_right(F.col("x"), 3, 1), [], "x array<int>") == [1, 1, 1]


def test_special_ids_cut_to_fit(spark):
    ids = list(range(10, 20))
    assert _one(spark, add_special_ids(F.col("x"), 101, 102, 6), ids, "x array<int>") == [101, 10, 11, 12, 13, 102]
    assert _one(spark, add_special_ids(F.col("x"), 101, 102, 6), [], "x array<int>") == [101, 102]


def test_cased_tokens_keep_case_and_split_suffixes(spark):
    from sparktext.functions.text import cased_tokens
    out = _one(spark, cased_tokens(F.col("x")), "It's Émile's 2nd film -- wow!")
    assert out == ["It", "'s", "Émile", "'s", "2nd", "film", "-", "-", "wow", "!"]
    assert _one(spark, cased_tokens(F.col("x")), None) is None
    assert _one(spark, cased_tokens(F.col("x")), " ") == []
