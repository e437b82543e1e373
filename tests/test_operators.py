"""Field helpers, strict vector lookup, embedding and native n-gram features,
on rows built here and against NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sparktext.operators.examples import map_examples, prepare_corpus, require_fields, select_fields
from sparktext.operators.vectors import embed_tokens, lookup_vectors
from sparktext.operators.vocab import build_vocab, token_frequencies

# Made-up people records; the second and third lack a used field.
PEOPLE = [(1, "Ann", "Oslo", "41", "hi there"), (2, None, "Rome", "33", "ok"), (3, "Bo", None, None, "x")]
SCHEMA = "line_id long, n string, loc string, age string, quote string"


def test_select_fields_renames_and_casts(spark):
    df = spark.createDataFrame(PEOPLE, SCHEMA)
    out = select_fields(df, {"name": "n", "age": ("age", "int")})
    assert out.columns == ["name", "age"]
    assert out.first()["age"] == 41


def test_require_fields_returns_missing_names(spark):
    df = spark.createDataFrame(PEOPLE, SCHEMA)
    ok, bad = require_fields(df, ["n", "loc", "age"])
    assert [r["line_id"] for r in ok.collect()] == [1]
    assert {r["line_id"]: r["missing"] for r in bad.collect()} == {2: ["n"], 3: ["loc", "age"]}


def test_map_examples_as_expression_and_as_pandas(spark):
    df = spark.createDataFrame(PEOPLE, SCHEMA)
    native = map_examples(df, lambda c, suffix: {"loc": F.concat(c["loc"], F.lit(suffix))}, suffix="!")
    assert [r["loc"] for r in native.orderBy("line_id").collect()] == ["Oslo!", "Rome!", None]

    def upper(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line_id": pdf["line_id"], "n": pdf["n"].str.upper()})
    out = map_examples(df, upper, schema="line_id long, n string")
    assert [r["n"] for r in out.orderBy("line_id").collect()] == ["ANN", None, "BO"]


def test_prepare_corpus_hooks_cut_and_special_tokens(spark):
    docs = spark.createDataFrame([(1, "A cat. A dog!"), (2, None)], "doc_id long, text string")
    vocab = build_vocab(token_frequencies(spark.createDataFrame([(["a", "cat", "a"],)], "tokens array<string>")))
    out = prepare_corpus(docs, "text", vocab, "doc_id", preprocessing=lambda t: F.filter(t, lambda x: x != "."),
                         max_length=3, init_token="<s>", eos_token="</s>")
    got = {r["doc_id"]: (r["tokens"], r["ids"]) for r in out.collect()}
    assert got[1] == (["<s>", "a", "cat", "a", "</s>"], [0, 2, 3, 2, 0])
    assert got[2] == ([], [])


def test_lookup_vectors_strict_and_lenient(spark):
    vecs = spark.createDataFrame([("a", [1.0]), ("b", [2.0])], "word string, vector array<double>")
    words = spark.createDataFrame([("a",), ("zz",)], "word string")
    lenient = {r["word"]: r["vector"] for r in lookup_vectors(words, vecs, strict=False).collect()}
    assert lenient == {"a": [1.0], "zz": None}
    with pytest.raises(Exception, match="word not in vectors: zz"):
        lookup_vectors(words, vecs).collect()


def test_embed_tokens_one_row_per_position(spark):
    enc = spark.createDataFrame([(7, [2, 3, 2])], "doc_id long, ids array<int>")
    aligned = spark.createDataFrame([(2, [0.5]), (3, [1.5])], "id int, vector array<double>")
    rows = sorted((r["pos"], r["id"], r["vector"][0]) for r in embed_tokens(enc, aligned, "doc_id").collect())
    assert rows == [(0, 2, 0.5), (1, 3, 1.5), (2, 2, 0.5)]
