"""Field-level helpers over example tables: choose and type fields, require
the used ones, apply user transforms, and run a corpus through tokenizing,
a preprocessing hook and a vocabulary in one lazy plan."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktext.functions.text import basic_tokens, truncate
from sparktext.operators.vocab import encode_tokens


def select_fields(df: DataFrame, fields: Mapping[str, str | tuple[str, str]]) -> DataFrame:
    """Keep, rename and cast fields: ``{"out": "source"}`` keeps a column
    under a new name, ``{"out": ("source", "int")}`` also casts it."""
    cols = []
    for out, spec in fields.items():
        if isinstance(spec, tuple):
            src, typ = spec
            cols.append(F.col(src).cast(typ).alias(out))
        else:
            cols.append(F.col(spec).alias(out))
    return df.select(*cols)


def require_fields(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows where every used field is present, the other rows with a
    ``missing`` array naming their absent fields). Unused fields may be null."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    marked = df.withColumn("missing", F.filter(flags, lambda x: x.isNotNull()))
    return (marked.where(F.size("missing") == 0).drop("missing"),
            marked.where(F.size("missing") > 0))


def map_examples(df: DataFrame, fn: Callable, schema: str | None = None, **kwargs) -> DataFrame:
    """Apply a user transform to every example; its results add or replace
    columns. Without ``schema``, ``fn(columns, **kwargs)`` receives a dict of
    Columns and returns a dict of Columns, which stays a native expression.
    With ``schema``, ``fn(batch, **kwargs)`` maps pandas batches to pandas
    frames of that schema (Arrow batches inside the tasks)."""
    if schema is None:
        return df.withColumns(fn({c: F.col(c) for c in df.columns}, **kwargs))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf, **kwargs)
    return df.mapInPandas(run, schema)


def prepare_corpus(df: DataFrame, text_col: str, vocab: DataFrame, key: str,
                   tokenizer: Callable[[Column], Column] = basic_tokens,
                   preprocessing: Callable[[Column], Column] | None = None,
                   max_length: int | None = None, init_token: str | None = None,
                   eos_token: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """(key, carry..., tokens, ids): tokenize, apply the user's hook to the
    token array, cut to ``max_length``, add the optional start and end
    tokens, then look the tokens up in ``vocab`` (unknown ones take <unk>)."""
    tokens = tokenizer(F.col(text_col))
    if preprocessing is not None:
        tokens = preprocessing(tokens)
    if max_length is not None:
        tokens = truncate(tokens, max_length)
    if init_token is not None:
        tokens = F.concat(F.array(F.lit(init_token)), tokens)
    if eos_token is not None:
        tokens = F.concat(tokens, F.array(F.lit(eos_token)))
    rows = df.select(key, *carry, tokens.alias("tokens"))
    return encode_tokens(rows, vocab, key=key, carry=carry)
