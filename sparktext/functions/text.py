"""Tokenizers and token-array transforms as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Basic English tokens: punctuation marks . , ( ) ! ? and ' are tokens of their
# own; ; and : only separate.
BASIC_TOKEN_PATTERN = r"['.,()!?]|[^\s'.,()!?;:]+"


def basic_tokens(text: Column) -> Column:
    """Lower-case, delete double quotes, turn '<br />' into a space, then take
    every match of ``BASIC_TOKEN_PATTERN`` in order. Null text stays null."""
    cleaned = F.replace(F.replace(F.lower(text), F.lit('"'), F.lit("")), F.lit("<br />"), F.lit(" "))
    return F.regexp_extract_all(cleaned, F.lit(BASIC_TOKEN_PATTERN), 0)


# Cased word tokens, a regular-expression stand-in for a linguistic tokenizer:
# an apostrophe suffix such as 's, a run of letters and digits, or any single
# other visible character.
CASED_TOKEN_PATTERN = r"'\p{L}+|[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def cased_tokens(text: Column) -> Column:
    """Every match of ``CASED_TOKEN_PATTERN`` in order, case kept. Null text stays null."""
    return F.regexp_extract_all(text, F.lit(CASED_TOKEN_PATTERN), 0)


def whitespace_tokens(text: Column) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def truncate(tokens: Column, max_length: int) -> Column:
    """Keep the first ``max_length`` items."""
    return F.slice(tokens, 1, max_length)


def append_bigrams(tokens: Column) -> Column:
    """tokens, then each distinct adjacent pair 'a b' in order of first
    occurrence. Pairs come from zipping two shifted slices, so the token
    array is read a fixed number of times, not once per element."""
    n = F.size(tokens)
    rest = F.greatest(n - 1, F.lit(0))
    zipped = F.arrays_zip(F.slice(tokens, 1, rest).alias("a"), F.slice(tokens, 2, rest).alias("b"))
    pairs = F.transform(zipped, lambda p: F.concat_ws(" ", p["a"], p["b"]))
    pairs = F.when(n >= 2, F.array_distinct(pairs)).otherwise(F.array().cast("array<string>"))
    return F.concat(tokens, pairs)


def pad_right(ids: Column, min_length: int, pad_id: int) -> Column:
    """Right-pad with ``pad_id`` up to ``min_length``; never cut."""
    missing = F.greatest(F.lit(min_length) - F.size(ids), F.lit(0))
    return F.concat(ids, F.array_repeat(F.lit(pad_id), missing))


def add_special_ids(ids: Column, start_id: int, end_id: int, max_length: int) -> Column:
    """[start] + first max_length - 2 ids + [end]."""
    return F.concat(F.array(F.lit(start_id)), F.slice(ids, 1, max_length - 2), F.array(F.lit(end_id)))
