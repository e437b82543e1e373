"""Token frequencies, vocabularies, encoding to ids and back, coverage.

A vocabulary is a table (id int, token string, freq long): specials first,
then kept tokens numbered by frequency descending, then token in byte order.
Ids are assigned with ``global_rank`` so no step needs a one-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktext.operators.ordering import global_rank

SPECIALS = ("<unk>", "<pad>")
UNK_ID = 0
PAD_ID = 1


def token_frequencies(df: DataFrame, tokens_col: str = "tokens", group: Sequence[str] = ()) -> DataFrame:
    """(group..., token, freq): occurrences of each token; repeats count.
    Partial aggregation collapses repeats inside each task before the shuffle."""
    exploded = df.select(*group, F.explode(tokens_col).alias("token"))
    return exploded.groupBy(*group, "token").agg(F.count(F.lit(1)).alias("freq"))


def rank_frequencies(freqs: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Add rank (1 = most frequent; ties by token in byte order, no gaps)."""
    ranked = global_rank(freqs, [F.desc("freq"), F.col("token")], group=group, name="_pos")
    return ranked.withColumn("rank", F.col("_pos") + 1).drop("_pos")


def build_vocab(freqs: DataFrame, min_freq: int = 1, max_size: int | None = None,
                specials: Sequence[str] = SPECIALS, group: Sequence[str] = ()) -> DataFrame:
    """(group..., id, token, freq) from a frequency table.

    Kept: tokens with freq >= min_freq (inclusive, counting occurrences);
    with max_size, the first max_size of those by freq then token (specials
    not counted). A special that occurs in the text keeps its text count and
    appears once, as the special."""
    group = list(group)
    specials = list(specials)
    kept = freqs.where(F.col("freq") >= min_freq).where(~F.col("token").isin(specials))
    ranked = global_rank(kept, [F.desc("freq"), F.col("token")], group=group, name="_pos")
    if max_size is not None:
        ranked = ranked.where(F.col("_pos") < max_size)
    words = ranked.select(*group, (F.col("_pos") + len(specials)).cast("int").alias("id"),
                          "token", F.col("freq").cast("long"))
    spark = freqs.sparkSession
    special_rows = spark.createDataFrame(
        [(i, t) for i, t in enumerate(specials)], "id int, token string")
    if group:
        special_rows = freqs.select(*group).distinct().crossJoin(F.broadcast(special_rows))
    special_freq = freqs.where(F.col("token").isin(specials)).select(*group, "token", F.col("freq").alias("_f"))
    special_rows = (special_rows.join(special_freq, on=[*group, "token"], how="left")
                    .select(*group, "id", "token", F.coalesce(F.col("_f"), F.lit(0)).cast("long").alias("freq")))
    return special_rows.unionByName(words)


def known_id(found: Column, token: Column, unk_id: int | None) -> Column:
    """``found``, else ``unk_id``; without one, an unknown token fails the job."""
    if unk_id is not None:
        return F.coalesce(found, F.lit(unk_id))
    return F.when(found.isNotNull(), found).otherwise(
        F.raise_error(F.concat(F.lit("token not in the vocabulary: "), F.coalesce(token, F.lit("<null>")))))


def encode_tokens(df: DataFrame, vocab: DataFrame, key: str, tokens_col: str = "tokens",
                  carry: Sequence[str] = (), out_col: str = "ids", unk_id: int | None = UNK_ID,
                  keep_tokens: bool = True) -> DataFrame:
    """(key, carry..., tokens_col, out_col): each token's vocabulary id in
    order; unknown tokens take ``unk_id``, or fail the job if it is None; empty or
    null tokens give []. Without ``keep_tokens`` there is no tokens_col, and one
    number for each token is regrouped instead of its text.

    Tokens are exploded with their position (only the key and the small
    ``carry`` columns travel with them), joined to the vocabulary and
    regrouped by key. After a broadcast join the partial aggregate rebuilds
    each row inside its task, so the shuffle moves one row per key."""
    carry = list(carry)
    exploded = df.select(key, *carry, F.posexplode_outer(tokens_col).alias("_pos", "_tok"))
    looked = exploded.join(vocab.select(F.col("token").alias("_tok"), F.col("id").alias("_id")),
                           on="_tok", how="left")
    found = known_id(F.col("_id"), F.col("_tok"), unk_id)
    # Without tokens, position and id share a long: the position above, the id moved to be positive below.
    packed = F.col("_pos").cast("long") * (1 << 32) + found + (1 << 31)
    item = F.when(F.col("_pos").isNotNull(),
                  F.struct("_pos", "_tok", found.alias("_id")) if keep_tokens else packed)
    regrouped = looked.groupBy(key).agg(
        *[F.first(c).alias(c) for c in carry],
        F.sort_array(F.collect_list(item)).alias("_items"))
    if not keep_tokens:
        return regrouped.select(key, *carry, F.transform(
            "_items", lambda p: (p % (1 << 32) - (1 << 31)).cast("int")).alias(out_col))
    return regrouped.select(
        key, *carry,
        F.transform("_items", lambda p: p["_tok"]).alias(tokens_col),
        F.transform("_items", lambda p: p["_id"].cast("int")).alias(out_col))


def decode(df: DataFrame, vocab: DataFrame, ids_col: str = "ids", key: str = "review_id",
           out_col: str = "decoded") -> DataFrame:
    """(key, out_col): the token of each id, in order; ids without an entry give null."""
    exploded = df.select(key, F.posexplode_outer(ids_col).alias("_pos", "_id"))
    looked = exploded.join(vocab.select(F.col("id").alias("_id"), F.col("token").alias("_tok")),
                           on="_id", how="left")
    regrouped = looked.groupBy(key).agg(
        F.array_sort(F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "_tok")))).alias("_pairs"))
    return regrouped.select(key, F.transform("_pairs", lambda p: p["_tok"]).alias(out_col))


def vocab_coverage(df: DataFrame, vocab: DataFrame, tokens_col: str = "tokens",
                   by: Sequence[str] = ("split",), key: str = "review_id") -> DataFrame:
    """(by..., documents, tokens, unknown, unknown_share): token occurrences
    and those missing from the vocabulary. Counted per document first, so the
    shuffle carries one row per document."""
    by = list(by)
    exploded = df.select(*by, key, F.explode_outer(tokens_col).alias("token"))
    known = vocab.select("token", F.lit(True).alias("_known"))
    looked = exploded.join(known, on="token", how="left")
    per_doc = looked.groupBy(*by, key).agg(
        F.count("token").alias("_t"),
        F.count_if(F.col("token").isNotNull() & F.col("_known").isNull()).alias("_u"))
    return per_doc.groupBy(*by).agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("_t").cast("long").alias("tokens"),
        F.sum("_u").cast("long").alias("unknown"),
    ).withColumn("unknown_share", F.try_divide(F.col("unknown").cast("double"), F.col("tokens")))
