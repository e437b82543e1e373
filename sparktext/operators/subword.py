"""Word-piece tokenization: greedy longest match against a piece table of any size.

Each distinct word is cut once. Its beginnings and the stretches inside it are
joined with the piece table, and the longest match at each place remains. The
pieces are then joined back to the words of every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktext.sources.staging import stage

UNK, CLS, SEP, PAD, MASK = "[UNK]", "[CLS]", "[SEP]", "[PAD]", "[MASK]"
SPECIAL_PIECES = [UNK, CLS, SEP, PAD, MASK]
#: What a piece starts with that continues a word.
INNER = "##"
# Punctuation: ASCII symbols and every Unicode punctuation character.
_PUNCT = r"\p{P}\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E"
WORD_PATTERN = rf"(?U)[{_PUNCT}]|[^\s{_PUNCT}]+"


def piece_words(text: Column) -> Column:
    """Lower-cased words split on white space, punctuation as single words."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def piece_table(vocab: DataFrame, first_id: int = 2, max_suffix: int = 3) -> DataFrame:
    """(id, piece): each token with id >= ``first_id`` as a word-initial
    piece, and '##' + each suffix of 1 to ``max_suffix`` characters as a
    continuation piece; numbered from 5 in byte order after the specials."""
    from sparktext.operators.ordering import global_rank
    toks = vocab.where(F.col("id") >= first_id).select("token")
    initial = toks.select(F.col("token").alias("piece"))
    cont = toks.select(F.explode(F.sequence(F.lit(1), F.least(F.lit(max_suffix), F.length("token")))).alias("_n"),
                       "token").select(F.concat(F.lit(INNER), F.expr("right(token, _n)")).alias("piece"))
    pieces = initial.unionByName(cont).distinct()
    ranked = global_rank(pieces, ["piece"], name="_p")
    words = ranked.select((F.col("_p") + len(SPECIAL_PIECES)).cast("int").alias("id"), "piece")
    spark = vocab.sparkSession
    specials = spark.createDataFrame(list(enumerate(SPECIAL_PIECES)), "id int, piece string")
    return specials.unionByName(words)


def cut_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """(word, cut array<struct<piece, id>>) of each distinct ``word``, in order; [UNK] if a place has no match.

    Only lengths that occur in the piece table are tried."""
    inner = F.col("piece").startswith(INNER)
    facts = pieces.agg(
        F.collect_set(F.when(~inner, F.length("piece"))).alias("first_lengths"),
        F.collect_set(F.when(inner, F.length("piece") - len(INNER))).alias("inner_lengths"),
        F.max(F.when(F.col("piece") == UNK, F.col("id"))).alias("unknown"))
    known = words.crossJoin(F.broadcast(facts)).withColumn("length", F.length("word"))
    first = known.select("word", F.lit(1).alias("place"), "length", F.explode("first_lengths").alias("n")).where(
        "n <= length").select("word", "place", "n", F.left("word", F.col("n")).alias("piece"))
    later = known.where("length > 1").select("word", "length", "inner_lengths", F.explode(
        F.sequence(F.lit(2), F.col("length"))).alias("place")).select(
        "word", "place", "length", F.explode("inner_lengths").alias("n")).where("place + n - 1 <= length").select(
        "word", "place", "n", F.concat(F.lit(INNER), F.substr("word", F.col("place"), F.col("n"))).alias("piece"))
    longest = first.union(later).join(pieces, "piece").groupBy("word", "place").agg(
        F.max(F.struct("n", "piece", "id")).alias("match"))
    matches = longest.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("place", "match"))).alias("matches"))
    # From left to right: a match counts if it begins where the last one ended.
    chosen = F.expr(
        "aggregate(matches, struct(1 AS next, cast(array() AS array<struct<piece: string, id: int>>) AS cut), "
        "(done, m) -> if(m.place = done.next, struct(done.next + m.match.n AS next, "
        "concat(done.cut, array(struct(m.match.piece AS piece, m.match.id AS id))) AS cut), done))")
    return known.join(matches, "word", "left").withColumn("chosen", chosen).select("word", F.when(
        F.col("chosen.next") == F.col("length") + 1, F.col("chosen.cut")).otherwise(
        F.array(F.struct(F.lit(UNK).alias("piece"), F.col("unknown").cast("int").alias("id")))).alias("cut"))


def tokenize_pieces(df: DataFrame, pieces: DataFrame, key: str, words_col: str = "words") -> DataFrame:
    """(key, pieces, ids) for each row's words, in order; rows without words have empty arrays."""
    single = df.select(key, F.posexplode_outer(words_col).alias("place", "word"))
    distinct = df.select(F.explode(words_col).alias("word")).where("word <> ''").distinct()
    cuts = stage(cut_words(distinct, pieces.select("piece", F.col("id").cast("int").alias("id"))), "word-pieces")
    placed = F.when(F.col("cut").isNotNull(), F.struct("place", "cut"))
    rows = single.join(cuts, "word", "left").groupBy(key).agg(F.array_sort(F.collect_list(placed)).alias("found"))
    return rows.select(key, F.flatten("found.cut").alias("cut")).select(
        key, F.col("cut.piece").alias("pieces"), F.col("cut.id").alias("ids"))
