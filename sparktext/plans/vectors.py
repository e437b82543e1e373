"""Word-vector jobs: validation, export, search, analogies, spelling
corrections, vocabulary alignment, pooling and clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.functions.hashing import seeded_unit, unit_hash
from sparktext.operators import vectors as VO
from sparktext.operators.neighbours import nearest
from sparktext.plans import corpus as CP
from sparktext.session import read_table, run_folder
from sparktext.sources import vectors as SV
from sparktext.sources.staging import stage

DIM = 50


def clean_vectors(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    clean, _ = SV.load_word_vectors(read_table(spark, tables_dir, "word_vectors"), dim)
    return clean


def vector_rejects(spark: SparkSession, tables_dir: str, dim: int = DIM) -> DataFrame:
    _, rejects = SV.load_word_vectors(read_table(spark, tables_dir, "word_vectors"), dim)
    return rejects


def load_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_vectors(spark, tables_dir)


def write_clean_vectors(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Store the clean vector table and the quarantine beside it."""
    rows = SV.vector_rows(read_table(spark, tables_dir, "word_vectors"), DIM)
    rows.where(F.col("reason").isNull()).select("word_id", "word", "vector").write.mode("overwrite").parquet(
        f"{out_dir}/vectors")
    rows.where(F.col("reason").isNotNull()).select("word_id", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/rejects")


def export_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SV.vector_lines(clean_vectors(spark, tables_dir))


def _spelling(spark, tables_dir):
    return read_table(spark, tables_dir, "spelling_pairs")


def _staged_vectors(spark, tables_dir):
    return stage(clean_vectors(spark, tables_dir).select(
        "word_id", "word", VO.as_double("vector").alias("vector")), "clean_vectors")


def nearest_words(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    vecs = _staged_vectors(spark, tables_dir)
    words = _spelling(spark, tables_dir).select(F.col("correct").alias("word")).distinct()
    queries = words.join(vecs, on="word").select(
        F.col("word_id").alias("query_key"), F.col("vector").alias("target"), F.col("word").alias("query"))
    queries = stage(queries, "nearest_words_queries")
    found = nearest(vecs, queries, n)
    return found.join(queries.select("query_key", "query"), on="query_key").select(
        "query", "rank", "word", "distance")


def word_analogies(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    vecs = _staged_vectors(spark, tables_dir)
    pairs = _spelling(spark, tables_dir)
    nxt = pairs.select((F.col("pair_id") - 1).alias("pair_id"), F.col("correct").alias("c"))
    triples = pairs.select("pair_id", F.col("correct").alias("a"), F.col("misspelt").alias("b")).join(
        nxt, on="pair_id")

    def look(df, col):
        return df.join(vecs.select(F.col("word").alias(col), F.col("word_id").alias(f"{col}_id"),
                                   F.col("vector").alias(f"{col}_v")), on=col)
    t = stage(look(look(look(triples, "a"), "b"), "c"), "analogies")
    queries = t.select(F.col("pair_id").alias("query_key"),
                       VO.add_vectors(VO.add_vectors(F.col("b_v"), F.col("a_v"), -1.0), F.col("c_v")).alias("target"))
    exclude = t.select(F.col("pair_id").alias("query_key"), F.explode(F.array("a_id", "b_id", "c_id")).alias("word_id"))
    found = nearest(vecs, queries, n, exclude=exclude)
    return found.select(F.col("query_key").alias("pair_id"), "rank", "word", "distance")


def _pair_vectors(spark, tables_dir):
    vecs = _staged_vectors(spark, tables_dir)
    pairs = _spelling(spark, tables_dir)
    return (pairs.join(vecs.select(F.col("word").alias("correct"), F.col("vector").alias("vc")), on="correct")
            .join(vecs.select(F.col("word").alias("misspelt"), F.col("vector").alias("vm")), on="misspelt"))


def spelling_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    diffs = _pair_vectors(spark, tables_dir).select(VO.add_vectors(F.col("vc"), F.col("vm"), -1.0).alias("d"))
    out = VO.elementwise_mean(diffs, "d", DIM)
    return out.select(F.col("n").alias("pairs"), F.when(F.col("n") > 0, F.col("mean")).alias("offset"))


def correct_spellings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    vecs = _staged_vectors(spark, tables_dir)
    offset = spelling_offset(spark, tables_dir).where(F.col("offset").isNotNull())
    words = _spelling(spark, tables_dir).select(F.col("misspelt").alias("word")).distinct()
    queries = words.join(vecs, on="word").crossJoin(offset.select("offset")).select(
        F.col("word_id").alias("query_key"), F.col("word").alias("query"),
        VO.add_vectors(F.col("vector"), F.col("offset")).alias("target"))
    queries = stage(queries, "spelling_queries")
    found = nearest(vecs, queries, n)
    return found.join(queries.select("query_key", "query"), on="query_key").select(
        "query", "rank", "word", "distance")


def normal_vector(token: str, dim: int = DIM, seed: int = 1234) -> Column:
    """``dim`` independent standard normal values, always the same for a token."""
    def value(i: Column) -> Column:
        u, v = (unit_hash(f"{seed}:start:{part}:", i, F.lit(":"), F.col(token)) for part in "uv")
        return F.sqrt(-2 * F.log(1 - u)) * F.cos(2 * F.pi() * v)
    return F.transform(F.sequence(F.lit(1), F.lit(dim)), value)


def aligned_vectors(spark: SparkSession, tables_dir: str, vocab: DataFrame | None = None,
                    random_start: bool = False) -> DataFrame:
    """id, token, found, vector array<double>: each vocabulary entry's vector,
    zeros for the specials and, without ``random_start``, for missing words."""
    vocab = vocab if vocab is not None else CP.staged_review_vocab(spark, tables_dir)
    vecs = clean_vectors(spark, tables_dir).select(F.col("word").alias("token"), "vector")
    j = vocab.join(vecs, on="token", how="left")
    special = F.col("token").isin("<unk>", "<pad>")
    found = F.col("vector").isNotNull() & ~special
    zeros = F.array_repeat(F.lit(0.0), DIM)
    start = F.when(found, VO.as_double("vector"))
    if random_start:
        start = start.when(~special, normal_vector("token"))
    return j.select("id", "token", found.alias("found"), start.otherwise(zeros).alias("vector"))


def align_vocab_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aligned_vectors(spark, tables_dir)


def pool_reviews(encoded: DataFrame, aligned: DataFrame, dim: int = DIM, padded_length: int | None = None,
                 key: str = "review_id") -> DataFrame:
    """(key, pooled): element-wise sum of the vectors of each row's ids
    (repeats count) over its true length, or over ``padded_length``.
    Repeated ids are counted first, so each distinct id is joined once."""
    counts = encoded.select(key, F.explode("ids").alias("id")).groupBy(key, "id").agg(
        F.count(F.lit(1)).alias("_c"))
    j = counts.join(aligned.select("id", "vector"), on="id", how="left")
    zeros = F.array_repeat(F.lit(0.0), dim)
    summed = j.groupBy(key).agg(F.aggregate(
        F.collect_list(F.struct("_c", F.coalesce("vector", zeros).alias("_v"))), zeros,
        lambda acc, s: F.zip_with(acc, s["_v"], lambda a, b: a + b * s["_c"])).alias("_sum"))
    denom = F.lit(float(padded_length)) if padded_length else F.col("length").cast("double")
    base = encoded.select(key, "length").join(summed, on=key, how="left")
    return base.select(key, F.when(F.col("length") == 0, zeros).otherwise(
        F.transform(F.coalesce("_sum", zeros), lambda x: x / denom)).alias("pooled"))


def mean_pool_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    vocab = CP.staged_review_vocab(spark, tables_dir)
    aligned = stage(aligned_vectors(spark, tables_dir, vocab), "aligned_vectors")
    encoded = CP.encode_reviews(spark, tables_dir, vocab)
    return pool_reviews(encoded, aligned)


def knn_classify_embeddings(spark: SparkSession, tables_dir: str, k: int = 5, test_share: float = 0.2) -> DataFrame:
    """Majority label of the k nearest training vectors for each held-out
    vector. Training rows without a vector or a label cannot vote; a held-out
    row without a vector keeps its row with a null prediction."""
    emb = read_table(spark, tables_dir, "embeddings").withColumn(
        "_test", seeded_unit(1234, "knn", F.col("vec_id")) < test_share)
    train = stage(emb.where(~F.col("_test") & F.col("embedding").isNotNull() & F.col("label").isNotNull())
                  .select("vec_id", "label", VO.as_double("embedding").alias("vector")), "knn_train")
    test = emb.where("_test").select(F.col("vec_id").alias("query_key"), VO.as_double("embedding").alias("target"),
                                     F.col("label"))
    found = nearest(train, test.where(F.col("target").isNotNull()), k, id_col="vec_id", word_col=None)
    votes = found.join(train.select(F.col("vec_id").alias("word_id"), F.col("label").alias("_l")), on="word_id")
    tally = votes.groupBy("query_key", "_l").agg(F.count(F.lit(1)).alias("_n"))
    best = tally.groupBy("query_key").agg(F.min(F.struct(-F.col("_n"), F.col("_l"))).alias("_b"))
    return test.join(best, on="query_key", how="left").select(
        F.col("query_key").alias("vec_id"), "label", F.col("_b._l").alias("predicted"))


def store_word_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the vectors; write the clean table to ``<out_dir>/vectors`` and
    the rejects with their reason to ``<out_dir>/rejects``; return the clean table."""
    out = out_dir or run_folder(spark, "word-vectors")
    write_clean_vectors(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/vectors").select("word_id", "word", "vector")


def word_vectors_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vectors as one text file in word_id order, read it back, and tell which words the
    format loses (non_ascii, white_space) and what it gives back for the others (kept)."""
    v = F.col("vector")
    whole = read_table(spark, tables_dir, "word_vectors").where(
        (F.size(v) == DIM) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x)))
    outcome = (F.when(F.length("word") != F.octet_length("word"), "non_ascii")
               .when(F.col("word").rlike(r"\s"), "white_space").otherwise("kept"))
    rows = stage(whole.groupBy("word").agg(F.min("word_id").alias("word_id"), F.min_by("vector", "word_id").alias("vector"))
                 .withColumn("outcome", outcome), "round_trip_vectors")
    path = f"{out_dir or run_folder(spark, 'vector-round-trip')}/vectors.txt"
    SV.write_word_vectors(rows.where(F.col("outcome") == "kept"), path, single_file=True)
    back = SV.read_word_vectors(spark, path).select("word", "vector")
    return rows.drop("vector").join(back, "word", "left").select("word_id", "word", "outcome", "vector")


def export_word_vectors_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean vectors as one text file in word_id order (words the
    format cannot hold are skipped) and return the written lines with their
    word ids."""
    out = out_dir or run_folder(spark, "vector-export")
    clean = stage(clean_vectors(spark, tables_dir), "export_vectors")
    SV.write_word_vectors(clean, f"{out}/vectors.txt", single_file=True)
    return SV.vector_lines(clean)
