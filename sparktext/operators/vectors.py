"""Vector arithmetic, lookups and n-gram features over tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_double(col: str):
    return F.transform(F.col(col), lambda x: x.cast("double"))


def add_vectors(a, b, sign: float = 1.0):
    return F.zip_with(a, b, lambda x, y: x + F.lit(sign) * y)


def elementwise_mean(df: DataFrame, vec_col: str, dim: int, group: list[str] | None = None) -> DataFrame:
    """(group..., n, mean array<double>) by exploding dimensions: one row per
    dimension and group reaches the shuffle after partial aggregation."""
    group = group or []
    long = df.select(*group, F.posexplode(vec_col).alias("_d", "_x"))
    per_dim = long.groupBy(*group, "_d").agg(F.avg("_x").alias("_m"))
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    packed = per_dim.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("_d", "_m"))).alias("_p"))
    out = packed.select(*group, F.transform("_p", lambda s: s["_m"]).alias("mean"))
    return counts.join(out, on=group, how="left") if group else counts.crossJoin(out)


def sq_distances_to(vec, centers: list[list[float]]):
    """Array of squared distances from ``vec`` to each literal center."""
    lit = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    return F.transform(lit, lambda c: F.aggregate(
        F.zip_with(vec, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))


def argmin(arr):
    """Zero-based index of the smallest element, ties to the lowest index."""
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def lookup_vectors(words: DataFrame, vectors: DataFrame, word_col: str = "word", strict: bool = True) -> DataFrame:
    """words plus ``vector``: an exact lookup by word. With ``strict`` a word
    missing from the table fails the job; otherwise its vector is null."""
    found = words.join(vectors.select(F.col("word").alias(word_col), "vector"), on=word_col, how="left")
    if not strict:
        return found
    return found.withColumn("vector", F.when(F.col("vector").isNotNull(), F.col("vector")).otherwise(
        F.raise_error(F.concat(F.lit("word not in vectors: "), F.coalesce(F.col(word_col), F.lit("<null>"))))))


def embed_tokens(encoded: DataFrame, aligned: DataFrame, key: str, ids_col: str = "ids") -> DataFrame:
    """(key, pos, id, vector): one row per token position with the vector of
    its id (the embedding lookup, as a join on id)."""
    exploded = encoded.select(key, F.posexplode(ids_col).alias("pos", "id"))
    return exploded.join(aligned.select("id", "vector"), on="id", how="left").select(key, "pos", "id", "vector")


MAX_FILTER_WEIGHTS = 1_000_000


def ngram_max_features(embedded: DataFrame, filters: DataFrame, key: str) -> DataFrame:
    """(key, features array<double>): for each width k in ascending order and
    each of its filters in id order, the maximum over the T - k + 1 windows
    of k consecutive token vectors of relu(bias + window . weights); a row
    shorter than k gives 0 for that width.

    ``embedded`` is (key, pos, vector); ``filters`` is (width, filter,
    weights array<double> of k * dim values, window-major, bias). The bank's
    size is checked and it becomes literal arrays, so this suits small banks;
    windows come from ``lead`` over each row's own positions, and each window
    yields one activation per filter."""
    total = filters.agg(F.sum(F.size("weights")).alias("n")).first()["n"] or 0
    if total > MAX_FILTER_WEIGHTS:
        raise ValueError(f"{total} filter weights exceed the bound for literal filters")
    bank: dict[int, list] = {}
    for r in filters.select("width", "filter", "weights", "bias").collect():
        bank.setdefault(int(r["width"]), []).append((int(r["filter"]), list(r["weights"]), float(r["bias"])))
    keys = embedded.select(key).distinct()
    if not bank:
        return keys.select(key, F.array().cast("array<double>").alias("features"))
    k_max = max(bank)
    order = Window.partitionBy(key).orderBy("pos")
    windows = embedded.select(key, *[F.lead("vector", j).over(order).alias(f"_v{j}") for j in range(k_max)])
    out, parts = keys, []
    for k in sorted(bank):
        rows = sorted(bank[k])
        weights = F.array(*[F.array(*[F.lit(float(x)) for x in w]) for _, w, _ in rows])
        biases = F.array(*[F.lit(b) for _, _, b in rows])
        flat = F.flatten(F.array(*[F.col(f"_v{j}") for j in range(k)]))
        acts = F.transform(weights, lambda w, i: F.element_at(biases, i + 1) + F.aggregate(
            F.zip_with(flat, w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x))
        per_row = windows.where(F.col(f"_v{k - 1}").isNotNull()).select(key, acts.alias("_a")).groupBy(key).agg(
            *[F.max(F.col("_a")[i]).alias(f"_k{k}_{i}") for i in range(len(rows))])
        out = out.join(per_row, on=key, how="left")
        parts += [F.greatest(F.coalesce(F.col(f"_k{k}_{i}"), F.lit(0.0)), F.lit(0.0)) for i in range(len(rows))]
    return out.select(key, F.array(*parts).alias("features"))
