"""Model scoring over tables: generated weights, pooled linear models in
Spark, sequence models in NumPy inside tasks, and turning logits into
predictions and losses.

Weights are tables (name, row, col, w). Pooled models never leave the JVM:
the vocabulary is projected through the linear layer once, since
W . mean(E[ids]) + b = mean(W . E[ids]) + b, and each token then carries one
number per class. Sequence models get the weights of their layers through a
broadcast and make the embedding rows of the ids that occur inside the task, so
the vocabulary may have any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktext.functions.hashing import TWO_POW_32, weight

MAX_BROADCAST_WEIGHTS = 50_000_000
#: Most ids that rows scored together have, so that the states held don't grow with the Arrow batch.
MAX_TOKENS = 16_384


def weight_table(spark: SparkSession, name: str, rows: int, cols: int, seed: int = 1234) -> DataFrame:
    """(name, row, col, w) with w = u('<seed>:<name>:<row>:<col>') - 0.5."""
    ids = spark.range(rows * cols)
    return ids.select(F.lit(name).alias("name"), (F.col("id") / cols).cast("long").alias("row"),
                      (F.col("id") % cols).cast("long").alias("col")).withColumn(
        "w", weight(name, F.col("row"), F.col("col"), seed))


def weight_arrays(spark: SparkSession, specs: Sequence[tuple[str, int, int]], seed: int = 1234) -> dict[str, np.ndarray]:
    """Generate the named matrices on the cluster and bring them to the Spark
    driver as arrays; their total size is checked against a bound."""
    total = sum(r * c for _, r, c in specs)
    if total > MAX_BROADCAST_WEIGHTS:
        raise ValueError(f"{total} weights exceed the broadcast bound")
    parts = [weight_table(spark, n, r, c, seed) for n, r, c in specs]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    pdf = table.toPandas()
    out = {}
    for n, r, c in specs:
        sub = pdf[pdf["name"] == n]
        mat = np.zeros((r, c))
        mat[sub["row"].to_numpy(), sub["col"].to_numpy()] = sub["w"].to_numpy()
        out[n] = mat
    return out


@lru_cache(maxsize=50_000)
def _generated_row(name: str, row: int, cols: int, seed: int) -> bytes:
    """The 32-bit numbers behind a row of weights, half the size of the weights."""
    return b"".join(md5(f"{seed}:{name}:{row}:{col}".encode()).digest()[:4] for col in range(cols))


@dataclass(frozen=True)
class GeneratedRows:
    """The matrix of ``weight_table`` without its size: ``rows[ids]`` makes the rows of ``ids`` alone."""
    name: str
    cols: int
    seed: int = 1234

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        rows = b"".join(_generated_row(self.name, int(i), self.cols, self.seed) for i in ids)
        return np.frombuffer(rows, ">u4").reshape(-1, self.cols) / TWO_POW_32 - 0.5


def vocab_projection(vocab_ids: DataFrame, emb: str, fc: str, dim: int, classes: int,
                     zero_rows: Sequence[int] = (1,), seed: int = 1234) -> DataFrame:
    """(id, p0, p1, ...): p_c = sum_d W[c][d] E[id][d] for every vocabulary id."""
    spark = vocab_ids.sparkSession
    fc_t = weight_table(spark, fc, classes, dim, seed).groupBy(F.col("col").alias("d")).pivot(
        "row", list(range(classes))).agg(F.first("w"))
    fc_t = fc_t.select("d", *[F.col(str(c)).alias(f"_w{c}") for c in range(classes)])
    dims = spark.range(dim).select(F.col("id").alias("d"))
    e = vocab_ids.select("id").crossJoin(F.broadcast(dims)).withColumn(
        "_e", F.when(F.col("id").isin(list(zero_rows)), F.lit(0.0)).otherwise(weight(emb, F.col("id"), F.col("d"), seed)))
    j = e.join(F.broadcast(fc_t), on="d")
    return j.groupBy("id").agg(*[F.sum(F.col("_e") * F.col(f"_w{c}")).alias(f"p{c}") for c in range(classes)])


def pooled_logits(encoded: DataFrame, projection: DataFrame, bias: Sequence[float], key: str,
                  ids_col: str = "ids") -> DataFrame:
    """(key, logits array<double>): bias + mean of the ids' projections (repeats
    count); a row without ids gets the bias. The projection table is
    vocabulary-sized; exploded ids are joined to it and regrouped by key."""
    classes = len(bias)
    tok = encoded.select(key, F.explode_outer(ids_col).alias("id"))
    j = tok.join(projection, on="id", how="left")
    agg = j.groupBy(key).agg(*[F.avg(f"p{c}").alias(f"_m{c}") for c in range(classes)])
    logits = F.array(*[F.lit(float(bias[c])) + F.coalesce(F.col(f"_m{c}"), F.lit(0.0)) for c in range(classes)])
    return agg.select(key, logits.alias("logits"))


def _token_slices(ids: pd.Series, max_tokens: int) -> Iterator[slice]:
    """Cut rows into runs of ``max_tokens`` ids at most, or one row."""
    start = total = 0
    for i, row in enumerate(ids):
        size = 0 if row is None else len(row)
        if i > start and total + size > max_tokens:
            yield slice(start, i)
            start, total = i, 0
        total += size
    yield slice(start, len(ids))


def run_scorer(df: DataFrame, key: str, cols: Sequence[str], weights: dict[str, np.ndarray],
               score_rows: Callable[[pd.DataFrame, dict[str, np.ndarray]], list], out_type: str,
               out_col: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Score rows inside tasks: ``score_rows(batch, weights)`` returns one
    value per row. It gets rows with about ``max_tokens`` ids, the first of
    ``cols``, at a time."""
    bc = df.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        w = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            for part in (pdf.iloc[rows] for rows in _token_slices(pdf[cols[0]], max_tokens)):
                yield pd.DataFrame({key: part[key], out_col: score_rows(part, w)})
    return df.select(key, *cols).mapInPandas(run, f"{key} long, {out_col} {out_type}")


def argmax_col(logits: Column) -> Column:
    """Index of the largest logit, ties to the lowest index."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def softmax_top(logits: Column) -> Column:
    """Softmax probability of the largest logit: 1 / sum exp(z - max); finite for any logits."""
    m = F.array_max(logits)
    return F.lit(1.0) / F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z - m))


def sigmoid(z: Column) -> Column:
    """Logistic function computed without overflow."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(F.exp(z) / (F.lit(1.0) + F.exp(z)))


def log_sum_exp(logits: Column) -> Column:
    m = F.array_max(logits)
    return m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z - m)))


def cross_entropy(logits: Column, label: Column) -> Column:
    """-log softmax(logits)[label], computed stably."""
    return log_sum_exp(logits) - F.element_at(logits, label + 1)


def binary_log_loss(z: Column, y: Column) -> Column:
    """max(z, 0) - z y + ln(1 + exp(-|z|))."""
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
