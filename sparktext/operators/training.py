"""Distributed training of the pooled bag-of-words classifier.

Each epoch is one Spark job: every task takes Adam steps over batches of its own
rows, from the broadcast parameters on. A step touches only the words of its batch,
and a task only those of its rows, so that both don't grow with the vocabulary. What
the tasks changed is averaged, summed in blocks of rows on the cluster, so that only
parameter-sized arrays come back to the Spark driver. History and weights are written
as tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRAD_SCHEMA = "name string, row int, g array<double>"
#: Changes of up to ``BLOCK`` rows: their places in the block, and a float of each value.
CHANGE_SCHEMA = "name string, block int, width int, places binary, changes binary"
BLOCK = 4096


@dataclass
class BowParams:
    emb: np.ndarray
    fc: np.ndarray
    fc_b: np.ndarray
    pad_id: int = 1

    def copy(self) -> "BowParams":
        return BowParams(self.emb.copy(), self.fc.copy(), self.fc_b.copy(), self.pad_id)


@lru_cache(maxsize=4096)
def _moves_ahead(t: int, beta1: float, beta2: float) -> float:
    """How far Adam moves a value after step ``t`` without new gradients, in units of lr m / sqrt(v)."""
    later = np.arange(1, 500)
    step = t + later
    return float(((beta1 / beta2 ** 0.5) ** later * np.sqrt(1 - beta2 ** step) / (1 - beta1 ** step)).sum())


@dataclass
class Adam:
    lr: float = 0.01
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    t: int = 0
    m: dict = field(default_factory=dict)
    v: dict = field(default_factory=dict)
    last: dict = field(default_factory=dict)

    def caught_up(self, param: np.ndarray, m: np.ndarray, v: np.ndarray, since: np.ndarray,
                  until: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows and their moments after the steps from ``since`` up to ``until``, in which they had no gradients.
        ``m`` and ``v`` are changed in place."""
        steps, at = np.unique(since, return_inverse=True)
        gap = until - steps
        ahead = np.array([_moves_ahead(int(t), self.beta1, self.beta2) for t in steps])
        left = (self.beta1 / self.beta2 ** 0.5) ** gap * _moves_ahead(until, self.beta1, self.beta2)
        eps = self.eps * np.sqrt(1 - self.beta2 ** (steps + 1.0))
        moved = np.sqrt(v)
        moved += eps[at, None]
        np.divide(m, moved, out=moved)
        moved *= (self.lr * (left - ahead))[at, None]
        moved += param
        m *= (self.beta1 ** gap)[at, None]
        v *= (self.beta2 ** gap)[at, None]
        return moved, m, v

    def drift(self, name: str, param: np.ndarray, since: np.ndarray, until: int) -> None:
        """Make up for the steps after ``since`` up to ``until``, in which the rows had no gradients."""
        m, v = self.m[name], self.v[name]
        late = np.flatnonzero(since < until)
        if len(late):
            param[late], m[late], v[late] = self.caught_up(param[late], m[late], v[late], since[late], until)

    def step_rows(self, name: str, param: np.ndarray, rows: np.ndarray, grad: np.ndarray) -> None:
        """A step of ``rows`` alone. The others make up for it when they are next used, or in ``settle``."""
        m, v = self.m.setdefault(name, np.zeros_like(param)), self.v.setdefault(name, np.zeros_like(param))
        last = self.last.setdefault(name, np.full(len(param), self.t - 1))
        moved, m_rows, v_rows = self.caught_up(param[rows], m[rows], v[rows], last[rows], self.t - 1)
        m_rows *= self.beta1
        m_rows += (1 - self.beta1) * grad
        square = grad * grad
        square *= 1 - self.beta2
        v_rows *= self.beta2
        v_rows += square
        m[rows], v[rows] = m_rows, v_rows
        v_rows /= 1 - self.beta2 ** self.t
        np.sqrt(v_rows, out=v_rows)
        v_rows += self.eps
        m_rows *= self.lr / (1 - self.beta1 ** self.t)
        m_rows /= v_rows
        moved -= m_rows
        param[rows] = moved
        last[rows] = self.t

    def settle(self, name: str, param: np.ndarray) -> None:
        """Let all rows make up for the steps that they were left out of."""
        if name in self.last:
            self.drift(name, param, self.last.pop(name), self.t)

    def step(self, name: str, param: np.ndarray, grad: np.ndarray) -> None:
        m = self.m.setdefault(name, np.zeros_like(param))
        v = self.v.setdefault(name, np.zeros_like(param))
        m *= self.beta1
        m += (1 - self.beta1) * grad
        v *= self.beta2
        v += (1 - self.beta2) * grad * grad
        mhat = m / (1 - self.beta1 ** self.t)
        vhat = v / (1 - self.beta2 ** self.t)
        param -= self.lr * mhat / (np.sqrt(vhat) + self.eps)


def _forward(params: BowParams, ids_list, labels):
    """Words are projected through the linear layer before they are averaged, so
    that each occurrence costs one number per class, not one per dimension."""
    sizes = np.array([0 if ids is None else len(ids) for ids in ids_list], dtype=np.int64)
    ids = np.concatenate([np.empty(0, np.int64), *(ids for ids, n in zip(ids_list, sizes) if n)]).astype(np.int64)
    row, share = np.repeat(np.arange(len(sizes)), sizes), 1 / np.maximum(sizes, 1)[:, None]
    projected = params.fc @ params.emb.T
    z = np.stack([np.bincount(row, one[ids], len(sizes)) for one in projected], axis=1) * share + params.fc_b
    m = z.max(axis=1, keepdims=True)
    e = np.exp(z - m)
    s = e.sum(axis=1, keepdims=True)
    p = e / s
    y = np.asarray(labels, dtype=np.int64)
    loss = (np.log(s[:, 0]) + m[:, 0]) - z[np.arange(len(y)), y]
    right = np.argmax(z, axis=1) == y
    return (ids, row, share), z, p, y, loss, right


def _gradients(params: BowParams, ids_list: list, labels, train_embeddings: bool) -> dict[str, np.ndarray]:
    """Gradients summed over the rows, those of the embedding for ``words`` alone, and ``_stats`` [loss sum, right, rows]."""
    (ids, row, share), _, gz, y, loss, right = _forward(params, ids_list, labels)
    gz[np.arange(len(y)), y] -= 1.0
    words = np.flatnonzero(np.bincount(ids, minlength=len(params.emb)))
    by_word = np.stack([np.bincount(ids, one[row], len(params.emb))[words] for one in (gz * share).T], axis=1)
    found = {"fc": by_word.T @ params.emb[words], "fc_b": gz.sum(axis=0),
             "_stats": np.array([loss.sum(), right.sum(), len(y)], float)}
    if train_embeddings:
        learnt = words != params.pad_id
        found |= {"words": words[learnt], "emb": by_word[learnt] @ params.fc}
    return found


def _gradient_rows(found: dict[str, np.ndarray]) -> pd.DataFrame:
    """Gradients in the columns of ``GRAD_SCHEMA``."""
    words = found.get("words", [])
    return pd.DataFrame({"name": ["fc", "fc_b", "_stats"] + ["emb"] * len(words), "row": [0, 0, 0, *words],
                         "g": [found["fc"].ravel(), found["fc_b"], found["_stats"], *found.get("emb", [])]})


def gradient_job(rows: DataFrame, params: BowParams, train_embeddings: bool) -> DataFrame:
    """Per-task partial gradients (summed over rows, not yet averaged) and a
    stats row [loss sum, right, rows]."""
    bc = rows.sparkSession.sparkContext.broadcast(params)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prm = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            yield _gradient_rows(_gradients(prm, list(pdf["ids"]), pdf["label"], train_embeddings))
    return rows.select("ids", "label").mapInPandas(run, GRAD_SCHEMA)


def _arrays(params: BowParams, opt: Adam, name: str) -> np.ndarray:
    """A parameter and Adam's moments of it side by side, one row for each of its rows."""
    param = getattr(params, name)
    return np.concatenate([np.atleast_2d(part) for part in (
        param, opt.m.setdefault(name, np.zeros_like(param)), opt.v.setdefault(name, np.zeros_like(param)))], axis=1)


def _of_words(params: BowParams, opt: Adam, words: np.ndarray) -> tuple[BowParams, Adam]:
    """Copies for which ``words`` are the whole vocabulary."""
    at = np.flatnonzero(words == params.pad_id)
    own = BowParams(params.emb[words], params.fc.copy(), params.fc_b.copy(), int(at[0]) if len(at) else -1)
    moments = [{name: part[words] if name == "emb" else part.copy() for name, part in found.items()}
               for found in (opt.m, opt.v)]
    return own, Adam(opt.lr, opt.beta1, opt.beta2, opt.eps, opt.t, *moments)


def _blocks(name: str, rows: np.ndarray, changes: np.ndarray) -> pd.DataFrame:
    """``changes`` of ascending ``rows`` in the columns of ``CHANGE_SCHEMA``."""
    blocks, starts = np.unique(rows // BLOCK, return_index=True)
    cut = list(zip(starts, [*starts[1:], len(rows)]))
    return pd.DataFrame({"name": name, "block": blocks.astype(np.int32), "width": changes.shape[1],
                         "places": [(rows[i:j] % BLOCK).astype(np.int32).tobytes() for i, j in cut],
                         "changes": [changes[i:j].astype(np.float32).tobytes() for i, j in cut]})


def local_steps_job(rows: DataFrame, params: BowParams, opt: Adam, train_embeddings: bool,
                    batch_size: int) -> DataFrame:
    """Each task steps through its rows, in their order and ``batch_size`` at a time.
    Yields its changes of all parameters and moments, times its rows, with these
    in a last column, and a stats row [rows, steps times rows]."""
    names = ["fc", "fc_b"] + ["emb"] * train_embeddings
    bc = rows.sparkSession.sparkContext.broadcast((params, opt))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [pdf for pdf in batches if len(pdf)]
        if not parts:
            return
        before, before_opt = bc.value
        labels = np.concatenate([pdf["label"] for pdf in parts])
        ids = [np.asarray([] if row is None else row, np.int64) for pdf in parts for row in pdf["ids"]]
        words, at = np.unique(np.concatenate(ids), return_inverse=True)
        ids = np.split(at, np.cumsum([len(row) for row in ids])[:-1])
        own, own_opt = _of_words(before, before_opt, words)
        old = {name: _arrays(own, own_opt, name) for name in names}
        for start in range(0, len(ids), batch_size):
            part = slice(start, start + batch_size)
            _step(own, _gradients(own, ids[part], labels[part], train_embeddings), own_opt)
        own_opt.settle("emb", own.emb)
        seen = len(ids)
        yield _blocks("_stats", np.array([0]), np.array([[seen, seen * (own_opt.t - before_opt.t)]]))
        for name in names:
            change = (_arrays(own, own_opt, name) - old[name]) * seen
            places = words if name == "emb" else np.arange(len(change))
            if len(places):
                yield _blocks(name, places, np.column_stack([change, np.full(len(change), seen)]))
    return rows.select("ids", "label").mapInPandas(run, CHANGE_SCHEMA)


def summed_changes(changes: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """{name: (rows, sums of their changes)}, summed on the cluster block by block."""
    def add(found: pd.DataFrame) -> pd.DataFrame:
        width = int(found["width"].iloc[0])
        total, used = np.zeros((BLOCK, width)), np.zeros(BLOCK, bool)
        for places, values in zip(found["places"], found["changes"]):
            at = np.frombuffer(places, np.int32)
            total[at] += np.frombuffer(values, np.float32).reshape(-1, width)
            used[at] = True
        return _blocks(found["name"].iloc[0], found["block"].iloc[0] * BLOCK + np.flatnonzero(used),
                       total[used])

    summed = changes.groupBy("name", "block").applyInPandas(add, CHANGE_SCHEMA).toArrow().to_pandas()
    return {name: (np.concatenate([block * BLOCK + np.frombuffer(places, np.int32).astype(np.int64)
                                   for block, places in zip(found["block"], found["places"])]),
                   np.concatenate([np.frombuffer(values, np.float32) for values in found["changes"]]).reshape(
                       -1, int(found["width"].iloc[0])).astype(float))
            for name, found in summed.groupby("name")}


def apply_changes(params: BowParams, opt: Adam, summed: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
    """Move parameters and moments by the mean change of the tasks, weighted by their
    rows. Words that a task didn't have move there as steps without gradients move them."""
    if "_stats" not in summed:
        return
    seen, steps = summed.pop("_stats")[1][0]
    before, opt.t = opt.t, opt.t + round(steps / seen)
    for name, (rows, sums) in summed.items():
        old = _arrays(params, opt, name)
        param, width = getattr(params, name), old.shape[1] // 3
        if name == "emb":
            opt.drift(name, param, np.full(len(param), before), opt.t)
        new = _arrays(params, opt, name)
        missed = 1 - sums[:, -1:] / seen
        new[rows] = old[rows] + sums[:, :-1] / seen + missed * (new[rows] - old[rows])
        for i, part in enumerate((param, opt.m[name], opt.v[name])):
            np.atleast_2d(part)[:] = new[:, i * width:(i + 1) * width]


def summed_gradients(grads: DataFrame) -> pd.DataFrame:
    """Sum partial gradients across tasks on the cluster, whole arrays per
    (parameter, row): each row gathers at most one partial array per task, so
    the merge is bounded, and only parameter-sized rows reach the Spark driver."""
    merged = grads.groupBy("name", "row").agg(F.collect_list("g").alias("_parts"))
    total = F.aggregate(F.slice("_parts", 2, F.greatest(F.size("_parts") - 1, F.lit(0))),
                        F.element_at("_parts", 1), lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b))
    return merged.select("name", "row", total.alias("g")).toArrow().to_pandas()


def _one(summed: pd.DataFrame, name: str) -> np.ndarray | None:
    sub = summed[summed["name"] == name]
    return None if sub.empty else np.asarray(sub["g"].iloc[0], dtype=np.float64)


def _step(params: BowParams, found: dict[str, np.ndarray], opt: Adam) -> None:
    n = found["_stats"][2]
    opt.t += 1
    if len(found.get("words", [])):
        opt.step_rows("emb", params.emb, found["words"], found["emb"] / n)
    opt.step("fc", params.fc, found["fc"] / n)
    opt.step("fc_b", params.fc_b, found["fc_b"] / n)


def apply_step(params: BowParams, summed: pd.DataFrame, opt: Adam, train_embeddings: bool) -> tuple[float, float, float]:
    """One Adam update from summed gradients; a step whose slice held no rows
    changes nothing."""
    stats = _one(summed, "_stats")
    if stats is None or stats[2] == 0:
        return 0.0, 0.0, 0.0
    found = {"_stats": stats, "fc": _one(summed, "fc").reshape(params.fc.shape), "fc_b": _one(summed, "fc_b")}
    sub = summed[summed["name"] == "emb"]
    if train_embeddings and not sub.empty:
        found |= {"words": sub["row"].to_numpy(), "emb": np.stack(sub["g"].to_numpy())}
    _step(params, found, opt)
    return tuple(stats)


def evaluate_job(rows: DataFrame, params: BowParams) -> dict[str, tuple[float, float]]:
    """{split: (mean loss, accuracy)} for the given rows under ``params``."""
    bc = rows.sparkSession.sparkContext.broadcast(params)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prm = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            _, _, _, _, loss, right = _forward(prm, list(pdf["ids"]), pdf["label"])
            yield pd.DataFrame({"split": pdf["split"], "loss": loss, "right": right.astype(float)})
    out = rows.select("split", "ids", "label").mapInPandas(run, "split string, loss double, right double")
    res = out.groupBy("split").agg(F.avg("loss").alias("loss"), F.avg("right").alias("acc")).collect()
    return {r["split"]: (r["loss"], r["acc"]) for r in res}


def predict_job(rows: DataFrame, params: BowParams, key: str = "review_id") -> DataFrame:
    """(key, predicted, probabilities array<double>, one for each class)."""
    bc = rows.sparkSession.sparkContext.broadcast(params)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prm = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            _, z, p, _, _, _ = _forward(prm, list(pdf["ids"]), np.zeros(len(pdf), dtype=np.int64))
            yield pd.DataFrame({key: pdf[key], "predicted": np.argmax(z, axis=1).astype(np.int32),
                                "probabilities": list(p)})
    return rows.select(key, "ids").mapInPandas(run, f"{key} long, predicted int, probabilities array<double>")


def weights_frame(spark: SparkSession, params: BowParams) -> DataFrame:
    """Weights as rows (name, row, values)."""
    parts = {"emb": params.emb, "fc": params.fc, "fc_b": params.fc_b[None]}
    return spark.createDataFrame(pa.table({
        "name": pa.array([name for name, part in parts.items() for _ in part]),
        "row": pa.array([i for part in parts.values() for i in range(len(part))], pa.int32()),
        "values": pa.array([row for part in parts.values() for row in part], pa.list_(pa.float64()))}))


def read_weights(spark: SparkSession, path: str, pad_id: int = 1) -> BowParams:
    pdf = spark.read.parquet(path).toArrow().to_pandas()
    emb = pdf[pdf["name"] == "emb"].sort_values("row")
    fc = pdf[pdf["name"] == "fc"].sort_values("row")
    b = pdf[pdf["name"] == "fc_b"]
    return BowParams(np.stack(emb["values"].to_numpy()), np.stack(fc["values"].to_numpy()),
                     np.asarray(b["values"].iloc[0]), pad_id)
