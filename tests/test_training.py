"""The distributed gradient of the pooled classifier equals finite
differences of its mean loss, and one Adam step keeps '<pad>' at zero."""

import tracemalloc

import numpy as np
import pytest

from sparktext.operators import scoring
from sparktext.operators import training as T
from sparktext.plans import corpus
from sparktext.plans.vectors import normal_vector


def _setup(spark):
    rng = np.random.default_rng(2)
    emb = rng.normal(size=(6, 3))
    emb[1] = 0.0
    params = T.BowParams(emb, rng.normal(size=(2, 3)), rng.normal(size=2))
    rows = [([2, 3, 3], 1), ([4, 1, 1], 0), ([5], 1), ([], 0), ([2, 5, 4, 0], 0)]
    df = spark.createDataFrame(rows, "ids array<int>, label int").repartition(3)
    return params, rows, df


def _mean_loss(params, rows):
    _, _, _, _, loss, _ = T._forward(params, [r[0] for r in rows], [r[1] for r in rows])
    return loss.mean()


def test_gradient_matches_finite_differences(spark):
    params, rows, df = _setup(spark)
    summed = T.summed_gradients(T.gradient_job(df, params, train_embeddings=True))
    n = len(rows)
    grads = {(r["name"], r["row"]): np.asarray(r["g"]) / n for _, r in summed.iterrows()}
    eps = 1e-6
    for name, shape_of in (("fc", lambda p: p.fc), ("fc_b", lambda p: p.fc_b), ("emb", lambda p: p.emb)):
        target = shape_of(params)
        for idx in np.ndindex(target.shape):
            if name == "emb" and idx[0] == params.pad_id:
                continue
            up, down = params.copy(), params.copy()
            shape_of(up)[idx] += eps
            shape_of(down)[idx] -= eps
            numeric = (_mean_loss(up, rows) - _mean_loss(down, rows)) / (2 * eps)
            if name == "emb":
                got = grads.get(("emb", idx[0]), np.zeros(target.shape[1]))[idx[1]]
            else:
                got = grads[(name, 0)].reshape(target.shape)[idx]
            assert got == pytest.approx(numeric, abs=1e-6)


def test_adam_step_keeps_padding_row_zero(spark):
    params, _, df = _setup(spark)
    summed = T.summed_gradients(T.gradient_job(df, params, train_embeddings=True))
    before = params.copy()
    loss_sum, right, n = T.apply_step(params, summed, T.Adam(lr=0.01), train_embeddings=True)
    assert n == 5
    assert np.all(params.emb[params.pad_id] == 0.0)
    assert not np.allclose(params.fc, before.fc)
    frozen = before.copy()
    T.apply_step(frozen, summed, T.Adam(lr=0.01), train_embeddings=False)
    assert np.array_equal(frozen.emb, before.emb)


def test_generated_rows_are_those_of_the_weight_table(spark):
    table = scoring.weight_arrays(spark, [("emb", 7, 5)])["emb"]
    assert np.array_equal(scoring.GeneratedRows("emb", 5)[np.array([6, 0, 3, 3])], table[[6, 0, 3, 3]])
    assert scoring.GeneratedRows("emb", 5)[np.array([], dtype=int)].shape == (0, 5)


def test_texts_are_tokenized_once_for_vocabulary_and_ids(spark, tmp_path):
    # Reviews made up for this test.
    rows = [(i, "test" if i % 4 == 0 else "train", "pos" if i % 2 else "neg", f"Good film{i % 3}, said <unk>! " * (i % 5 + 1))
            for i in range(40)] + [(40, "train", "pos", None), (41, "test", "neg", ";:")]
    spark.createDataFrame(rows, "review_id long, split string, label string, text string").write.parquet(
        f"{tmp_path}/reviews.parquet")
    tokens, vocab = corpus.staged_tokens_and_vocab(spark, str(tmp_path))
    assert sorted(vocab.collect()) == sorted(corpus.review_vocab(spark, str(tmp_path)).collect())
    ids = corpus.review_ids(tokens, vocab)
    assert "regexp" not in ids._jdf.queryExecution().toString()
    whole = corpus.encode_reviews(spark, str(tmp_path)).select("review_id", "split", "label", "ids")
    assert sorted(ids.collect()) == sorted(whole.collect())


def test_words_without_a_vector_start_with_normal_values(spark):
    values = np.array([r["v"] for r in spark.range(400).selectExpr("concat('w', id) AS t").select(
        normal_vector("t").alias("v")).collect()])
    assert values.shape == (400, 50)
    assert abs(values.mean()) < 0.03 and abs(values.std() - 1) < 0.03
    assert len({tuple(v) for v in values}) == 400


def test_rows_left_out_of_steps_move_as_in_dense_steps():
    """Rows get gradients in some steps only; momentum moves them in the others too."""
    rng = np.random.default_rng(4)
    start = rng.normal(size=(9, 3))
    dense, sparse = T.Adam(lr=0.01), T.Adam(lr=0.01)
    full, own = start.copy(), start.copy()
    for _ in range(60):
        rows = np.flatnonzero(rng.random(9) < 0.2)
        grad = rng.normal(size=(len(rows), 3))
        dense.t += 1
        sparse.t += 1
        whole = np.zeros_like(start)
        whole[rows] = grad
        dense.step("emb", full, whole)
        sparse.step_rows("emb", own, rows, grad)
    sparse.settle("emb", own)
    assert np.abs(full - start).max() > 0.05
    assert np.allclose(own, full, atol=1e-6)
    assert np.allclose(sparse.m["emb"], dense.m["emb"]) and np.allclose(sparse.v["emb"], dense.v["emb"])


def test_a_task_sends_changes_of_its_own_words_alone(spark):
    """The vocabulary has 10,000 words, the rows three of them."""
    rows = spark.createDataFrame([(i, i % 2, [2 + i % 2, 9000]) for i in range(20)], "id long, label int, ids array<int>")
    params = T.BowParams(np.zeros((10_000, 2)), np.eye(2), np.zeros(2))
    summed = T.summed_changes(T.local_steps_job(rows.repartition(3), params, T.Adam(), True, 4))
    assert sorted(summed["emb"][0]) == [2, 3, 9000]
    assert set(summed["emb"][1][:, -1]) <= set(range(1, 21)) and summed["_stats"][1][0, 0] == 20


def test_a_step_holds_no_vector_for_each_occurrence():
    """200,000 occurrences of 500 words with 50 dimensions."""
    rng = np.random.default_rng(3)
    params = T.BowParams(rng.normal(size=(500, 50)), rng.normal(size=(2, 50)), np.zeros(2))
    ids = list(rng.integers(0, 500, (200, 1000)))
    tracemalloc.start()
    try:
        T._gradients(params, ids, np.arange(200) % 2, True)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 200_000 * 50 * 8 / 2
