"""Word pieces by greedy longest match, and approximate percentiles within
their rank bound, on rows built here."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from sparktext.operators.subword import UNK, piece_words, tokenize_pieces

PIECES = {"[UNK]": 0, "un": 5, "unaff": 6, "##aff": 7, "##able": 8, "##a": 9, "##ble": 10, "run": 11, "##ning": 12}


def segment(word):
    """The longest piece at each place, from left to right."""
    found, start = [], 0
    while start < len(word):
        fits = [("##" if start else "") + word[start:end] for end in range(len(word), start, -1)]
        piece = next((p for p in fits if p in PIECES), None)
        if piece is None:
            return [UNK]
        found.append(piece)
        start += len(piece) - 2 * (start > 0)
    return found


def test_random_words_are_cut_from_left_to_right(spark):
    rng = np.random.default_rng(1)
    parts = ["un", "unaff", "aff", "able", "a", "ble", "run", "ning", "x"]
    rows = [(i, ["".join(rng.choice(parts, rng.integers(1, 6))) for _ in range(5)]) for i in range(60)]
    rows += [(60, ["una" + "a" * 5000]), (61, ["run", "", "run"])]
    table = spark.createDataFrame([(i, p) for p, i in PIECES.items()], "id int, piece string")
    words = spark.createDataFrame(rows, "doc_id long, words array<string>")
    got = {r.doc_id: (r.pieces, r.ids) for r in tokenize_pieces(words, table, "doc_id").collect()}
    want = {i: [p for word in found for p in segment(word)] for i, found in rows}
    assert got == {i: (pieces, [PIECES[p] for p in pieces]) for i, pieces in want.items()}


def test_tokenize_pieces_in_order(spark):
    table = spark.createDataFrame([(i, p) for p, i in PIECES.items()], "id int, piece string")
    docs = spark.createDataFrame([(1, "Running, unaffable!"), (2, ""), (3, None)], "doc_id long, text string")
    rows = docs.select("doc_id", piece_words(F.col("text")).alias("words"))
    got = {r["doc_id"]: (r["pieces"], r["ids"]) for r in tokenize_pieces(rows, table, "doc_id").collect()}
    assert got[1] == (["run", "##ning", UNK, "unaff", "##able", UNK], [11, 12, 0, 6, 8, 0])
    assert got[2] == ([], []) and got[3] == ([], [])


def test_approximate_percentiles_stay_within_one_percent_of_rank(spark):
    from sparktext.plans.monitoring import _day
    rng = np.random.default_rng(4)
    t0 = dt.datetime(2026, 3, 2)
    values = rng.lognormal(4, 1, size=20000)
    rows = [("svc", t0 + dt.timedelta(seconds=int(i)), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "service string, ts timestamp, latency_ms double")
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], 2000)
    got = df.groupBy("service", _day().alias("day")).agg(q.alias("q")).first()["q"]
    ordered = np.sort(values)
    n = len(ordered)
    for p, v in zip((0.5, 0.95, 0.99), got):
        ranks = np.nonzero(ordered == v)[0]
        assert ranks.size and np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n
