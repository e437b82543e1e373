"""Properties over generated inputs: positions equal Python's sort whatever
the data and partitioning, and decoding inverts encoding for known tokens."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sparktext.operators.ordering import global_rank
from sparktext.operators.vocab import build_vocab, decode, encode_tokens, token_frequencies

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(-5, 5)), min_size=1, max_size=60),
       parts=st.integers(1, 6))
def test_positions_equal_python_sort(spark, values, parts):
    rows = [(i, g, v) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "k long, g string, v int").repartition(parts)
    got = {r["k"]: r["position"] for r in global_rank(df, ["v", "k"], group=["g"], num_ranges=parts).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        want.update({r[0]: i for i, r in enumerate(members)})
    assert got == want


@SETTINGS
@given(docs=st.lists(st.lists(st.sampled_from(["x", "y", "z", "w", "<pad>"]), max_size=8), min_size=1, max_size=12))
def test_decoding_inverts_encoding_for_known_tokens(spark, docs):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "review_id long, tokens array<string>")
    vocab = build_vocab(token_frequencies(df), min_freq=1)
    decoded = {r["review_id"]: r["decoded"] for r in decode(encode_tokens(df, vocab, key="review_id"), vocab).collect()}
    assert decoded == dict(enumerate(docs))
