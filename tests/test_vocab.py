"""Vocabularies, encoding, decoding and coverage on rows built here."""

from collections import Counter

from sparktext.operators.vocab import build_vocab, decode, encode_tokens, token_frequencies, vocab_coverage

DOCS = [
    (1, "train", ["the", "cat", "the", "dog", "<unk>"]),
    (2, "train", ["the", "dog", "runs"]),
    (3, "train", []),
    (4, "valid", ["the", "bird", "cat"]),
    (5, "valid", None),
]


def _docs(spark):
    return spark.createDataFrame(DOCS, "review_id long, split string, tokens array<string>")


def test_frequencies_count_repeats(spark):
    df = _docs(spark).where("split = 'train'")
    got = {r["token"]: r["freq"] for r in token_frequencies(df).collect()}
    want = Counter(t for _, s, toks in DOCS if s == "train" and toks for t in toks)
    assert got == dict(want)


def test_vocab_specials_first_then_frequency_then_token(spark):
    freqs = token_frequencies(_docs(spark).where("split = 'train'"))
    rows = sorted((r["id"], r["token"], r["freq"]) for r in build_vocab(freqs, min_freq=1).collect())
    assert rows == [(0, "<unk>", 1), (1, "<pad>", 0), (2, "the", 3), (3, "dog", 2), (4, "cat", 1), (5, "runs", 1)]
    capped = sorted(r["token"] for r in build_vocab(freqs, min_freq=2).collect())
    assert capped == ["<pad>", "<unk>", "dog", "the"]
    sized = sorted(r["id"] for r in build_vocab(freqs, min_freq=1, max_size=2).collect())
    assert sized == [0, 1, 2, 3]


def test_encode_then_decode_round_trip(spark):
    docs = _docs(spark)
    vocab = build_vocab(token_frequencies(docs.where("split = 'train'")), min_freq=1)
    enc = {r["review_id"]: r["ids"] for r in encode_tokens(docs, vocab, key="review_id").collect()}
    assert enc[1] == [2, 4, 2, 3, 0]
    assert enc[3] == [] and enc[5] == []
    assert enc[4] == [2, 0, 4]
    encoded = encode_tokens(docs, vocab, key="review_id")
    dec = {r["review_id"]: r["decoded"] for r in decode(encoded, vocab).collect()}
    assert dec[2] == ["the", "dog", "runs"]
    assert dec[4] == ["the", "<unk>", "cat"]


def test_ids_alone_are_those_beside_the_tokens(spark):
    docs = _docs(spark).unionByName(spark.createDataFrame([(6, "valid", ["dog", "a", "the"] * 90)], _docs(spark).schema))
    vocab = build_vocab(token_frequencies(docs.where("split = 'train'")), min_freq=1)
    for unk in (0, -7):
        whole = encode_tokens(docs, vocab, key="review_id", carry=["split"], unk_id=unk)
        alone = encode_tokens(docs, vocab, key="review_id", carry=["split"], unk_id=unk, keep_tokens=False)
        assert alone.columns == ["review_id", "split", "ids"]
        assert sorted(alone.collect()) == sorted(whole.drop("tokens").collect())


def test_coverage_counts_unknown_occurrences(spark):
    docs = _docs(spark)
    vocab = build_vocab(token_frequencies(docs.where("split = 'train'")), min_freq=2)
    got = {r["split"]: (r["documents"], r["tokens"], r["unknown"]) for r in vocab_coverage(docs, vocab).collect()}
    # train: cat, runs unknown; <unk> is a vocabulary entry. valid: bird, cat unknown.
    assert got == {"train": (3, 8, 2), "valid": (2, 3, 2)}
