"""Phrases and shared shingles against plain loops over small rows."""

import collections
import random
import re

import numpy as np
import pytest

from sparktext.llm import minhash, phrases
from tests.llm.helpers import frame, texts


def _runs(text, size):
    words = (text or "").encode().lower().split()
    runs = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    return frozenset(runs or ([tuple(words)] if words else []))


def _edited(rng, text, share):
    return " ".join(w + "x" * (rng.random() < share) for w in text.split(" "))


@pytest.fixture(scope="module")
def rows():
    """The odd rows, and copies of one text with more and more changes."""
    rng = random.Random(5)
    long = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(300))
    near = [_edited(rng, long, rng.choice([0, 0.005, 0.02, 0.04])) for _ in range(60)]
    return list(enumerate([*texts(1), *near, "a b", "A  b", "a b c"]))


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_similar_texts_are_linked_like_all_pairs(spark, rows, size, percent):
    sets = {i: _runs(text, size) for i, text in rows}
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in rows:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    got = minhash.near_duplicates(frame(spark, rows).repartition(4), "id", "body", size, percent).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) > 40


def test_signatures_differ_as_often_as_the_sets():
    rng = np.random.default_rng(3)
    distances = []
    for _ in range(200):
        shared = rng.integers(1 << 63, size=170).astype(np.uint64)
        own = rng.integers(1 << 63, size=30).astype(np.uint64)
        symbols = minhash.signatures([np.unique(np.r_[shared, own[:15]]), np.unique(np.r_[shared, own[15:]])])
        keys = minhash.index_keys(symbols)
        assert (keys[:, 0] == keys[:, 1]).any()
        distances.append((symbols[:, 0] != symbols[:, 1]).sum())
    assert abs(np.mean(distances) - 40 * 0.15) < 0.6


def test_no_rows_and_rows_without_words(spark):
    empty = frame(spark, [(0, "x")]).where("id < 0")
    assert minhash.near_duplicates(empty, "id", "body").count() == 0
    assert phrases.collocations(empty, "body", "key").count() == 0
    blank = frame(spark, [(4, None), (2, " \n"), (None, "")])
    got = minhash.near_duplicates(blank, "id", "body").collect()
    assert sorted((r.id or -1, r.n_shingles, r.component_id or -1) for r in got) == [(-1, 0, -1), (2, 0, 2), (4, 0, 4)]
    assert phrases.collocations(blank, "body", "key").count() == 0


def plain_collocations(rows, least, best):
    counts, total = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    found = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    inside = {(lang, words[i:i + k]) for (lang, words), n in found.items() for k in range(2, len(words))
              for i in range(len(words) - k + 1) if 100 * n >= 80 * counts[lang, words[i:i + k]]}
    ranked = collections.defaultdict(list)
    for (lang, words), a in found.items():
        if (lang, words) not in inside:
            score, k = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k)
                           for k in range(1, len(words)))
            ranked[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted((lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score) for lang, own in ranked.items()
                  for i, (score, a, phrase, left, right) in enumerate(sorted(own)[:best]))


@pytest.mark.parametrize("least,best", [(2, 10_000), (5, 7), (300, 5)])
def test_phrases_equal_a_count_of_all(spark, least, best):
    rng = random.Random(7)
    words = ["new", "York", "É", "the", "of", "x-1", "Tab\tbed", "end.", "stop,", "a!b", "\r\n", "  "]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, k=rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", "new york " * 3000)]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, body string, w1 int, f int")
    got = phrases.collocations(table.repartition(5), "body", "lang", least, best).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, least, best)


def test_phrases_dealt_to_many_groups_equal_a_count_of_all(spark, monkeypatch):
    monkeypatch.setattr(phrases, "GROUP_WORDS", 40)
    rng = random.Random(8)
    rows = [(rng.choice(["en", None]), " ".join(rng.choices(["a", "b", "c", "d,", "e"], k=30))) for _ in range(80)]
    table = spark.createDataFrame(rows, "lang string, body string").repartition(3)
    got = phrases.collocations(table, "body", "lang", 3, 10_000).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 3, 10_000)


def test_phrases_take_few_bytes_a_word():
    """Nearly all phrases of 300,000 words differ, so none can be counted together."""
    numbers = np.minimum(np.random.default_rng(2).zipf(1.3, 300_000), 50_000).astype(np.uint64)
    packed = [row for batch in phrases._packed_phrases("en", numbers, 3) for row in batch.to_pylist()]
    assert sum(row["n"] for row in packed if row["longer"]) > 200_000
    assert sum(len(row["packed"]) for row in packed) < 12 * len(numbers)
