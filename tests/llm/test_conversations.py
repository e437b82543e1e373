"""Repair of conversations against a plain search over all edits."""

import hashlib
import itertools
import random

import pytest

from sparktext.llm import conversations

COLUMNS = ("conv", "no", "who", "said")
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}


def every_repair(codes, inserts):
    """(price, edits) of all ways to a sound conversation with at most ``inserts`` new turns."""
    found = []

    def go(i, last, price, edits, left):
        if i == len(codes) and last in ("", "a"):
            found.append((price, edits))
        if left:
            for role in "ua":
                if role in FOLLOWERS[last]:
                    go(i, role, price + 2, edits + "I", left - 1)
        if i < len(codes):
            code = codes[i]
            go(i + 1, last, price + 3, edits + "D", left)
            if code != "-":
                if code.lower() in FOLLOWERS[last]:
                    go(i + 1, code.lower(), price + code.isupper(), edits + "K", left)
                for role in "ua":
                    if role in FOLLOWERS[last]:
                        go(i + 1, role, price + 2 + code.isupper(), edits + "R", left)
    go(0, "", 0, "", inserts)
    return found


def test_edits_are_the_cheapest_and_least_of_all():
    for n in range(4):
        for codes in itertools.product("suaoUA-", repeat=n):
            assert conversations.cheapest_edits("".join(codes)) == min(every_repair(codes, n + 1))


@pytest.mark.parametrize("seed", range(20))
def test_pieces_give_the_same_edits_as_the_whole(seed):
    rng = random.Random(seed)
    codes = "".join(rng.choices("suaoSUAO-", weights=[1, 9, 9, 2, 1, 2, 2, 1, 2], k=60))
    size = rng.randint(1, 20)
    pieces = iter([codes[i:i + size] for i in range(0, 60, size)])
    assert conversations.plan_edits(pieces) == conversations.cheapest_edits(codes)


@pytest.fixture(scope="module")
def turns(spark):
    """Turns made up for this test."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
            (2, 5, "assistant", "Cut o"), (2, 7, "assistant", "Cut o"), (2, None, "user", " \t"), (2, 8, None, "x."),
            (3, 0, "user", None), (None, 1, "user", "Alone."), (None, 2, "assistant", "é" * 50_000 + ".")]
    return spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "conv long, no long, who string, said string, turn string, audit int").repartition(3)


def test_faults_edits_and_repaired_turns(turns):
    repairs = conversations.plan_repairs(turns, *COLUMNS)
    got = {r.conv: tuple(r)[1:] for r in repairs.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 1, 2, *min(every_repair("-A-o", 3))),
                   3: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    after = conversations.apply_repairs(turns, repairs, *COLUMNS).orderBy("conv", "number").collect()
    kept = [(r.conv, r.number, r.role) for r in after]
    assert kept[:2] == [(None, 0, "user"), (None, 1, "assistant")]
    assert [x for x in kept if x[0] == 1] == [(1, 0, "system"), (1, 1, "user"), (1, 2, "assistant")]
    lines = {}
    for r in after:
        lines.setdefault(r.conv, []).append(f"{r.role}:{r.text}")
    digests = {r.conv: r.repaired_sha256 for r in conversations.digest_repairs(turns, repairs, *COLUMNS).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines.get(c, [])).encode()).hexdigest() for c in (1, 2, 3, None)}


def test_no_turns_give_no_rows(turns):
    assert conversations.plan_repairs(turns.where("no > 100"), *COLUMNS).count() == 0
