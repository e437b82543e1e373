"""Repair of chat conversations whose turns are lost, empty, repeated, cut off or given to the wrong role.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. The cheapest edits that lead there are a shortest path through a
lattice of (turns read, role of the last turn kept)."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Prices of the edits. A truncated turn that stays costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Initials that may follow a role's initial; "^" stands before the first turn.
FOLLOWERS = {"^": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = "^a"
#: Initials of the roles that edits may give.
GIVEN = "ua"
#: The code of a turn that can't stay. Others have their role's initial ("o" for
#: other roles), in upper case if the turn is truncated.
MUST_GO = "-"
#: Turns that one search covers; longer conversations are searched piece by piece.
PIECE = 256
#: Result rows per Arrow batch.
BATCH = 256
#: The order of turns: those with equal numbers by role, the start of the text, and its digest.
ORDER = ("turn", "role", "start", "digest")


def _moves(code: str) -> list[tuple[str, int, str, str]]:
    """(edit, price, role before, role after) of every way past a turn."""
    moves = [("D", DELETE, before, before) for before in FOLLOWERS]
    if code != MUST_GO:
        role, more = code.lower(), TRUNCATED * code.isupper()
        for before, after in FOLLOWERS.items():
            moves += [("K", KEEP + more, before, role)] if role in after else []
            moves += [("R", REROLE + more, before, given) for given in GIVEN if given in after]
    return moves


MOVES = {code: _moves(code) for code in f"suaoSUAO{MUST_GO}"}
INSERTS = [("I", INSERT, before, given) for before, after in FOLLOWERS.items() for given in GIVEN if given in after]


def cheapest_edits(codes: str, start: str = "^", ends: str = COMPLETE) -> tuple[int, str] | None:
    """Price and initials of the cheapest edits from ``start`` to one of ``ends``; of equal prices, the least text.

    Two searches grow towards each other and stop once no unseen meeting point
    can be as cheap as the best one. Nodes of equal price are taken in the order
    of turns, so that free edits are seen in time. Two equally cheap ways to a node
    never begin with one another, so the least beginning and the least
    end of a path make the least whole."""
    n = len(codes)
    found = ({(0, start): (0, "")}, {(n, end): (0, "") for end in ends})
    heaps = ([(0, 0, start)], [(0, 0, end) for end in ends])
    settled: tuple[set, set] = (set(), set())
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        back = heaps[1][0][0] < heaps[0][0][0]
        _, passed, role = heappop(heaps[back])
        at = n - passed if back else passed
        if (at, role) in settled[back]:
            continue
        settled[back].add((at, role))
        price, edits = found[back][at, role]
        moves = [(1, *move) for move in MOVES[codes[at - back]]] if passed < n else []
        for step, edit, more, before, after in moves + [(0, *move) for move in INSERTS]:
            if role != (after if back else before):
                continue
            node = (at - step, before) if back else (at + step, after)
            label = (price + more, edit + edits if back else edits + edit)
            if node not in found[back] or label < found[back][node]:
                found[back][node] = label
                heappush(heaps[back], (label[0], passed + step, node[1]))
                if node in found[not back]:
                    total = label[0] + found[not back][node][0]
                    best = total if best is None else min(best, total)
    return min(((price + found[1][node][0], edits + found[1][node][1])
                for node, (price, edits) in found[0].items() if node in found[1]), default=None)


def plan_edits(pieces: Iterator[str]) -> tuple[int, str]:
    """The cheapest edits of a conversation whose codes come in pieces.

    After each piece the best way to every role is known, and what these ways share is final."""
    final, ways, piece = "", {"^": (0, "")}, next(pieces, "")
    while piece is not None:
        following = next(pieces, None)
        reached = {}
        for ends in FOLLOWERS if following is not None else [COMPLETE]:
            options = [(price + more[0], edits + more[1]) for start, (price, edits) in ways.items()
                       if (more := cheapest_edits(piece, start, ends))]
            if options:
                reached[ends] = min(options)
        shared = commonprefix([edits for _, edits in reached.values()])
        final += shared
        ways = {ends: (price, edits[len(shared):]) for ends, (price, edits) in reached.items()}
        piece = following
    return ways[COMPLETE][0], final + ways[COMPLETE][1]


def _describe(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Counts and cheapest edits of one conversation from its (_, turn, role, fault) in order."""
    counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    numbers: dict[str, int] = {}

    def pieces() -> Iterator[str]:
        before, codes = None, []
        for _, turn, role, fault in rows:
            if turn is not None and turn != numbers.get("last"):
                numbers.setdefault("first", turn)
                numbers["last"] = turn
                numbers["distinct"] = numbers.get("distinct", 0) + 1
            counts["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            code = before if before in ("s", "u", "a") else "o"
            if fault:
                counts[fault] += 1
                code = code.upper() if fault == "truncated" else MUST_GO
            codes.append(code)
            if len(codes) == PIECE:
                yield "".join(codes)
                codes = []
        yield "".join(codes)

    cost, audit = plan_edits(pieces())
    gaps = numbers["last"] - numbers["first"] + 1 - numbers["distinct"] if numbers else 0
    yield gaps, *counts.values(), cost, audit


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that one conversation has after its edits, which come in the first row."""
    before = "^"
    for edit in next(rows)[1]:
        _, _, role, text = (None, None, None, "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if before == "u" else "user"
        before = role[:1]
        yield role, text


def _numbered(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((number, role, text) for number, (role, text) in enumerate(_repaired(rows)))


def _digest(rows: Iterator[tuple]) -> Iterator[tuple[str]]:
    digest = hashlib.sha256()
    for number, (role, text) in enumerate(_repaired(rows)):
        digest.update(("\n" * (number > 0) + f"{role}:{text}").encode())
    yield digest.hexdigest(),


def _per_conversation(work: Callable[[Iterator[tuple]], Iterator[tuple]], names: list[str]):
    """Apply ``work`` to the rows of each conversation as they stream by, sorted by conversation."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            kind = first.schema.field(0).type
            rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
            found = ((key, *result) for key, group in groupby(rows, itemgetter(0)) for result in work(group))
            while part := list(islice(found, BATCH)):
                keys, *others = zip(*part)
                yield pa.RecordBatch.from_arrays([pa.array(keys, kind), *map(pa.array, others)], names)
    return run


def _turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in (role, text))
    return turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        role.alias("role"), F.left(text, F.lit(64)).alias("start"), F.md5(text).alias("digest"),
                        text.alias("text"))


def _run(rows: DataFrame, conversation: str, work: Callable, fields: str) -> DataFrame:
    kind = rows.schema["conversation"].dataType.simpleString()
    names = ["conversation", *(field.split()[0] for field in fields.split(", "))]
    return rows.mapInArrow(_per_conversation(work, names), f"conversation {kind}, {fields}").withColumnRenamed(
        "conversation", conversation)


def plan_repairs(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest edits that repair it.

    ``gaps`` counts the numbers missing between the first and the last turn. A turn is
    blank without any visible character, else a duplicate if an earlier turn has
    its role and text, else truncated if it doesn't end with a full stop, a question
    mark or an exclamation mark. ``illegal`` counts neighbours whose roles may not
    follow one another. ``audit`` has a letter for each edit: K keeps a turn, R gives it
    another role, D deletes it, I inserts an empty one; ``cost`` is their price.

    Nulls in role and text count as one space. Turns without a number come first,
    turns with equal numbers by role and text. Turns without a conversation
    form one. Texts stay out of the shuffles, and a conversation of any length passes
    through its task row by row."""
    rows = _turns(turns, conversation, turn, role, text)
    own = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
           .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    copies = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy("turn"))
    marked = rows.select("conversation", *ORDER, own.alias("own")).withColumn("copies", copies)
    fault = F.when((F.col("copies") > 1) & ~F.col("own").eqNullSafe("blank"), "duplicate").otherwise(F.col("own"))
    ordered = marked.withColumn("fault", fault).repartition("conversation").sortWithinPartitions(
        "conversation", *ORDER)
    return _run(ordered.select("conversation", "turn", "role", "fault"), conversation, _describe,
                "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _with_edits(turns: DataFrame, repairs: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of each conversation in order, after a row with its edits."""
    rows = _turns(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    edits = repairs.select(F.col(conversation).alias("conversation"), "audit")
    return rows.unionByName(edits, allowMissingColumns=True).repartition("conversation").sortWithinPartitions(
        "conversation", F.col("audit").isNull(), *ORDER).select("conversation", "audit", "role", "text")


def apply_repairs(turns: DataFrame, repairs: DataFrame, conversation: str, turn: str, role: str,
                  text: str) -> DataFrame:
    """(conversation, number, role, text) of every turn after the edits of ``plan_repairs``; numbers start at 0."""
    return _run(_with_edits(turns, repairs, conversation, turn, role, text), conversation, _numbered,
                "number long, role string, text string")


def digest_repairs(turns: DataFrame, repairs: DataFrame, conversation: str, turn: str, role: str,
                   text: str) -> DataFrame:
    """(conversation, repaired_sha256) of the ``role:text`` lines that each conversation has after its edits."""
    return _run(_with_edits(turns, repairs, conversation, turn, role, text), conversation, _digest,
                "repaired_sha256 string")
