"""Search for secrets with a trigram index.

Most patterns can only match where certain trigrams occur. Each pattern is
turned into a Boolean query over trigrams, posting lists of these trigrams are
built from the texts, and a pattern is then tried on those texts alone whose
postings satisfy its query. Patterns without mandatory trigrams are tried on
every text. Everything runs as DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as code, _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``kind`` of secret, its ``pattern``, and how many characters ``group`` must have at least."""
    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
#: Literal strings that a part of a pattern may stand for, before it is given up.
MAX_STRINGS = 64

#: A Boolean query: all of the clauses, any of a clause's alternatives, all of an alternative's trigrams.
Query = list[list[frozenset[str]]]


def _strings(op, value) -> set[str] | None:
    """All lower-cased strings that a part matches, None if there are many."""
    if op is code.LITERAL:
        return {chr(value).lower()}
    if op is code.AT:
        return {""}
    if op is code.IN and all(x is code.LITERAL for x, _ in value):
        return {chr(c).lower() for _, c in value}
    if op is code.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if op is code.SUBPATTERN:
        return _sequence(value[-1])
    if op in (code.MAX_REPEAT, code.MIN_REPEAT) and value[1] is not code.MAXREPEAT and value[1] <= 3:
        once = _sequence(value[2])
        return once and {"".join(x) for n in range(value[0], value[1] + 1) for x in _power(once, n)}
    return None


def _power(strings: set[str], n: int) -> list[list[str]]:
    return [[*x, s] for x in _power(strings, n - 1) for s in strings] if n else [[]]


def _sequence(parts) -> set[str] | None:
    found = {""}
    for op, value in parts:
        strings = _strings(op, value)
        if strings is None or len(found) * len(strings) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in strings}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams that every match of ``pattern`` must hold, in lower case.

    Stretches of the pattern that stand for a few literal strings give a clause
    each. An empty query is true of any text."""
    query: Query = []

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
            query.append(sorted((s for s in sets if not any(x < s for x in sets)), key=sorted))

    def walk(parts) -> None:
        run = {""}
        for op, value in parts:
            strings = _strings(op, value)
            if strings and len(run) * len(strings) <= MAX_STRINGS:
                run = {a + b for a in run for b in strings}
                continue
            close(run)
            run = strings or {""}
            if strings is None and op is code.SUBPATTERN:
                walk(value[-1])
            elif strings is None and op in (code.MAX_REPEAT, code.MIN_REPEAT) and value[0]:
                walk(value[2])
        close(run)

    walk(parser.parse(pattern))
    return query


def postings(rows: DataFrame, key: str, text: str, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index of ``trigrams``: (trigram, key) for every text that holds one, in any case."""
    lower = rows.select(F.col(key).alias("key"), F.lower(F.col(text)).alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "key")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(key, kinds): the patterns whose trigram query the postings of a key satisfy."""
    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query: Query) -> Column:
        result = F.lit(True)
        for clause in query:
            any_ = F.lit(False)
            for alternative in clause:
                wanted = F.array(*map(F.lit, sorted(alternative)))
                any_ = any_ | (F.size(F.array_except(wanted, F.col("held"))) == 0)
            result = result & any_
        return result

    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """The leftmost non-overlapping matches that are long enough, as structs.

    The text between matches and the matches add up to the positions, in code points."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = whole if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    joined = F.transform(F.arrays_zip(between.alias("gap"), whole.alias("match"), tested.alias("tested")),
                         lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("match"),
                                            F.length(x["tested"]).alias("tested")))
    kind = "struct<start:int,rank:int,end:int,kind:string>"
    placed = F.aggregate(
        joined, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + F.coalesce(x["match"], F.lit(0))).alias("at"),
            F.when(x["tested"] >= rule.min_length, F.array_append(acc["found"], F.struct(
                (acc["at"] + x["gap"]).alias("start"), F.lit(rank).alias("rank"),
                (acc["at"] + x["gap"] + x["match"]).alias("end"), F.lit(rule.kind).alias("kind"))))
            .otherwise(acc["found"]).alias("found")))
    return placed["found"]


def _quick_pattern(rule: Rule) -> str:
    """What a text must match to hold a long enough match of a rule that is one repeated class."""
    parts = list(parser.parse(rule.pattern))
    repeated = len(parts) == 1 and parts[0][0] is code.MAX_REPEAT and rule.pattern.endswith("]+")
    return f"{rule.pattern[:-1]}{{{rule.min_length}}}" if repeated else rule.pattern


def find_secrets(rows: DataFrame, key: str, text: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(key, secrets): for every row the spans found, ordered by start, then by the rules' order.

    ``secrets`` is an array of (start, rank, end, kind), in code points with the
    end exclusive. Matches of one rule don't overlap; those of different rules
    may. Null and empty texts have no secrets. Rows with equal keys are
    searched one by one."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    texts = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    trigrams = sorted({t for query in queries.values() for clause in query for x in clause for t in x})
    if trigrams:
        found = candidates(postings(texts, "key", "text", trigrams), queries).select(F.col("key").alias("_key"), "kinds")
        texts = texts.join(found, F.expr("key <=> _key"), "left")
    else:
        texts = texts.withColumn("kinds", F.lit(None).cast("array<string>"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = []
    for rank, rule in enumerate(rules):
        tried = F.array_contains("kinds", F.lit(rule.kind)) if rule.kind in queries else \
            F.col("text").rlike(_quick_pattern(rule))
        spans.append(F.when(tried, _matches(F.col("text"), rule, rank)).otherwise(none))
    return texts.select(F.col("key").alias(key), F.sort_array(F.flatten(F.array(*spans))).alias("secrets"))


def span_list(secrets: Column, kinds: Sequence[str] | None = None) -> Column:
    """The spans, or those of some ``kinds``, as ``kind:start:end`` with commas between."""
    if kinds:
        secrets = F.filter(secrets, lambda x: x["kind"].isin(*kinds))
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_of(secrets: Column, kind: str) -> Column:
    return F.size(F.filter(secrets, lambda x: x["kind"] == kind)).cast("long")
