"""Language of web pages from several kinds of evidence.

The text of a page gives a likelihood for each language. What all pages of the
table say by their texts then shows how far a declared language, an address
suffix and a host can be trusted. These counts come from grouped aggregation;
those of a host are smoothed by its domain's, and these by those of all pages.
Bayes' rule joins the evidence."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktext.llm.text import slices
from sparktext.sources.staging import stage

BLOCK_BYTES = 2 << 20
#: Hash buckets of byte trigrams.
BUCKETS = 1 << 15
#: Overlapping trigrams repeat what they say: a text counts as this many independent ones at most.
MAX_EVIDENCE = 50.0
#: Pages' worth of belief in the wider group when a host or domain has few pages.
PRIOR_PAGES = 5.0

#: What opens a part of a page that isn't shown, and what closes it.
HIDING = re.compile(r"<(!--|script\b|style\b)", re.I)
CLOSING = {"!--": re.compile("-->"), "script": re.compile(r"</script\s*>", re.I),
           "style": re.compile(r"</style\s*>", re.I)}
TAG = re.compile(r"<[^<>]*>")
DECLARED = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})\b", re.I)
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"


@dataclass(frozen=True)
class Model:
    """``weights[g, l]``: log-probability of trigram bucket ``g`` in language ``l``."""
    languages: tuple[str, ...]
    weights: np.ndarray


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The trigram buckets of all texts, and how many each text has. Runs of non-letters count as one space."""
    clean = [b" " + b" ".join(re.findall(rb"[a-z\x80-\xff]+", t.lower())) + b" " for t in texts]
    raw = np.frombuffer(b"".join(clean) + b"  ", np.uint8).astype(np.uint32)
    code = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761) >> np.uint32(17)
    return code, np.array([len(c) for c in clean])


def _count(languages: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for part in slices(batches, 1, BLOCK_BYTES):
            codes, lengths = _trigrams(part.column(1).to_pylist())
            number = np.repeat([languages.index(x) for x in part.column(0).to_pylist()], lengths)
            counts += np.bincount(number * BUCKETS + codes, minlength=counts.size).reshape(counts.shape)
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], ["counts"])
    return run


def fit(rows: DataFrame, key: str, text: str, label: str, max_texts: int = 10_000) -> Model:
    """Learn the trigrams of each language from a sample of about ``max_texts`` labelled texts.

    The sample holds the rows whose key hashes below a threshold, so it is the
    same in each run. Rows without label or text don't count."""
    labelled = rows.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    totals = labelled.groupBy(F.col(label).alias("label")).count().collect()
    languages = tuple(sorted(r["label"] for r in totals))
    if not languages:
        raise ValueError("no labelled texts to learn languages from")
    share = min(1.0, max_texts / sum(r["count"] for r in totals))
    sample = labelled.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    parts = sample.select(F.col(label).alias("label"), F.col(text).cast("binary").alias("text")).repartition(8) \
        .mapInArrow(_count(languages), "counts binary").collect()
    counts = sum(np.frombuffer(p.counts, np.int64).reshape(len(languages), BUCKETS) for p in parts) + 0.5
    return Model(languages, np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32))


def visible_text(page: str) -> str:
    """The page without comments, scripts, styles and tags. A part that is never closed is
    shown; its end is searched once, so the time grows with the length of the page."""
    shown, start, at, unclosed = [], 0, 0, set()
    while opened := HIDING.search(page, at):
        kind, at = opened[1].lower(), opened.end()
        closed = None if kind in unclosed else CLOSING[kind].search(page, at)
        if closed:
            shown.append(page[start:opened.start()])
            start = at = closed.end()
        else:
            unclosed.add(kind)
    return html.unescape(TAG.sub(" ", " ".join([*shown, page[start:]])))


def _score(weights: np.ndarray):
    """Mean log-likelihood of each text times its evidence, and the declared language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2, BLOCK_BYTES):
            pages = part.column(2).to_pylist()
            declared = [m[1].lower() if (m := DECLARED.search(page)) else "" for page in pages]
            texts = [visible_text(page).encode("utf-8", "replace") for page in pages]
            codes, lengths = _trigrams(texts)
            sums = np.add.reduceat(weights[codes], np.cumsum(lengths) - lengths, dtype=np.float64)
            evidence = np.where(lengths > 2, np.minimum(lengths / 3, MAX_EVIDENCE), 0)
            scores = sums / lengths[:, None] * evidence[:, None]
            offsets = np.arange(len(pages) + 1, dtype=np.int32) * weights.shape[1]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(declared),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(scores.ravel()))],
                ["key", "host", "declared", "scores"])
    return run


def _softmax(scores: list[Column]) -> list[Column]:
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    parts = [F.exp(s - top) for s in scores]
    total = reduce(lambda a, b: a + b, parts)
    return [p / total for p in parts]


def identify(rows: DataFrame, key: str, url: str, page: str, model: Model) -> DataFrame:
    """(key, language, probability, text_language, declared, host) for every row.

    Pages without text are judged by the other evidence. A null URL has an
    empty host, which is smoothed like any other. Ties go to the first language
    in alphabetical order. Rows with equal keys are judged one by one, though a
    page doesn't count as evidence for itself in its host's share."""
    languages, n = model.languages, len(model.languages)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), HOST, 1))
    pages = rows.select(F.col(key).alias("key"), host.alias("host"), F.coalesce(F.col(page), F.lit("")).alias("page"))
    kind = pages.schema["key"].dataType.simpleString()
    scored = pages.mapInArrow(_score(model.weights), f"key {kind}, host string, declared string, scores array<double>")
    score = [F.col("scores")[i] for i in range(n)]
    believed = stage(scored.select(
        "key", "host", "declared", "scores", F.substring_index("host", ".", -1).alias("suffix"),
        F.substring_index("host", ".", -2).alias("domain"), F.array(*_softmax(score)).alias("q")), "page-scores")

    def counts(*group: str) -> DataFrame:
        return believed.groupBy(*group).agg(F.array(*[F.sum(F.col("q")[i]) for i in range(n)]).alias(f"n_{'_'.join(group)}"))

    joined = believed
    for group in ("declared", "suffix", "domain", "host"):
        joined = joined.join(counts(group), group)
    overall = believed.agg(F.array(*[F.sum(F.col("q")[i]) for i in range(n)]).alias("n_all"),
                           F.count_distinct("declared").alias("v_declared"), F.count_distinct("suffix").alias("v_suffix"))
    joined = joined.crossJoin(F.broadcast(overall))

    def total(name: str) -> Column:
        return reduce(lambda a, b: a + b, [F.col(name)[i] for i in range(n)])

    def posterior(i: int) -> Column:
        own, everywhere = F.col("q")[i], F.col("n_all")[i]
        share = (everywhere + 1) / (total("n_all") + n)
        for level in ("n_domain", "n_host"):
            share = (F.greatest(F.col(level)[i] - own, F.lit(0.0)) + PRIOR_PAGES * share) / (
                F.greatest(total(level) - 1, F.lit(0.0)) + PRIOR_PAGES)
        said = [F.log((F.col(f"n_{x}")[i] + 0.5) / (everywhere + 0.5 * F.col(f"v_{x}"))) for x in ("declared", "suffix")]
        return score[i] + F.log(share) + said[0] + said[1]

    fused = joined.withColumn("fused", F.array(*[posterior(i) for i in range(n)]))
    names = F.array(*map(F.lit, languages))

    def best(values: str) -> Column:
        return F.get(names, (F.array_position(values, F.array_max(values)) - 1).cast("int"))

    return fused.select(
        F.col("key").alias(key), best("fused").alias("language"),
        F.greatest(*_softmax([F.col("fused")[i] for i in range(n)]), F.lit(0.0)).alias("probability"),
        best("scores").alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"), "host")
