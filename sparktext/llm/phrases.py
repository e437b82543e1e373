"""Phrases whose words occur together more often than apart.

Words are counted first. A frequent phrase has frequent words only, so these get
numbers, and phrases are counted as runs of numbers: sorted and packed they take a few
bytes each, however large the corpus is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktext.llm.rolling import mix
from sparktext.llm.text import slices
from sparktext.sources.staging import stage

BLOCK_BYTES = 4 << 20
#: Words whose phrases a task sorts at once, and words of a language for each group of phrases counted together.
BLOCK_WORDS, GROUP_WORDS = 1 << 21, 1 << 21
BREAK = b"."
TO_BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", BREAK * 9)
UNKNOWN_LANGUAGE = "und"
HALF = np.uint64(32)
PACKED = "lang string, longer boolean, part int, n int, packed binary"
COUNTS = "lang string, size int, phrase string, f long"


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """(language, words) of blocks of texts. Pieces are parted by full stops; empty words may stand at the ends."""
    for part in slices(batches, 1, BLOCK_BYTES):
        languages = part.column(0).to_pylist()
        texts = part.column(1).to_pylist()
        for language in dict.fromkeys(languages):
            text = BREAK.join([t for t, found in zip(texts, languages) if found == language] + [b""])
            text = text.lower().translate(TO_BREAKS).replace(BREAK, b" . ")
            yield language, pc.ascii_split_whitespace(pa.array([text], pa.string())).flatten().dictionary_encode()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word in each block, and of all its words together under null."""
    for language, words in _streams(batches):
        real = pc.invert(pc.is_in(words.dictionary, pa.array(["", BREAK.decode()])))
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))[real.to_numpy(zero_copy_only=False)]
        if len(counts):
            found = pa.concat_arrays([words.dictionary.filter(real), pa.nulls(1, pa.string())])
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found)), found,
                                              pa.array(np.append(counts, counts.sum()))], ["lang", "word", "n"])


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``keys`` in order, with the sums of their ``times``."""
    if not len(times):
        return keys, times
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    return keys[:, starts], np.add.reduceat(times[order], starts)


def _pack(keys: np.ndarray, times: np.ndarray) -> bytes:
    """Compress sorted keys and their times, equal bytes of all numbers side by side."""
    rows = np.vstack([np.diff(keys[:1], prepend=np.uint64(0)), keys[1:], times.astype(np.uint64)[None]])
    planes = rows.view(np.uint8).reshape(len(rows), -1, 8).transpose(0, 2, 1)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int, rows: int) -> np.ndarray:
    """Keys and, in the last row, their times."""
    planes = np.frombuffer(pa.decompress(packed, rows * n * 8, codec="zstd"), np.uint8).reshape(rows, 8, n)
    found = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]
    found[0] = np.cumsum(found[0], dtype=np.uint64)
    return found


def _packed_phrases(language: str, numbers: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Phrases of words with ``numbers``, which are 0 where phrases end: those of two
    words, and those of three with the word that follows, dealt to ``parts`` by these words."""
    first, second, third, fourth = (np.append(numbers[i:], np.zeros(i, np.uint64)) for i in range(4))
    pairs = (first << HALF) | second
    begins = (first > 0) & (second > 0)
    goes_on = begins & (third > 0)
    for longer, keys in ((False, pairs[begins][None]),
                         (True, np.stack([pairs[goes_on], ((third << HALF) | fourth)[goes_on]]))):
        keys, times = _summed(keys, np.ones(keys.shape[1], np.int64))
        dealt = mix(keys[0] ^ mix(keys[1] >> HALF)) if longer else mix(keys[0])
        part = (dealt % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        used, starts = np.unique(part[order], return_index=True)
        cuts = np.split(order, starts[1:]) if len(used) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array([longer] * len(used), pa.bool_()), pa.array(used),
             pa.array([len(cut) for cut in cuts], pa.int32()),
             pa.array([_pack(keys[:, cut], times[cut]) for cut in cuts], pa.binary())],
            ["lang", "longer", "part", "n", "packed"])


def _count_phrases(frequent, parts: dict[str, int]):
    """Count the phrases of frequent words, a block of each language at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        held = 0
        for language, words in _streams(batches):
            if language in frequent.value:
                number = pc.index_in(words.dictionary, value_set=frequent.value[language]).fill_null(-1).to_numpy() + 1
                waiting.setdefault(language, []).append(number.astype(np.uint32)[words.indices.to_numpy()])
                held += len(words)
            if held >= BLOCK_WORDS:
                for own, found in waiting.items():
                    yield from _packed_phrases(own, np.concatenate(found).astype(np.uint64), parts[own])
                waiting, held = {}, 0
        for own, found in waiting.items():
            yield from _packed_phrases(own, np.concatenate(found).astype(np.uint64), parts[own])
    return run


def _sum_phrases(frequent, least: int):
    """The phrases of one group that occur ``least`` times."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        language, longer = key[0].as_py(), key[1].as_py()
        found = np.hstack([_unpack(packed, n, 2 + longer) for n, packed in zip(
            rows["n"].to_pylist(), rows["packed"].to_pylist())])
        keys, times = _summed(found[:-1], found[-1].astype(np.int64))
        sizes = [(2, keys, times)]
        if longer:
            whole = (keys[1] & np.uint64(0xFFFFFFFF)) > 0
            sizes = [(3, *_summed(np.stack([keys[0], keys[1] >> HALF << HALF]), times)), (4, keys[:, whole], times[whole])]
        tables = []
        for size, keys, times in sizes:
            keys, times = keys[:, times >= least], times[times >= least]
            numbers = [half for row in keys for half in (row >> HALF, row & np.uint64(0xFFFFFFFF))][:size]
            words = [frequent.value[language].take(pa.array(number.astype(np.int64) - 1)) for number in numbers]
            tables.append(pa.table({
                "lang": pa.array([language] * len(times), pa.string()), "size": pa.array(np.full(len(times), size, np.int32)),
                "phrase": pc.binary_join_element_wise(*words, " "), "f": pa.array(times)}))
        return pa.concat_tables(tables)
    return run


def phrase_counts(rows: DataFrame, text: str, lang: str, least: int) -> DataFrame:
    """(lang, size, phrase, f) of all words and phrases that occur ``least`` times; size 0 counts the words of a language.

    The frequent words pass through the Spark driver, as each task needs them. Phrases are
    counted in groups by their first words, more groups in larger corpora."""
    texts = rows.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    words = stage(texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("f")).where((F.col("f") >= least) | F.col("word").isNull()), "frequent-words")
    found = words.orderBy(F.desc("f"), "word").toArrow().combine_chunks()
    totals = found.filter(pc.is_null(found["word"]))
    parts = {language: 1 + n // GROUP_WORDS for language, n in zip(totals["lang"].to_pylist(), totals["f"].to_pylist())}
    found = found.filter(pc.is_valid(found["word"]))
    frequent = rows.sparkSession.sparkContext.broadcast({
        language: found.filter(pc.equal(found["lang"], language))["word"].combine_chunks() for language in parts})
    phrases = texts.mapInArrow(_count_phrases(frequent, parts), PACKED).groupBy("lang", "longer", "part").applyInArrow(
        _sum_phrases(frequent, least), COUNTS)
    return words.select("lang", F.when(F.col("word").isNull(), 0).otherwise(1).alias("size"),
                        F.coalesce("word", F.lit("")).alias("phrase"), "f").unionByName(phrases)


def collocations(rows: DataFrame, text: str, lang: str, least: int = 30, best: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``best`` phrases of two to four words of each language.

    A phrase with ``a`` occurrences is cut in two where its score, the share of ``a`` in the mean
    count of the parts (``l`` and ``r``) in millionths, is lowest. Phrases inside a longer one with 80% of their
    occurrences are left out. ``n`` counts the words of the language.

    Phrases don't cross punctuation marks or line ends; letters A to Z count as small ones.
    Null texts have no words; texts without a language form one of their own."""
    counts = stage(phrase_counts(rows, text, lang, least), "phrase-counts")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"))
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("right"))
    parts = counts.where("size > 0")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("(2000000 * cast(a as decimal(19, 0))) div (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    starts = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("start")
    inner = phrases.where("size > 2").select("*", starts).select(
        "*", F.explode(F.sequence(F.lit(2), F.least(F.col("size") - 1, F.col("size") - F.col("start") + 1))).alias("long"))
    covered = inner.select("lang", F.array_join(F.slice(words, F.col("start"), F.col("long")), " ").alias("phrase"),
                           "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        "longer is null or 100 * cast(longer as decimal(19, 0)) < 80 * cast(a as decimal(19, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l",
                                              "cut.r", "n", "cut.score")
