"""Quality rules that clean lines first and judge the document by what is left.

A line fails if it is full of punctuation marks, looks like navigation, or
carries boilerplate. Failing lines are removed, and a document that loses too
much of its text this way is rejected. Word and repetition statistics reject
short and repetitive documents before that. All of it is a projection: no
shuffle, and no Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktext.llm.text import words

#: Symbols that prose seldom holds.
MARKS = r"[#*$%&<>|{}~^\\]"
#: Characters that separate the entries of a menu.
SEPARATORS = "|»•"
#: Sentences and headings end in one of these.
ENDINGS = ".!?:;,…。！？'\")]»”"
#: Phrases of page furniture, in lower case: English, French, German and Spanish.
BOILERPLATE = ("accept all cookies", "accept cookies", "we use cookies", "cookie policy", "cookie settings",
               "privacy policy", "terms of use", "terms of service", "enable javascript", "all rights reserved",
               "sign up for our newsletter", "lorem ipsum", "tous droits réservés", "politique de confidentialité",
               "alle rechte vorbehalten", "datenschutzerklärung", "todos los derechos reservados",
               "política de privacidad")
#: Longer lines are paragraphs, which may mention a privacy policy without being one.
MAX_FURNITURE_WORDS = 20


def _occurrences(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def judged_lines(lines: Column, boilerplate: tuple[str, ...] = BOILERPLATE) -> Column:
    """Each of ``lines`` (line), and whether it is punctuation, navigation or boilerplate (fails).

    Lines are judged without ASCII whitespace at their ends, and blank ones
    pass. Where most characters take three bytes or more in UTF-8, as in scripts
    without spaces, two characters count as a word. Punctuation: three or more
    symbols or double exclamation marks, and more than one for four words.
    Navigation: two or more separators and one for three words at least, or
    three words at most that end no sentence. Boilerplate: a line of at most
    ``MAX_FURNITURE_WORDS`` words with one of the phrases."""
    def trimmed(line: Column) -> Column:
        return F.struct(line.alias("line"), F.btrim(line, F.lit(" \t\r\x0b\x0c")).alias("text"))

    def measure(x: Column) -> Column:
        spaced = F.regexp_count(x.text, F.lit(r"[^\x20\x09-\x0D]+"))
        dense = F.octet_length(x.text) > 2 * F.length(x.text)
        separators = sum((_occurrences(x.text, c) for c in SEPARATORS[1:]), _occurrences(x.text, SEPARATORS[0]))
        return F.struct(
            x.line.alias("line"), x.text.alias("text"),
            F.when(dense, F.greatest(spaced, F.ceil(F.length(x.text) / 2))).otherwise(spaced).alias("words"),
            (F.regexp_count(x.text, F.lit(MARKS)) + _occurrences(x.text, "!!") / 2).alias("marks"),
            separators.alias("separators"))

    def fails(x: Column) -> Column:
        symbols = (x.marks >= 3) & (x.marks * 4 > x.words)
        menu = (x.separators >= 2) & (x.separators * 3 >= x.words)
        entry = x.words.between(1, 3) & (F.length(x.text) <= 30) & ~F.contains(F.lit(ENDINGS), F.right(x.text, F.lit(1)))
        furniture = F.lit(False)
        for phrase in boilerplate:
            furniture = furniture | F.contains(F.lower(x.text), F.lit(phrase))
        return F.struct(x.line.alias("line"),
                        (symbols | menu | entry | ((x.words <= MAX_FURNITURE_WORDS) & furniture)).alias("fails"))

    return F.transform(F.transform(F.transform(lines, trimmed), measure), fails)


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a 3-word window that occurs again in the text.

    Windows are compared by 64-bit hashes. Only texts with a repeated window
    have theirs sorted; equal ones are then neighbours, and the words that the
    starts ``i`` cover are counted from the gaps between them."""
    hashed = frame.withColumn("_h", F.expr(
        "CASE WHEN size(_w) > 2 THEN transform(sequence(0, size(_w) - 3), "
        "i -> xxhash64(get(_w, i), get(_w, i + 1), get(_w, i + 2))) ELSE array() END"))
    ordered = hashed.withColumn("_s", F.expr(
        "CASE WHEN size(array_distinct(_h)) < size(_h) "
        "THEN sort_array(transform(_h, (h, i) -> struct(h, i))) ELSE array() END"))
    starts = ordered.withColumn("_r", F.expr(
        "sort_array(transform(filter(_s, (x, j) -> x.h <=> get(_s, j - 1).h OR x.h <=> get(_s, j + 1).h), x -> x.i))"))
    return starts.withColumn("n_repeat_words", F.expr(
        "aggregate(transform(_r, (x, j) -> least(3, coalesce(get(_r, j + 1) - x, 3))), 0L, (a, x) -> a + x)")) \
        .drop("_h", "_s", "_r")


def assess(rows: DataFrame, key: str, text: str, min_words: int = 50, max_repeat_pct: int = 50,
           max_lost_pct: int = 50) -> DataFrame:
    """One row per input row: statistics, verdict and cleaned text.

    ``key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_failed_lines, lost_chars, cleaned, kept``. ``word_chars``
    counts the code points in words and ``lost_chars`` those of removed lines.
    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_pct`` percent of them in repeated windows. ``kept``: not that,
    and at most ``max_lost_pct`` percent of the characters in words were in
    failing lines. A null text counts as empty, and is rejected."""
    base = rows.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_t"))
    split = base.withColumn("_w", words(F.col("_t")))\
        .withColumn("_full", F.filter(F.split("_t", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))) \
        .withColumn("_lines", judged_lines(F.split("_t", "\n", -1)))
    counted = _repeated_words(split).select(
        key, "n_repeat_words", F.size("_w").cast("long").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        F.regexp_count("_t", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long").alias("n_dup_lines"),
        F.expr("filter(_lines, x -> x.fails).line").alias("_removed"),
        F.expr("array_join(filter(_lines, x -> NOT x.fails).line, '\n')").alias("cleaned"))
    lost = F.length(F.regexp_replace(F.array_join("_removed", ""), r"[\x20\x09-\x0D]+", "")).cast("long")
    judged = counted.withColumn("lost_chars", lost).withColumn("n_failed_lines", F.size("_removed").cast("long")) \
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_pct))
    # A filter on the verdict would move below these steps and repeat them for
    # each word; it stays above an expression that isn't deterministic.
    once = F.monotonically_increasing_id() >= 0
    return judged.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_failed_lines",
        "lost_chars", "cleaned",
        (~F.col("base_failed") & (F.col("lost_chars") * 100 <= F.col("word_chars") * max_lost_pct)
         & once).alias("kept"))
