"""Statistics of a document's words, lines and symbols as column expressions.

Words are runs of characters other than the six ASCII white-space characters.  A null
text has no words.  Every expression stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def joined_hashes(column: str, apart: int) -> Column:
    """The hash of every element with the one ``apart`` places later, for those that have one."""
    pairs = F.transform(column, lambda h, i: F.xxhash64(h, F.get(column, i + apart)))
    return F.slice(pairs, 1, F.greatest(F.size(column) - apart, F.lit(0)))


def repeated_window_words(windows: Column) -> Column:
    """Number of words inside the windows whose hash occurs twice or more in ``windows``."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = let(placed, lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["i"])))
    # A window adds the words up to the next repeated window, eight at most.
    added = let(starts, lambda p: F.transform(
        p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))))
    return F.aggregate(added, F.lit(0), lambda total, x: total + x)


def with_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts below; a column of the same name is replaced.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (of ``#*$%&|<>``);
    ``n_marks`` (characters other than letters, their accents and vowel signs, digits and white space); ``n_lines``;
    ``n_dup_lines`` (lines with a word that equal an earlier one);
    ``n_repeat_words`` (words inside 8-word windows that occur twice or more).
    """
    whole = F.coalesce(docs[text], F.lit(""))
    df = docs.withColumn("__found", F.struct(
        F.filter(F.split(whole, WHITE_SPACE), lambda w: w != "").alias("words"),
        F.split(whole, "\n").alias("lines"),
        F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).alias("symbols"),
        F.length(F.regexp_replace(whole, r"[\p{L}\p{M}\p{N}\s]+", "")).alias("marks"),
    ))
    words, lines = F.col("__found.words"), F.col("__found.lines")
    # Hashes of 1, 2, 4 and 8 consecutive words, each from two of half the length.  Texts
    # that repeat no 4 words, nearly all, need no longer ones.
    df = df.withColumn("__one", F.transform(words, lambda w: F.xxhash64(w)))
    df = df.withColumn("__two", joined_hashes("__one", 1)).withColumn("__four", joined_hashes("__two", 2))
    df = df.withColumn("__windows", F.when(F.size(F.array_distinct("__four")) < F.size("__four"), joined_hashes("__four", 4)))
    repeated = F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"),
                      repeated_window_words(F.col("__windows"))).otherwise(F.lit(0))
    full_lines = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return df.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.aggregate(words, F.lit(0), lambda total, w: total + F.length(w)).cast("long"),
        "n_symbols": F.col("__found.symbols").cast("long"),
        "n_marks": F.col("__found.marks").cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": F.when(F.size(F.array_distinct(lines)) < F.size(lines), let(
            full_lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))).otherwise(F.lit(0)).cast("long"),
        "n_repeat_words": repeated.cast("long"),
    }).drop("__found", "__one", "__two", "__four", "__windows")


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its columns computed before any later filter, which would otherwise repeat their expressions."""
    return df.select(F.explode(F.array(F.struct("*"))).alias("computed")).select("computed.*")
