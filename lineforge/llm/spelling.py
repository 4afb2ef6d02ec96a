"""Groups spelling variants of words: typing errors, dropped and doubled letters, lost accents.

Two words are near if one inserted, deleted or replaced character turns one into the other.
Near words are found with permuterm rotations.  A terminator is put behind each word, and the
word is turned so that every character comes last once.  What stands before that last
character is a prefix that all words share which have another character in its place, and
which is itself a whole rotation of the word that lacks it.  Rotations are shuffled and sorted
by that prefix, and each range of equal prefixes is a group of words that are all near each
other, at most one for each letter of the alphabet.  No pairs are made: a word takes from
its group the number of others and the most frequent one.

Null and empty texts hold no words.  Texts are read whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.llm.staging import cut_lineage, row_chunks, stage, utf8_values

LETTERS = "a-zÀ-ÿ"
TERMINATOR = "$"
# Different words that a task counts before it hands the counts on, and bytes of text it reads at a time.
MOST_WORDS = 500_000
CHUNK_BYTES = 4 << 20
# Words that are turned, or found near others, at a time.
WORDS_AT_ONCE = 4096
WHOLE, FIRST, AGAIN = range(3)


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)`` of the runs of letters in all texts, with A to Z in lower case.

    Tasks count their words first, up to a bounded number of different ones at a time.
    """
    long_word = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def counted(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in row_chunks(batches, "__text", CHUNK_BYTES):
            for value in utf8_values(batch.column("__text")):
                words.update(long_word.findall(value.lower().decode()))  # bytes know no case but that of A to Z
            if len(words) > MOST_WORDS:
                yield counted(words)
                words.clear()
        yield counted(words)

    return (docs.select(docs[text].alias("__text")).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """The prefixes under which a word meets its near words, each with what it is to the word.

    ``WHOLE`` marks complete rotations.  Of the others, which lack their last character, those
    after an equal character are ``AGAIN``: removing either gives the same shorter word.
    """
    twice = 2 * (word + TERMINATOR)
    size = len(word)
    for i in range(size + 1):
        yield twice[i:i + size + 1], WHOLE
    for i in range(size):
        yield twice[i + 1:i + 1 + size], AGAIN if i and word[i] == word[i - 1] else FIRST


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)``: how many near words a word has, and the most frequent one.

    Words without near words are left out; of equally frequent ones the first by code points is taken.
    """
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, WORDS_AT_ONCE):
                part = batch.slice(start, WORDS_AT_ONCE)
                rows = [(prefix, role, word, n) for word, n in zip(*(c.to_pylist() for c in part.columns), strict=True)
                        for prefix, role in rotations(word)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names=["prefix", "role", "word", "n"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = []
        for _, group in groupby(rows, key=itemgetter(0)):
            members = list(group)
            if len(members) > 1:
                found += near_in_group(members)
            if len(found) >= WORDS_AT_ONCE:
                yield met(found)
                found = []
        yield met(found)

    def met(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)],
                                          names=["word", "n_near", "form", "form_n"])

    turned = words.select("word", "n").mapInArrow(turn, "prefix string, role long, word string, n long")
    ranges = turned.repartition("prefix").sortWithinPartitions("prefix")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    return (ranges.mapInArrow(meet, "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*"))


def near_in_group(members: list[tuple[str, int, str, int]]) -> Iterator[tuple[str, int, str, int]]:
    """``(word, near words, the most frequent one, its count)`` of every word under one prefix.

    Words that differ in a replaced character meet once; a longer and a shorter one may meet at
    several equal characters, of which the first counts.
    """
    top, second = sorted((-n, word) for _, _, word, n in members)[:2]
    firsts = sum(role == FIRST for _, role, _, _ in members)
    has_whole = any(role == WHOLE for _, role, _, _ in members)
    for _, role, word, _ in members:
        minus_n, best = second if word == top[1] else top
        others = firsts if role == WHOLE else len(members) - 1 - (has_whole and role == AGAIN)
        yield word, others, best, -minus_n


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``(word, form)`` links ends.

    Each round doubles the steps taken.  A form is more frequent than its word by a factor, so
    chains grow with the logarithm of the largest count only.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = cut_lineage(roots.join(further, "root", "left"))
        if stepped.where("further is not null").isEmpty():
            return roots
        roots = stepped.select("word", F.coalesce("further", "root").alias("root"))


def group_spellings(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2,
                    ratio: int = 10) -> DataFrame:
    """Every word of the texts with the spelling that it is a variant of.

    ``word`` and ``n``, its occurrences; ``n_near``, the number of its near words; ``form``, the
    most frequent near word if it occurs ``ratio`` times as often or more, else null, and
    ``form_n``, that word's occurrences; ``root``, the last word on following forms, or the
    word itself.  Shorter and rarer words than asked for are left out before all else.
    """
    words = stage(word_counts(docs, text, least_letters, least_count), "word-counts")
    is_form = F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))
    judged = stage(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "near-words")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
