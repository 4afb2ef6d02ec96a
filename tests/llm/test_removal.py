"""Removal of repeats against brute force over small made-up texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import TEXTS, prose

from lineforge.llm import relative_parse, repeats
from lineforge.llm.relative_parse import remove_earlier_sequences


def without_repeated_bytes(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append(bytes(np.frombuffer(text, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("most_slices", [1000, 1])
def test_repeated_bytes_go(docs, monkeypatch, most_slices):
    monkeypatch.setattr(repeats, "MOST_SLICES", most_slices)
    texts = [(t or "").encode() for _, t in TEXTS]
    got = repeats.remove_repeats(docs, 100)
    assert got.columns == [*docs.columns, "kept_bytes", "removed_spans"]
    assert sorted(bytes(r.kept_bytes) for r in got.collect()) == sorted(without_repeated_bytes(texts, 100))


@pytest.mark.parametrize("crowded_windows", [1 << 18, 1])
def test_words_of_earlier_sequences_go(docs, monkeypatch, crowded_windows):
    monkeypatch.setattr(relative_parse, "CROWDED_WINDOWS", crowded_windows)
    seen, want = {}, []
    for doc_id, text in sorted(TEXTS, key=lambda x: (x[0] is not None, x[0] or 0)):
        if doc_id is None:
            continue  # rows without an id have no order among themselves; these two share nothing
        words = [w.decode() for w in (text or "").encode().split()]  # at ASCII white space only
        gone = set()
        for i in range(len(words) - 19):
            place = seen.setdefault(tuple(words[i:i + 20]), (doc_id, i))
            if place != (doc_id, i):
                gone.update(range(i, i + 20))
        want.append((doc_id, len(words), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(r.doc_id, r.n_words, r.kept_text) for r in remove_earlier_sequences(docs).collect() if r.doc_id is not None]
    assert sorted(got) == sorted(want)


def test_windows_with_partly_equal_hashes_stay(spark):
    # Made-up words, chosen so that both texts have one anchor and hashes with the same first 5 bytes.
    middle = "f1 f2 f3 f4 f5 f6 p3305 of the same old phrase f7 f8 f9 f10 f11 f12"
    texts = [f"a2762 {middle} b627", f"a2050 {middle} b2821"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert sorted(r.kept_text for r in remove_earlier_sequences(docs).collect()) == sorted(texts)


def test_common_phrases_are_spread(spark, monkeypatch):
    monkeypatch.setattr(relative_parse, "CROWDED_WINDOWS", 1000)
    phrase = "p3305 of the same old phrase"  # has a small hash, so windows pick it as anchor
    docs = spark.createDataFrame([(i, f"{prose(i, 16)} {phrase} {prose(900 + i, 16)}") for i in range(400)], "doc_id long, text string")
    docs = docs.withColumn("mark", F.hash("text"))
    crowded = relative_parse.crowded_anchors(docs, 20)
    windows = relative_parse.anchored_windows(docs, 20, crowded).groupBy("anchor").agg(F.sum(F.octet_length("tags") / 8).alias("n"))
    assert len(crowded) and windows.agg(F.max("n")).first()[0] < 100


def test_empty_tables(docs):
    nothing = docs.limit(0)
    assert repeats.remove_repeats(nothing).count() == 0
    assert remove_earlier_sequences(nothing).count() == 0
