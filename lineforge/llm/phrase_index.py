"""Benchmark decontamination with a positional inverted index of the training texts.

The index is made of segments, each covering a few thousand documents: for every term
the benchmark uses, the sorted positions at which the segment holds it.  A phrase is found
by intersecting these lists, each shifted by the term's place in the phrase, from the
rarest term on, so most phrases end at a list that is empty.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineforge.llm.staging import row_chunks, stage, utf8_values

WINDOW_WORDS = 10
SEGMENT_BYTES = 16 << 20
# The phrases are held by every task, so a benchmark must stay a benchmark.
MAX_BENCHMARK_BYTES = 256 << 20

_WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_LOWERED = bytes(b if (b := i + 32 if 0x41 <= i <= 0x5A else i) in _WORD_BYTES else 0x20 for i in range(256))


def phrase_words(text: bytes) -> list[bytes]:
    return text.translate(_LOWERED).split()


class Phrases:
    """The distinct windows of the benchmark items over a numbered vocabulary."""

    def __init__(self, items: list[tuple[object, bytes]], window: int):
        self.terms: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for item_id, text in items:
            ids = tuple(self.terms.setdefault(w, len(self.terms)) for w in phrase_words(text))
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(ids[i:i + window], set()).add(item_id)
        self.windows = list(owners)
        self.owners = [sorted(x, key=str) for x in owners.values()]


def read_phrases(items: DataFrame, window: int, item_id: str, text: str) -> Phrases:
    size = items.agg(F.coalesce(F.sum(F.octet_length(F.col(text))), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark texts hold {size} bytes; at most {MAX_BENCHMARK_BYTES} fit beside every task")
    rows = items.select(F.col(item_id).cast("string"), text).collect()
    return Phrases([(row[0], (row[1] or "").encode()) for row in rows], window)


SEGMENT = T.StructType([
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("word_counts", T.ArrayType(T.IntegerType())),
    T.StructField("terms", T.ArrayType(T.IntegerType())),          # terms present, ascending
    T.StructField("list_ends", T.ArrayType(T.IntegerType())),      # end of each term's list in positions
    T.StructField("positions", T.ArrayType(T.IntegerType())),      # word places in the segment, ascending per term
])


def gap_between(windows: list, slop: int) -> int:
    """Places between two documents, so that no match reaches from one into the next."""
    return max(map(len, windows), default=0) + 2 * slop


def build_index(docs: DataFrame, phrases: Phrases, doc_id: str = "doc_id", text: str = "text", slop: int = 0) -> DataFrame:
    """One row per segment with the positions of the phrases' terms.

    Documents follow each other with a gap longer than any phrase with its ``slop``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((phrases.terms, gap_between(phrases.windows, slop)))
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of_items, gap = shared.value
        number = terms_of_items.get
        for batch in row_chunks(batches, "text", SEGMENT_BYTES):
            counts, terms, places, base = [], [], [], 0
            for value in utf8_values(batch.column("text")):
                words = phrase_words(value)
                ids = np.array([number(w, -1) for w in words], np.int32)
                known = np.flatnonzero(ids >= 0)
                terms.append(ids[known])
                places.append(known + base)
                counts.append(len(words))
                base += len(words) + gap
            term, place = np.concatenate(terms), np.concatenate(places).astype(np.int32)
            order = np.argsort(term, kind="stable")
            present, sizes = np.unique(term, return_counts=True)
            row = [batch.column("doc_id"), pa.array(counts, pa.int32()), pa.array(present, pa.int32()),
                   pa.array(np.cumsum(sizes), pa.int32()), pa.array(place[order])]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in row], names=SEGMENT.names)

    return source.mapInArrow(run, SEGMENT)


def segment_matches(lists: dict[int, np.ndarray], window: tuple[int, ...], slop: int) -> np.ndarray:
    """Starts of ``window`` in a segment, each term at most ``slop`` words from its place."""
    if any(term not in lists for term in window):
        return np.empty(0, np.int32)
    order = sorted(range(len(window)), key=lambda i: len(lists[window[i]]))
    starts = lists[window[order[0]]] - order[0]
    for i in order[1:]:
        held = lists[window[i]]
        at = np.searchsorted(held, starts + (i - slop))
        starts = starts[(at < len(held)) & (held[np.minimum(at, len(held) - 1)] <= starts + (i + slop))]
        if not starts.size:
            break
    return starts


MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("n_words", T.IntegerType())]))


def find_phrases(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0, doc_id: str = "doc_id",
                 text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, n_words, matches)`` per document: where it holds ``window`` consecutive words of an item.

    An item with fewer words is one phrase.  With ``slop`` 0 matches are exact phrases; a larger
    value also finds phrases whose words each lie that many places off.  Null texts have
    no words, and items without words match nothing.
    """
    phrases = read_phrases(items, window, item_id, item_text)
    index = stage(build_index(docs, phrases, doc_id, text, slop), "phrase-index")
    shared = docs.sparkSession.sparkContext.broadcast((phrases.windows, phrases.owners))
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("matches", MATCHES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, owners = shared.value
        gap = gap_between(windows, slop)
        for batch in batches:
            for r in range(batch.num_rows):
                ids, counts, terms, ends, positions = (batch.column(i)[r].values for i in range(5))
                counts = counts.to_numpy()
                lists = dict(zip(terms.to_pylist(), np.split(positions.to_numpy(), ends.to_numpy()[:-1]), strict=False)) if len(terms) else {}
                bases = np.concatenate([[0], np.cumsum(counts + gap)[:-1]])
                found: dict[int, list] = {}
                for window_terms, items_of in zip(windows, owners, strict=True):
                    starts = segment_matches(lists, window_terms, slop)
                    if starts.size:
                        docs_of = np.searchsorted(bases, starts + slop, side="right") - 1
                        for d, start in zip(docs_of.tolist(), np.maximum(starts - bases[docs_of], 0).tolist(), strict=True):
                            found.setdefault(d, []).extend((i, start, len(window_terms)) for i in items_of)
                matches = [[{"item_id": i, "start": s, "n_words": n} for i, s, n in found.get(d, [])] for d in range(len(ids))]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), pa.array(matches, pa.list_(pa.struct(
                        [("item_id", pa.string()), ("start", pa.int32()), ("n_words", pa.int32())])))], names=schema.names)

    return index.mapInArrow(run, schema)
