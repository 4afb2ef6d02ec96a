"""Removal of word sequences that occurred earlier, by the hashes of their windows.

A document is compared with everything before it: earlier documents, by id, and its own
earlier words.  Every window of words is looked up among the earlier ones, and neighbouring
hits that continue one earlier place are merged into a factor.  The factors of at least
``window`` words that a relative Lempel-Ziv parse would find are among them, and so are the
duplicates that lie across the border of two such factors.

The corpus is dealt out in blocks.  Each window picks an anchor, the short sequence inside it
with the smallest hash, and equal windows pick equal anchors, so a block holds the windows
around one anchor in the order of the corpus, and a document needs only the blocks of its own
anchors.  A task streams through its blocks and keeps, of each block, the different windows
only.  An anchor with very many windows, such as a common phrase in changing surroundings,
has no block of its own: its windows are dealt out one by one.

Words are runs of characters other than the six ASCII white-space characters.  Null texts
have none.  Rows equal in id and text stand at the same place: neither is earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineforge.llm.repeats import merged_spans
from lineforge.llm.rolling import StretchHashes, mixed, runs_of_equals, window_minima
from lineforge.llm.staging import stage, utf8_values
from lineforge.llm.text_stats import WHITE_SPACE

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
TAG_BYTES = 8  # a window's hash, compared inside a block beside that of its anchor
# An anchor with more windows is crowded.  They are counted in the first part of every stretch of text.
CROWDED_WINDOWS = 1 << 18
# Every task knows the crowded anchors, so only this many (8 MB) are dealt out, the most crowded first.
# Any other anchor then has less than a millionth of all windows, and a block of its own.
MOST_CROWDED = 1 << 20
SAMPLE_BYTES, SAMPLE_SHARE = 1 << 16, 16

NO_ID = np.iinfo(np.int64).min  # stands for a null id inside tasks, and sorts first as null does

FACTOR = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("mark", T.IntegerType()), T.StructField("start", T.IntegerType()),
    T.StructField("size", T.IntegerType()), T.StructField("from_doc_id", T.LongType()), T.StructField("from_start", T.IntegerType())])
BLOCK = T.StructType([T.StructField("anchor", T.LongType()), *FACTOR.fields[:3], T.StructField("tags", T.BinaryType()), *FACTOR.fields[3:]])


def id_column(ids: np.ndarray, missing: np.ndarray | bool = False) -> pa.Array:
    return pa.array(ids, mask=(ids == NO_ID) | missing)


def window_anchors(hashes: StretchHashes, words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load the words and return the runs of windows with one anchor: anchors, first windows and their number."""
    import xxhash

    hashes.load(np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64))
    grams = hashes.windows(ANCHOR_WORDS)
    anchors = window_minima(grams, window - ANCHOR_WORDS + 1)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    return grams[anchors[first]].view(np.int64), first.astype(np.int32), np.diff(np.r_[first, len(anchors)])


def crowded_anchors(docs: DataFrame, window: int) -> np.ndarray:
    """Anchors with too many windows for one block, estimated from a sample: ``MOST_CROWDED`` at most."""
    stretch = SAMPLE_BYTES * SAMPLE_SHARE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, begin = StretchHashes(), 0
        for batch in batches:
            anchors, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for text in utf8_values(batch.column("text")):
                end = begin + len(text)
                for at in range(begin - begin % stretch, end, stretch):
                    words = text[max(at - begin, 0):max(at + SAMPLE_BYTES - begin, 0)].split()
                    if len(words) >= window:
                        anchor, _, count = window_anchors(hashes, words, window)
                        anchors.append(anchor)
                        counts.append(count)
                begin = end
            anchor, row = np.unique(np.concatenate(anchors), return_inverse=True)
            n = np.bincount(row, np.concatenate(counts), len(anchor)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(n)], names=["anchor", "n"])

    found = docs.select("text").mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    crowded = found.where(F.col("n") * SAMPLE_SHARE > CROWDED_WINDOWS).orderBy(F.desc("n"), "anchor").limit(MOST_CROWDED)
    return crowded.select("anchor").toPandas()["anchor"].to_numpy(np.int64)


def anchored_windows(docs: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    """``(anchor, doc_id, mark, start, tags, size, from_doc_id, from_start)``: runs of windows with one anchor.

    ``tags`` tells the windows of a run apart.  A run whose like a task has met at an earlier
    place is a factor already: it gets its ``size`` in words, that place and an anchor of
    its own, so a passage in very many documents doesn't gather in one block.  Each window of
    a crowded anchor is a run with an anchor made from its own hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = StretchHashes()
        for batch in batches:
            parts, rows, tags = [], [], []
            doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for row, text in enumerate(utf8_values(batch.column("text"))):
                words = text.split()
                if len(words) < window:
                    continue
                anchor, first, count = window_anchors(hashes, words, window)
                parts.append((anchor, first, count, hashes.stretches(first, first + count + window - 1)))
                tags.append(hashes.windows(window))
                rows.append(np.full(len(first), row, np.int32))
            if parts:
                anchor, start, count, digest = (np.concatenate(x) for x in zip(*parts, strict=True))
                at, tag = np.concatenate(rows), np.concatenate(tags)
                single = np.isin(anchor, crowded)
                if single.any():
                    run_of = np.repeat(np.arange(len(count)), np.where(single, count, 1))
                    nth = np.arange(len(run_of)) - np.searchsorted(run_of, run_of)
                    anchor, start, digest, at, single = anchor[run_of], start[run_of] + nth.astype(np.int32), digest[run_of], at[run_of], single[run_of]
                    count = np.where(single, 1, count[run_of])
                    digest[single] = tag[np.cumsum(count) - 1][single]
                    anchor[single] = mixed(mixed(anchor.view(np.uint64)) + digest).view(np.int64)[single]
                doc, mark = doc_ids[at], batch.column("mark").to_numpy()[at]
                order, run_of = runs_of_equals(start, mark, doc, digest, anchor)
                source = np.empty_like(order)
                source[order] = order[np.flatnonzero(np.r_[True, run_of[1:] != run_of[:-1]])][run_of]
                known = (doc != doc[source]) | (mark != mark[source]) | (start != start[source])
                anchor[known] = mixed(mixed(doc.astype(np.uint64)) + start.astype(np.uint64)).view(np.int64)[known]
                ends = np.concatenate([[0], TAG_BYTES * np.cumsum(count)]).astype(np.int32)
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(tag)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), id_column(doc), pa.array(mark), pa.array(start),
                     pc.if_else(pa.array(known), pa.scalar(b""), packed), pa.array((count + window - 1).astype(np.int32), mask=~known),
                     id_column(doc[source], ~known), pa.array(start[source], mask=~known)], names=BLOCK.names)

    return docs.select("doc_id", "mark", "text").mapInArrow(run, BLOCK)


class Windows:
    """Single windows in corpus order within their blocks: columns of equal length."""

    def __init__(self, anchor, tag, doc, mark, start):
        self.columns = (anchor, tag, doc, mark, start)

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Windows:
        lengths = np.array([len(x) for x in batch.column("tags").to_pylist()]) // TAG_BYTES
        tags = np.frombuffer(b"".join(batch.column("tags").to_pylist()), np.int64)
        begins = np.repeat(np.cumsum(lengths) - lengths, lengths)
        doc = batch.column("doc_id").fill_null(NO_ID)
        anchor, doc, mark, start = (np.repeat(x.to_numpy(zero_copy_only=False), lengths)
                                    for x in (batch.column("anchor"), doc, batch.column("mark"), batch.column("start")))
        return cls(anchor, tags, doc, mark, start + (np.arange(len(begins)) - begins).astype(np.int32))

    def take(self, rows) -> Windows:
        return Windows(*(c[rows] for c in self.columns))

    def after(self, before: Windows) -> Windows:
        return Windows(*(np.concatenate(pair) for pair in zip(before.columns, self.columns, strict=True)))


def factors(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, mark, start, size, from_doc_id, from_start)``: stretches of words and the earlier place they repeat.

    Factors of neighbouring anchors overlap by ``window - 1`` words, so windows across borders are among them.
    """
    blocks = anchored_windows(docs, window, crowded_anchors(docs, window)).repartition("anchor").sortWithinPartitions("anchor", "doc_id", "mark", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None  # the different windows of the last block, which may go on
        for batch in batches:
            whole = batch.column("size").is_valid()
            yield batch.filter(whole).select(FACTOR.names)
            batch = batch.filter(pc.invert(whole))
            if not batch.num_rows:
                continue
            new = Windows.of(batch)
            held = len(known.columns[0]) if known else 0
            rows = new.after(known) if known else new
            anchor, tag, doc, mark, start = rows.columns
            order, run_of = runs_of_equals(tag, anchor)  # equals stay in corpus order
            first = order[np.flatnonzero(np.r_[True, run_of[1:] != run_of[:-1]])]
            source = np.empty_like(order)
            source[order] = first[run_of]
            last = first[anchor[first] == anchor[-1]]
            known = rows.take(np.sort(last))

            again = np.flatnonzero((doc != doc[source]) | (mark != mark[source]) | (start != start[source]))
            again = again[again >= held]
            source = source[again]
            shift = start[again] - start[source]
            begins = np.flatnonzero(np.r_[True, (np.diff(again) != 1) | (np.diff(start[again]) != 1) | (np.diff(shift) != 0)
                                          | (np.diff(doc[again]) != 0) | (np.diff(doc[source]) != 0)]) if len(again) else again
            size = np.diff(np.r_[begins, len(again)]) + window - 1
            at, origin = again[begins], source[begins]
            yield pa.RecordBatch.from_arrays(
                [id_column(doc[at]), pa.array(mark[at]), pa.array(start[at]), pa.array(size, pa.int32()),
                 id_column(doc[origin]), pa.array(start[origin])], names=FACTOR.names)

    return blocks.mapInArrow(run, FACTOR)


def remove_earlier_sequences(docs: DataFrame, window: int = WINDOW_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, removed_spans, kept_text)``: every document less the words it repeats.

    ``kept_text`` joins the remaining words by single spaces.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("mark", F.hash("text"))
    spans = (factors(docs, window).groupBy("doc_id", "mark")
             .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"))).alias("spans"))
             .select(F.col("doc_id").alias("__doc_id"), F.col("mark").alias("__mark"), merged_spans(F.col("spans")).alias("spans")))
    joined = docs.join(stage(spans, "earlier-sequences"), F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("mark") == F.col("__mark")), "left")
    joined = joined.select("doc_id", F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("removed_spans"),
                           F.filter(F.split("text", WHITE_SPACE), lambda w: w != "").alias("words"))
    spans, words = F.col("removed_spans"), F.col("words")

    def piece(i):
        begin = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return F.slice(words, begin + 1, F.coalesce(F.get(spans, i)["start"], F.size(words)) - begin)

    kept = F.when(F.size(spans) == 0, words).otherwise(F.flatten(F.transform(F.sequence(F.lit(0), F.size(spans)), piece)))
    return joined.select("doc_id", F.size(words).cast("long").alias("n_words"), "removed_spans", F.array_join(kept, " ").alias("kept_text"))
