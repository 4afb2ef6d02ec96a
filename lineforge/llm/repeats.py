"""Removal of long repeated byte strings, found with enhanced suffix arrays.

Every byte that lies in a string of ``length`` bytes which also starts anywhere else, in the
same document or another, is removed.

A suffix array of a whole corpus fits no machine, so the corpus is first dealt out by
content.  Each string of ``length`` bytes picks an anchor, the half-length string inside it
with the smallest hash; equal strings pick equal anchors.  The strings that share an anchor
form a slice of text, and slices with equal anchors meet in one task.  There

* equal slices are whole repeats and need no text;
* different slices are put into one suffix array, whose common-prefix intervals are
  scanned with a stack.  An interval is reported, with all its occurrences, if its
  occurrences can't all be extended to the left by the same byte.

An anchor with too many different slices for one suffix array is split further, into its
single strings, which are then counted like words.

Null texts are empty.  Rows are told apart by id and text, so rows without an id or with
the same one are handled by their texts; two rows equal in both are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineforge.llm.rolling import BYTE_VALUES, StretchHashes, mixed, runs_of_equals, window_minima
from lineforge.llm.staging import stage, utf8_values
from lineforge.llm.text_stats import WHITE_SPACE

LENGTH = 400
# Text that one suffix array covers, and the slices of one anchor that it may hold.
ARRAY_BYTES = 1 << 18
MOST_SLICES = 1000

ROW = ["doc_id", "mark"]


def anchored_slices(docs: DataFrame, length: int) -> DataFrame:
    """``(anchor, digest, doc_id, mark, start, size, copies)``: the slices of every document.

    Slices that a task meets more than once are known to repeat.  One of them, with their
    number, stands for all under their anchor; the others get an anchor of their own, so a
    passage in very many documents doesn't gather in one task.
    """
    half = length // 2
    names = ["anchor", "digest", "doc_id", "mark", "start", "size", "copies"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = StretchHashes()
        for batch in batches:
            parts, rows = [], []
            for row, text in enumerate(utf8_values(batch.column("text"))):
                if len(text) < length:
                    continue
                hashes.load(BYTE_VALUES[np.frombuffer(text, np.uint8)])
                grams = hashes.windows(half)
                anchors = window_minima(grams, length - half + 1)
                first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
                end = np.r_[first[1:], len(anchors)] - 1 + length
                # Slices are equal only if their anchor also stands at the same place.
                digest = hashes.stretches(first, end) + (anchors[first] - first).astype(np.uint64)
                parts.append((grams[anchors[first]].view(np.int64), digest.view(np.int64), first.astype(np.int32), (end - first).astype(np.int32)))
                rows.append(np.full(len(first), row, np.int32))
            if parts:
                anchor, digest, start, size = (np.concatenate(x) for x in zip(*parts, strict=True))
                row = np.concatenate(rows)
                order, run = runs_of_equals(digest, anchor)
                first = np.r_[True, run[1:] != run[:-1]]
                copies = np.full(len(order), 2, np.int32)
                copies[order[first]] = np.bincount(run)
                doc_id = batch.column("doc_id").take(pa.array(row))
                own = mixed(mixed(doc_id.fill_null(-1).to_numpy().astype(np.uint64)) + start.astype(np.uint64))
                anchor[order[~first]] = own.view(np.int64)[order[~first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(digest), doc_id, batch.column("mark").take(pa.array(row)),
                     pa.array(start), pa.array(size), pa.array(copies)], names=names)

    return docs.select("doc_id", "mark", "text").mapInArrow(
        run, "anchor long, digest long, doc_id long, mark int, start int, size int, copies int")


class SuffixArray:
    """Suffixes of several texts in order, with the lengths of their common prefixes."""

    def __init__(self, texts: list[bytes]):
        lengths = np.array([len(t) + 1 for t in texts])
        ends = np.cumsum(lengths)
        symbols = np.zeros(ends[-1], np.int32)
        inside = np.ones(ends[-1], bool)
        inside[ends - 1] = False
        symbols[inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int32) + 1
        self.text_of = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
        places = np.arange(ends[-1], dtype=np.int32)
        self.offset = places - np.repeat((ends - lengths).astype(np.int32), lengths)
        self.left = np.repeat(ends.astype(np.int32), lengths) - 1 - places  # bytes up to the text's end
        # A text's first byte has an unknown one before it, different from all others.
        self.before = np.where(self.offset > 0, np.roll(symbols, 1), -1 - places)

        # Sort by 1, 2, 4, ... symbols; every rank array also serves the common prefixes.
        ranks, span, longest = [symbols], 1, int(lengths.max())
        while span < longest:
            pairs = ranks[-1].astype(np.int64) << 32
            pairs[:-span] |= ranks[-1][span:] + 1
            order = np.argsort(pairs, kind="stable")
            pairs = pairs[order]
            rank = np.zeros_like(symbols)
            rank[order[1:]] = np.cumsum(pairs[1:] != pairs[:-1], dtype=np.int32)
            ranks.append(rank)
            span *= 2
        self.order = np.argsort(ranks[-1], kind="stable")
        here, there, shared = self.order[1:], self.order[:-1], np.zeros(len(self.order) - 1, np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            a, b = here + shared, there + shared
            ok = (a < len(symbols)) & (b < len(symbols))
            ok[ok] = ranks[level][a[ok]] == ranks[level][b[ok]]
            shared[ok] += 1 << level
        self.common = np.minimum(shared, np.minimum(self.left[here], self.left[there]))  # with the suffix before

    def repeats(self, length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Maximal repeats of ``length`` bytes or more: their length and all their places."""
        if not len(self.common):
            return
        long = np.r_[False, self.common >= length, False]
        begins, ends = np.flatnonzero(long[1:] & ~long[:-1]), np.flatnonzero(~long[1:] & long[:-1])
        before = self.before[self.order]
        for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
            # Where all occurrences follow the same byte, a longer repeat covers them.
            if (before[begin:end + 1] == before[begin]).all():
                continue
            stack = [(length, begin)]
            for i in range(begin, end + 1):
                depth, first = int(self.common[i]) if i < end else 0, i
                while stack and stack[-1][0] > depth:
                    size, first = stack.pop()
                    if i > first and not (before[first:i + 1] == before[first]).all():
                        yield size, self.order[first:i + 1]
                if depth and (not stack or stack[-1][0] < depth):
                    stack.append((depth, first))


def array_repeats(slices: DataFrame, length: int) -> DataFrame:
    """``(doc_id, mark, start, size)`` of all repeats among slices that share an anchor."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        array = SuffixArray(rows.column("content").to_pylist())
        # Repeats nest and overlap: what they cover is reported once, by stretches.
        edges = np.zeros(len(array.order) + 1, np.int64)
        for size, places in array.repeats(length):
            edges[places] += 1
            edges[places + size] -= 1
        covered = np.r_[0, np.cumsum(edges) > 0].astype(np.int8)
        at, ends = np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1)
        size = ends - at
        row = pa.array(array.text_of[at])
        start = rows.column("start").to_numpy()[array.text_of[at]] + array.offset[at]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").combine_chunks().take(row), rows.column("mark").combine_chunks().take(row),
             pa.array(start, pa.int32()), pa.array(size, pa.int32())], names=[*ROW, "start", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows whose anchor may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            anchors = held.column("anchor").to_numpy()
            if held.column("content").nbytes >= ARRAY_BYTES and anchors[0] != anchors[-1]:
                sizes = np.cumsum([len(x) for x in held.column("content").to_pylist()])
                edges = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
                start = 0
                for edge, after in zip(edges.tolist(), [*edges[1:].tolist(), None], strict=True):
                    if after is None or sizes[after - 1] - (sizes[start - 1] if start else 0) > ARRAY_BYTES:
                        yield found(held.slice(start, edge - start))
                        start = edge
                held = held.slice(start)
        if held is not None and held.num_rows:
            yield found(held)

    return slices.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "doc_id long, mark int, start int, size int")


def counted_repeats(slices: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many different slices: every string is a row of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = StretchHashes()
        for batch in batches:
            for row, text in enumerate(batch.column("content").to_pylist()):
                hashes.load(BYTE_VALUES[np.frombuffer(text, np.uint8)])
                strings = hashes.windows(length).view(np.int64)
                at = pa.array(np.full(len(strings), row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(strings), batch.column("doc_id").take(at), batch.column("mark").take(at),
                     pa.array(np.arange(len(strings), dtype=np.int32) + batch.column("start")[row].as_py())],
                    names=["string", *ROW, "start"])

    strings = slices.mapInArrow(run, "string long, doc_id long, mark int, start int")
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(repeated, "string").select(*ROW, "start", F.lit(length).alias("size"))


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, mark, start, size)``: stretches of ``docs(doc_id, mark, text)`` that repeat elsewhere."""
    anchor, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "digest")
    slices = (anchored_slices(docs, length).repartition("anchor")
              .withColumns({"copies": F.sum("copies").over(same),
                            "nth": F.row_number().over(same.orderBy("doc_id", "mark", "start"))})
              .withColumn("slices", F.sum((F.col("nth") == 1).cast("int")).over(anchor))
              .where("copies > 1 or slices > 1"))
    slices = stage(slices, "repeat-slices")
    whole = slices.where("copies > 1").select(*ROW, "start", "size")

    wanted = (slices.where("slices > 1 and nth = 1").groupBy(*ROW)
              .agg(F.collect_list(F.struct("anchor", "start", "size", "slices")).alias("wanted")))
    raw = F.col("text").cast("binary")
    content = F.transform("wanted", lambda s: F.struct(
        s["anchor"].alias("anchor"), s["start"].alias("start"), s["slices"].alias("slices"),
        F.substring(raw, s["start"] + 1, s["size"]).alias("content")))
    texts = stage(with_same_row(docs, wanted, "inner").select(*ROW, F.explode(content).alias("s")).select(*ROW, "s.*"), "repeat-texts")
    return (whole.union(array_repeats(texts.where(F.col("slices") <= MOST_SLICES), length))
            .union(counted_repeats(texts.where(F.col("slices") > MOST_SLICES), length)))


def with_same_row(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join ``other`` to the rows of ``docs`` that it came from."""
    other = other.withColumnsRenamed({"doc_id": "__doc_id", "mark": "__mark"})
    return docs.join(other, F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("mark") == F.col("__mark")), how).drop("__doc_id", "__mark")


def merged_spans(spans: Column) -> Column:
    """Overlapping and touching ``(start, end)`` spans joined, in order."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1),
                          F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (span["start"] <= F.get(done, F.size(done) - 1)["end"]), joined).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def whole_words(raw: Column, span: Column) -> Column:
    """Number of words of a text's bytes that lie in a span and are not cut by its ends."""
    # With the bytes next to the span, a word at an end is whole only if white space separates them.
    around = F.substring(raw, F.greatest(span["start"], F.lit(1)), span["end"] - span["start"] + F.when(span["start"] > 0, 2).otherwise(1))
    inner = F.make_valid_utf8(around.cast("string"))
    inner = F.when(span["start"] > 0, F.regexp_replace(inner, r"\A[^\x20\x09-\x0D]+", "")).otherwise(inner)
    inner = F.when(span["end"] < F.octet_length(raw), F.regexp_replace(inner, r"[^\x20\x09-\x0D]+\z", "")).otherwise(inner)
    return F.size(F.filter(F.split(inner, WHITE_SPACE), lambda word: word != ""))


def remove_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text", min_words: int = 0) -> DataFrame:
    """``docs`` with ``removed_spans``, the byte spans removed, and ``kept_bytes``, what is left.

    Repeats that overlap or touch form one span; spans with fewer than ``min_words`` whole words stay.
    Columns of these names are replaced.  A text without repeats is kept unchanged.
    """
    marked = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = marked.withColumn("mark", F.hash("text"))
    spans = (repeated_strings(marked, length).groupBy(*ROW)
             .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"))).alias("spans"))
             .select(*ROW, merged_spans(F.col("spans")).alias("spans")))
    spans = stage(spans, "repeat-spans").withColumnsRenamed({"doc_id": "__doc_id", "mark": "__mark", "spans": "__spans"})

    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    bounds = F.col("__spans")
    pieces = F.transform(F.sequence(F.lit(0), F.size(bounds)), lambda i: F.substring(
        raw, F.coalesce(F.get(bounds, i - 1)["end"], F.lit(0)) + 1,
        F.coalesce(F.get(bounds, i)["start"], F.octet_length(raw)) - F.coalesce(F.get(bounds, i - 1)["end"], F.lit(0))))
    kept = F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, piece))
    joined = docs.join(spans, F.col(doc_id).cast("long").eqNullSafe(F.col("__doc_id"))
                       & (F.hash(F.coalesce(F.col(text), F.lit(""))) == F.col("__mark")), "left")
    if min_words:
        joined = joined.withColumn("__spans", F.filter(bounds, lambda span: whole_words(raw, span) >= min_words))
    return (joined.withColumn("kept_bytes", F.when(bounds.isNull(), raw).otherwise(kept))
            .withColumn("removed_spans", F.coalesce(bounds, F.array().cast("array<struct<start:int,end:int>>")))
            .drop("__doc_id", "__mark", "__spans"))
