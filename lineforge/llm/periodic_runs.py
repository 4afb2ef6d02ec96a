"""Stretches of a text that repeat with a period, such as a sentence said over and over.

A run is a stretch of words in which words ``p`` apart are equal, ``p`` being the least such
number, that is at least twice as long as ``p`` and cannot be made longer.  Runs are found
with string synchronising sets.  At each scale ``t`` (2, 4, 8, ...) the hashes of ``t``-word
windows select positions by their next ``2 t`` words alone, so a repeated stretch is selected
alike wherever it stands.  Two selected positions with equal words after them propose their
distance as a period, and comparing words shows how far it holds.  Scale ``t`` finds the
periods from ``4 t`` to below ``8 t``.

Stretches with a period of ``t / 3`` or less select no position.  They are known from the
smaller scales, periods below 8 from a direct comparison, and a longer period can only hide in
them where two of them with the same repeated words meet; those periods follow from the shift
between both.

Words are runs of characters other than the six ASCII white-space characters.  Null and empty
texts have none.  Texts are read whole; a task holds a few numbers for each word of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lineforge.llm.staging import row_chunks, utf8_values

LEAST_WORDS = 12
DIRECT_PERIODS = range(1, 8)
NOT_PERIODIC = np.uint64(2**64 - 1)
CHUNK_BYTES = 2 << 20

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes, below the largest number."""
    x = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) >> np.uint64(1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` successive values."""
    blocks = np.full(-(-len(values) // width) * width, NOT_PERIODIC)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    up_to = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(from_here[:n], up_to[width - 1:width - 1 + n])


def equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays share."""
    n, at, width = min(len(a), len(b)), 0, 32
    while at < n:
        end = min(at + width, n)
        differs = a[at:end] != b[at:end]
        first = int(differs.argmax())
        if differs[first]:
            return at + first
        at, width = end, 2 * width
    return n


def run_around(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    back = equal_length(words[:at][::-1], words[:at + period][::-1])
    return at - back, at + period + equal_length(words[at:], words[at + period:])


def small_periods(words: np.ndarray) -> dict[tuple[int, int], int]:
    """``{(start, end): period}`` of runs with periods below 8."""
    runs = {}
    for period in DIRECT_PERIODS:
        equal = np.zeros(max(len(words) - period, 0) + 2, np.int8)
        equal[1:-1] = words[period:] == words[:-period] if len(words) > period else 0
        starts, ends = np.flatnonzero(np.diff(equal) == 1), np.flatnonzero(np.diff(equal) == -1)
        long = ends - starts >= period
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            runs.setdefault((start, end + period), period)
    return runs


def synchronised(names: np.ndarray, scale: int, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """The synchronising positions at a scale, given the hashes of all windows of ``scale`` words."""
    names = names.copy()
    for (start, end), period in runs.items():
        if 3 * period <= scale <= end - start:
            names[start:end - scale + 1] = NOT_PERIODIC
    least = sliding_minimum(names, scale + 1)
    n = len(least)
    return np.flatnonzero((least < NOT_PERIODIC) & ((names[:n] == least) | (names[scale:scale + n] == least)))


def proposed_periods(places: np.ndarray, context: np.ndarray, scale: int) -> tuple[dict[int, np.ndarray], bool]:
    """Positions by the distance to a later one with equal context, and whether any context occurs twice."""
    order = np.lexsort((places, context))
    places, context = places[order], context[order]
    found, apart, repeated = [], 1, False
    left = np.arange(len(places))
    while True:
        left = left[left + apart < len(places)]
        left = left[context[left] == context[left + apart]]
        repeated |= len(left) > 0
        distance = places[left + apart] - places[left]
        left, distance = left[distance < 8 * scale], distance[distance < 8 * scale]
        if not len(left):
            break
        fits = distance >= 4 * scale
        found.append(np.stack([distance[fits], places[left][fits]]))
        apart += 1
    if not found:
        return {}, repeated
    distance, at = np.concatenate(found, axis=1)
    return {int(period): np.sort(at[distance == period]) for period in np.unique(distance)}, repeated


def periods_between(words: np.ndarray, runs: dict[tuple[int, int], int]) -> Iterator[tuple[int, int]]:
    """``(position, period)`` for longer periods where two long runs with the same repeated words meet."""
    by_period: dict[int, list[tuple[int, int]]] = {}
    for (start, end), period in sorted(runs.items()):
        if end - start >= 12 * period:
            by_period.setdefault(period, []).append((start, end))
    for period, same in by_period.items():
        for (start, end), (next_start, next_end) in zip(same, same[1:], strict=False):
            if next_start > end:
                continue
            root = words[next_start:next_start + period]
            for at in range(end - 2 * period + 1, end - period + 1):
                if words[at] == root[0] and np.array_equal(words[at:at + period], root):
                    for place in range(at, start - 1, -period):
                        if 0 < next_start - place <= next_end - next_start:
                            yield place, next_start - place
                    break


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of 12 words or more, by start and then period.

    ``words`` holds one number for each word, equal for equal words.
    """
    runs = small_periods(words)

    def add(at: int, period: int) -> int:
        start, end = run_around(words, at, period)
        if end - start >= max(LEAST_WORDS, 2 * period):
            runs[start, end] = min(period, runs.get((start, end), period))
        return end - period

    names, scale = mixed(words.astype(np.uint64), np.uint64(0)), 1
    while len(names) > scale:
        names, scale = mixed(names[:-scale], names[scale:]), 2 * scale
        if len(words) < 8 * scale:  # no room for the least period of this scale
            break
        places = synchronised(names, scale, runs)
        context = mixed(names[places], names[places + scale])
        proposals, repeated = proposed_periods(places, context, scale)
        for period, at in proposals.items():
            i = 0
            while i < len(at):
                i = max(i + 1, int(np.searchsorted(at, add(int(at[i]), period))))
        if not repeated and not any(end - start >= 8 * scale for start, end in runs):
            break  # nothing of eight times this scale occurs twice
    for at, period in list(periods_between(words, runs)):
        add(at, period)
    return sorted(((start, end - start, period) for (start, end), period in runs.items() if end - start >= LEAST_WORDS),
                  key=lambda run: (run[0], run[2]))


def may_repeat(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The texts in which some six successive words occur twice, as they do in every run of 12 words."""
    names = mixed(words.astype(np.uint64), text.astype(np.uint64))
    two = mixed(names[:-1], names[1:])
    six = mixed(mixed(two[:-4], two[2:-2]), two[4:])
    order = np.argsort(six)
    return np.unique(text[order[1:][six[order[1:]] == six[order[:-1]]]])


def numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """One number for each word of several texts, and the number of its text."""
    number = {word: i for i, word in enumerate({word for words in texts for word in words})}
    sizes = [len(words) for words in texts]
    return (np.fromiter((number[word] for words in texts for word in words), np.int64, sum(sizes)),
            np.repeat(np.arange(len(texts)), sizes))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those of a run after its first period."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start] if start > at else []
        at = max(at, end)
    return kept + words[at:]


def collapse_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every document, its ``runs`` by start and then period, and ``collapsed``.

    ``collapsed`` holds the words, joined by one space, without those that a run repeats: of
    each run only the first period stays.
    """
    source = docs.select(*keep, docs[text].alias("__text"))
    schema = T.StructType([*(source.schema[name] for name in keep), T.StructField("runs", T.ArrayType(RUN, False), False),
                           T.StructField("collapsed", T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.struct([(f.name, pa.int64()) for f in RUN])
        for batch in row_chunks(batches, "__text", CHUNK_BYTES):
            texts = [value.split() for value in utf8_values(batch.column("__text"))]
            words, text_of = numbered(texts)
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for i in may_repeat(words, text_of).tolist():
                start, end = np.searchsorted(text_of, [i, i + 1])
                found[i] = find_runs(words[start:end])
            collapsed = [b" ".join(without_repeats(w, runs)) for w, runs in zip(texts, found, strict=True)]
            runs = pa.array([[dict(zip(RUN.names, one, strict=True)) for one in runs] for runs in found], pa.list_(run_type))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), runs, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                             names=schema.names)

    return source.mapInArrow(run, schema)
