"""Merging new lines into an existing sorted output without sorting it again.

The existing parts are sorted, so only the new pairs are shuffled.  The first pairs of the
parts cut the keys into ranges.  Where many new pairs fall into one range, cuts between them
are added.  Each range is one task: it reads its slice of one old part, merges it with the
new pairs of the range and writes one new part.  Old pairs cross no network but that of the
storage, and a delivery that only adds keys at the end is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators.sorting import sort_by_key
from lineforge.plans.sort_job import MAX_PARTS
from lineforge.plans.validation import pairs_and_invalid_lines
from lineforge.session import stage
from lineforge.sinks.switch import write_and_switch
from lineforge.sinks.text import write_pairs
from lineforge.sources.paths import check_disjoint, overlaps, qualify
from lineforge.sources.sorted_parts import Pair, place_among, read_slice, sorted_parts

LOWEST = (-2**63, -2**63)
RANGE_SCHEMA = ("range BIGINT, location STRING, length BIGINT, start_k BIGINT, start_v BIGINT, end_k BIGINT, end_v BIGINT, "
                "k BIGINT, v BIGINT")


def merge_ranges(parts: list[tuple[str, int, Pair, Pair]], cuts: list[Pair]) -> list[tuple[Pair, str | None, int, Pair | None, Pair | None]]:
    """``(lower bound, part, its length, start, end)`` of each range, in order.

    ``parts`` are ``(location, length, first pair, last pair)`` in order, ``cuts`` sorted pairs.
    A range without an old slice has no part.  Bounds may be equal: pairs that equal them may
    go to any of these ranges.
    """
    ranges, cuts = [], sorted(cuts)
    for location, length, first, last in parts:
        while cuts and cuts[0] <= first:
            ranges.append((cuts.pop(0), None, 0, None, None))
        bound, start = first, None
        while cuts and cuts[0] <= last:
            cut = cuts.pop(0)
            if cut == bound:
                ranges.append((cut, None, 0, None, None) if start is None else (cut, location, length, start, cut))
            else:
                ranges.append((bound, location, length, start, cut))
            bound = start = cut
        ranges.append((bound, location, length, start, None))
    ranges += [(cut, None, 0, None, None) for cut in cuts]
    return [(LOWEST, *ranges[0][1:]), *ranges[1:]] if ranges else [(LOWEST, None, 0, None, None)]


def _to_ranges(bounds: list[Pair]):
    """Adds to new pairs the number of their range; pairs that equal several bounds are dealt out."""
    bounds_k, bounds_v = np.array(bounds, np.int64).reshape(-1, 2).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k, v = batch.column("k").to_numpy(), batch.column("v").to_numpy()
            last = place_among(k, v, bounds_k, bounds_v, after_equal=True) - 1
            first = np.minimum(place_among(k, v, bounds_k, bounds_v, after_equal=False), last)
            dealt = first + np.arange(len(k)) % (last - first + 1)
            yield pa.RecordBatch.from_arrays([pa.array(dealt), *batch.columns], names=["range", "k", "v"])
    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges each range's new pairs, which follow a row that names its old slice, into that slice."""
    def batch_of(k: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((v, k))
        return pa.RecordBatch.from_arrays([pa.array(k[order]), pa.array(v[order])], names=["k", "v"])

    old: Iterator = iter(())
    block_k = block_v = np.empty(0, np.int64)

    def merged(k: np.ndarray, v: np.ndarray) -> Iterator[pa.RecordBatch]:
        # All old pairs up to the last new one go out with the new ones.
        nonlocal block_k, block_v
        while True:
            if not len(block_k):
                block_k, block_v = next(old, (None, None))
                if block_k is None:
                    block_k = block_v = np.empty(0, np.int64)
                    break
            n = int(place_among(k[-1:], v[-1:], block_k, block_v, after_equal=True)[0])
            upto = int(place_among(block_k[-1:], block_v[-1:], k, v, after_equal=True)[0]) if n == len(block_k) else len(k)
            yield batch_of(np.concatenate([block_k[:n], k[:upto]]), np.concatenate([block_v[:n], v[:upto]]))
            block_k, block_v, k, v = block_k[n:], block_v[n:], k[upto:], v[upto:]
            if not len(k):
                return
        yield batch_of(k, v)

    def rest() -> Iterator[pa.RecordBatch]:
        nonlocal block_k, block_v
        if len(block_k):
            yield batch_of(block_k, block_v)
        for k, v in old:
            yield batch_of(k, v)
        block_k = block_v = np.empty(0, np.int64)

    for batch in batches:
        heads = set(np.flatnonzero(batch.column("k").is_null().to_numpy(zero_copy_only=False)).tolist())
        cuts = sorted({0, *heads, batch.num_rows})
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start in heads:
                yield from rest()
                head = {name: batch.column(name)[start].as_py() for name in batch.schema.names}
                pair = {side: (head[f"{side}_k"], head[f"{side}_v"]) if head[f"{side}_k"] is not None else None for side in ("start", "end")}
                old = read_slice(head["location"], head["length"], pair["start"], pair["end"]) if head["location"] else iter(())
                start += 1
            if start < end:
                new = batch.slice(start, end - start)
                yield from merged(new.column("k").to_numpy(), new.column("v").to_numpy())
    yield from rest()


def merged_pairs(spark: SparkSession, output: str, new: DataFrame) -> DataFrame:
    """All pairs of a sorted output and of ``new(k, v)``, in order; each partition is one range."""
    delivery = stage(sort_by_key(new.select("k", "v")), "delivery")
    firsts = delivery.groupBy(F.col("_metadata.file_path")).agg(F.min(F.struct("k", "v")).alias("first")).collect()
    cuts = sorted(tuple(row.first) for row in firsts)[1:]
    parts = [(p.location, p.length, (p.first_k, p.first_v), (p.last_k, p.last_v)) for p in sorted_parts(spark, output).itertuples()]
    ranges = merge_ranges(parts, cuts)
    if len(ranges) > MAX_PARTS:
        raise ValueError(f"the merged output would have more than {MAX_PARTS} parts, whose names are no longer in order; sort it anew")
    heads = spark.createDataFrame([(i, location, length, *(start or (None, None)), *(end or (None, None)), None, None)
                                   for i, (_, location, length, start, end) in enumerate(ranges)], RANGE_SCHEMA)
    dealt = delivery.mapInArrow(_to_ranges([r[0] for r in ranges]), "range BIGINT, k BIGINT, v BIGINT")
    return (heads.unionByName(dealt, allowMissingColumns=True)
            .repartitionById(len(ranges), F.col("range").cast("int"))
            .sortWithinPartitions("range", F.col("k").asc_nulls_first(), "v")
            .mapInArrow(_merge, "k BIGINT, v BIGINT"))


def merge_job(spark: SparkSession, output: str, source: str, quarantine: str) -> str | None:
    """Merge the valid lines of ``source`` into the sorted output at ``output``.

    Invalid lines go to ``quarantine`` with their file and byte offset.  The merged output takes
    the place of the old one when it is complete; a merge that fails leaves the old one as it
    was.  Returns where the old output went (see :mod:`lineforge.sinks.switch`).
    """
    for target in (output, quarantine):
        check_disjoint(spark, source, target)
    if overlaps(qualify(spark, output), qualify(spark, quarantine)):
        raise ValueError("the quarantine location overlaps the output location")
    pairs, invalid = pairs_and_invalid_lines(spark, source)
    invalid.write.mode("overwrite").parquet(quarantine)
    return write_and_switch(spark, output, lambda folder: write_pairs(merged_pairs(spark, output, pairs), folder))
