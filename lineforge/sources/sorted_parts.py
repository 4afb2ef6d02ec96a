"""Reading a sorted ``key<TAB>value`` output by key: which part holds what, and slices of a part.

A part's first and last line tell its range, so finding the parts for some keys costs two
small reads for each part, not a scan.  Inside a part, a line is found by bisection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.sources.files import filesystem, list_files

PART_SCHEMA = "location STRING, length BIGINT, first_k BIGINT, first_v BIGINT, last_k BIGINT, last_v BIGINT"
# No line with two 64-bit numbers is longer.
LINE_BYTES = 64
BLOCK_BYTES = 4 << 20

Pair = tuple[int, int]


def pair_of(line: bytes) -> Pair:
    k, v = line.split(b"\t")
    return int(k), int(v)


def _ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for location, length in zip(batch["location"], batch["length"], strict=True):
            fs, path = filesystem(location)
            with fs.open_input_file(path) as part:
                first = part.read_at(min(LINE_BYTES, length), 0).split(b"\n")[0]
                last = part.read_at(min(LINE_BYTES, length), max(length - LINE_BYTES, 0)).rstrip(b"\n").split(b"\n")[-1]
            rows.append((location, length, *pair_of(first), *pair_of(last)))
        yield pd.DataFrame(rows, columns=["location", "length", "first_k", "first_v", "last_k", "last_v"])


def sorted_parts(spark: SparkSession, path: str) -> pd.DataFrame:
    """Every part of a sorted output that holds lines, in order, with its first and last pair.

    One row per file reaches the driver, of which an output has 100,000 at most.
    """
    parts = list_files(spark, path).where(F.col("path").rlike(r"/part-[^/]*$") & (F.col("length") > 0))
    found = parts.select("location", "length").repartition(spark.sparkContext.defaultParallelism).mapInPandas(_ends, PART_SCHEMA).toPandas()
    number = found["location"].str.extract(r"part-(\d+)[^/]*$")[0].astype("int64")
    return found.assign(_number=number).sort_values(["_number", "location"]).drop(columns="_number").reset_index(drop=True)


def place_among(k: np.ndarray, v: np.ndarray, bounds_k: np.ndarray, bounds_v: np.ndarray, after_equal: bool) -> np.ndarray:
    """For each pair, how many of the sorted bounds lie before it (with ``after_equal``, or equal it)."""
    low, high = np.zeros(len(k), np.int64), np.full(len(k), len(bounds_k), np.int64)
    while (low < high).any():
        mid = np.minimum((low + high) // 2, len(bounds_k) - 1)
        below = (bounds_k[mid] < k) | ((bounds_k[mid] == k) & ((bounds_v[mid] <= v) if after_equal else (bounds_v[mid] < v)))
        open_ = low < high
        low, high = np.where(open_ & below, mid + 1, low), np.where(open_ & ~below, mid, high)
    return low


def line_start(part, length: int, pair: Pair) -> int:
    """The byte at which the first line that is not below ``pair`` begins, by bisection."""
    low, high = 0, length  # the answer begins in this range; ``low`` is the start of a line
    while low < high:
        mid = (low + high) // 2
        # The line around ``mid`` begins after the last line end before it.
        before = max(mid - LINE_BYTES, 0)
        start = max(before + part.read_at(mid - before, before).rfind(b"\n") + 1, low)
        line = part.read_at(min(LINE_BYTES, length - start), start).split(b"\n")[0]
        if pair_of(line) < pair:
            low = start + len(line) + 1
        else:
            high = start
    return min(low, length)


def read_slice(location: str, length: int, start: Pair | None, end: Pair | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of a part from ``start`` up to before ``end``, in blocks of two arrays; None leaves a side open."""
    from pyarrow import csv

    fs, path = filesystem(location)
    with fs.open_input_file(path) as part:
        at = line_start(part, length, start) if start else 0
        stop = line_start(part, length, end) if end else length
        while at < stop:
            block = part.read_at(min(BLOCK_BYTES, stop - at), at)
            block = block[:block.rfind(b"\n") + 1] or block
            at += len(block)
            table = csv.read_csv(pa.BufferReader(block), csv.ReadOptions(column_names=["k", "v"], use_threads=False),
                                 csv.ParseOptions(delimiter="\t"), csv.ConvertOptions(column_types={"k": pa.int64(), "v": pa.int64()}))
            yield table["k"].to_numpy(), table["v"].to_numpy()


def stored_values(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """``(k, v)`` of every pair stored under each distinct key ``k`` of ``keys``; v is null for a key that is not stored.

    Only parts whose range holds a requested key are read.  Pairs and keys meet in an inner
    join, so Spark can split a key with very many values over several tasks.
    """
    from lineforge.session import stage

    wanted = stage(keys.select("k").where("k is not null").distinct(), "requested-keys")
    parts = sorted_parts(spark, path)
    first, last = parts["first_k"].to_numpy(), parts["last_k"].to_numpy()

    def hit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(first) + 1, np.int64)
        for batch in batches:
            k = batch.column("k").to_numpy()
            # A key lies in the parts from the first that ends at or after it to the last that begins at or before it.
            np.add.at(seen, np.searchsorted(last, k, "left"), 1)
            np.add.at(seen, np.maximum(np.searchsorted(first, k, "right"), np.searchsorted(last, k, "left")), -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(np.cumsum(seen) > 0))], names=["part"])

    hits = sorted(r.part for r in wanted.mapInArrow(hit, "part long").distinct().collect())
    if not hits:
        return wanted.select("k", F.lit(None).cast("long").alias("v"))
    lines = spark.read.option("lineSep", "\n").text([parts["location"][i] for i in hits])
    stored = lines.select(F.substring_index("value", "\t", 1).cast("bigint").alias("k"), F.substring_index("value", "\t", -1).cast("bigint").alias("v"))
    missing = wanted.join(stored.select("k").distinct(), "k", "left_anti")
    return wanted.join(stored, "k").unionByName(missing.select("k", F.lit(None).cast("long").alias("v")))
