"""Verification of a written sort output.

Reads a ``key<TAB>value`` text dataset in file-name order and reports, per file,
its line count, first and last pair, and how many of its lines are smaller than
the line before them (the first line is compared with the previous file's last).
A globally sorted dataset has no such line.

No line is shuffled: each task walks its input splits in scan order and keeps
one summary per split (count, first and last pair, descents inside the split).
Descents across split and file boundaries are then found on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineforge.functions.numbers import parse_long
from lineforge.sources.text import decoded_file_path, part_order, scan_text, strip_cr

_SPLIT_SCHEMA = ("_h1 BIGINT, _h2 INT, split_start BIGINT, n_rows BIGINT, first_k BIGINT, first_v BIGINT, "
                 "last_k BIGINT, last_v BIGINT, descents BIGINT")


def _summarize_splits(batches):
    """Per task: one summary row per input split, rows taken in scan order."""
    import numpy as np
    import pandas as pd

    def emit(state):
        return pd.DataFrame([state])

    state = None  # the open split: key and running summary
    for batch in batches:
        if len(batch) == 0:
            continue
        h1 = batch["_h1"].to_numpy()
        h2 = batch["_h2"].to_numpy()
        st = batch["split_start"].to_numpy()
        k = batch["k"].to_numpy()
        v = batch["v"].to_numpy()
        size = len(batch)
        new = np.empty(size, dtype=bool)
        new[0] = state is None or (h1[0], h2[0], st[0]) != (state["_h1"], state["_h2"], state["split_start"])
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1]) | (st[1:] != st[:-1])
        # A descent is a row below the row before it in the same split.
        below = np.zeros(size, dtype=bool)
        below[1:] = ((k[1:] < k[:-1]) | ((k[1:] == k[:-1]) & (v[1:] < v[:-1]))) & ~new[1:]
        if not new[0]:
            below[0] = (k[0] < state["last_k"]) or (k[0] == state["last_k"] and v[0] < state["last_v"])
        starts = list(np.flatnonzero(new))
        bounds = ([0] if not new[0] else []) + starts + [size]
        frames = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            if hi <= lo:
                continue
            count, desc = hi - lo, int(below[lo:hi].sum())
            if lo == 0 and not new[0]:
                state["n_rows"] += count
                state["descents"] += desc
                state["last_k"], state["last_v"] = int(k[hi - 1]), int(v[hi - 1])
                continue
            if state is not None:
                frames.append(emit(state))
            state = {"_h1": int(h1[lo]), "_h2": int(h2[lo]), "split_start": int(st[lo]), "n_rows": count,
                     "first_k": int(k[lo]), "first_v": int(v[lo]), "last_k": int(k[hi - 1]),
                     "last_v": int(v[hi - 1]), "descents": desc}
        if frames:
            yield pd.concat(frames, ignore_index=True)
    if state is not None:
        yield emit(state)


def check_sorted_output(spark: SparkSession, path: str) -> DataFrame:
    """``file_index, n_rows, first_k, first_v, last_k, last_v, out_of_order`` for each data file."""
    raw = scan_text(spark, path)
    file_path = decoded_file_path()
    line = strip_cr(F.col("value"))
    keys = [F.xxhash64(file_path).alias("_h1"), F.hash(file_path).alias("_h2")]
    rows = raw.select(*keys, F.col("_metadata.file_block_start").alias("split_start"),
                      parse_long(F.substring_index(line, "\t", 1), "written key").alias("k"),
                      parse_long(F.substring_index(line, "\t", -1), "written value").alias("v"))
    splits = rows.mapInPandas(_summarize_splits, _SPLIT_SCHEMA)
    names = raw.select(*keys, file_path.alias("path")).groupBy("_h1", "_h2").agg(F.first("path").alias("path"))
    named = splits.join(names, ["_h1", "_h2"])
    # Across splits and files, in reading order: one row per split, one small task.
    order = Window.orderBy(*part_order("path"), "split_start")
    prev_k, prev_v = F.lag("last_k").over(order), F.lag("last_v").over(order)
    boundary = (F.col("first_k") < prev_k) | ((F.col("first_k") == prev_k) & (F.col("first_v") < prev_v))
    linked = named.select("*", F.coalesce(boundary, F.lit(False)).alias("_crosses_down"),
                          F.dense_rank().over(Window.orderBy(*part_order("path"))).alias("_rank"))
    first = F.min_by(F.struct("first_k", "first_v"), "split_start")
    last = F.max_by(F.struct("last_k", "last_v"), "split_start")
    summary = linked.groupBy("_rank").agg(
        F.sum("n_rows").alias("n_rows"), first.alias("_first"), last.alias("_last"),
        (F.sum("descents") + F.sum(F.col("_crosses_down").cast("bigint"))).alias("out_of_order"))
    return summary.select((F.col("_rank") - 1).cast("int").alias("file_index"), F.col("n_rows").cast("bigint"),
                          F.col("_first.first_k").alias("first_k"), F.col("_first.first_v").alias("first_v"),
                          F.col("_last.last_k").alias("last_k"), F.col("_last.last_v").alias("last_v"),
                          F.col("out_of_order").cast("bigint"))
