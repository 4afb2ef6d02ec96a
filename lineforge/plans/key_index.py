"""A byte index of a sorted ``key<TAB>value`` output, for reading a key's lines directly.

The index holds one row per key: ``n_lines``, the byte ``start`` of its first line in the
output's files joined in name order, and ``n_bytes``, the length of its lines with their ends.
It is computed from the written text, so it fits any sorted output, however divided into files.
Lines are added up per key before they are shuffled, so a key with very many lines is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators.running import with_total_before
from lineforge.plans.sort_job import sort_job
from lineforge.sources.files import filesystem
from lineforge.sources.paths import check_disjoint
from lineforge.sources.sorted_parts import BLOCK_BYTES, sorted_parts
from lineforge.sources.text import scan_text

INDEX_SCHEMA = "k BIGINT, n_lines BIGINT, start BIGINT, n_bytes BIGINT"


def write_key_index(spark: SparkSession, output: str, index: str) -> None:
    """Write the index of the sorted output at ``output`` as Parquet at ``index``, replacing it."""
    check_disjoint(spark, output, index)
    per_key = scan_text(spark, output).groupBy(F.substring_index("value", "\t", 1).cast("bigint").alias("k")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("value") + 1).alias("n_bytes"))
    with_total_before(per_key, ["k"], "n_bytes", "start").select("k", "n_lines", "start", "n_bytes").write.mode("overwrite").parquet(index)


def sort_with_index_job(spark: SparkSession, source: str, target: str, index: str, num_files: int | None = None,
                        quarantine: str | None = None) -> None:
    """Run the sort job from ``source`` to ``target``, then index its output.

    The old index is emptied first, so it never describes another output than the one beside it.
    """
    for other in (source, target, quarantine):
        if other is not None:
            check_disjoint(spark, other, index)
    spark.createDataFrame([], INDEX_SCHEMA).write.mode("overwrite").parquet(index)
    sort_job(spark, source, target, num_files=num_files, quarantine=quarantine)
    write_key_index(spark, target, index)


def _read_stretches(locations: list[str], starts: np.ndarray):
    """Reads ``(k, at, n_bytes)``, where ``at`` counts from the start of the first file."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, at, n_bytes in batch.itertuples(index=False):
                end = at + n_bytes
                while at < end:
                    part = int(np.searchsorted(starts, at, "right")) - 1
                    fs, path = filesystem(locations[part])
                    with fs.open_input_file(path) as file:
                        content = file.read_at(int(min(end, starts[part + 1]) - at), int(at - starts[part]))
                    if not content:
                        raise ValueError(f"{locations[part]} is shorter than the index says")
                    yield pd.DataFrame({"k": [k], "at": [at], "content": [content]})
                    at += len(content)
    return run


def read_indexed(spark: SparkSession, output: str, index: str, keys: DataFrame) -> DataFrame:
    """The stored bytes of each key in ``keys(k)``: ``k``, ``at`` (byte position) and ``content``.

    Only these bytes are read.  A key with many lines comes in several stretches, read by
    different tasks; joined by ``at`` they are exactly its lines.  Keys without lines give no row.
    """
    parts = sorted_parts(spark, output)
    starts = np.concatenate([[0], np.cumsum(parts["length"].to_numpy(np.int64))])
    found = spark.read.parquet(index).join(keys.select("k").distinct(), "k", "left_semi")
    last = F.col("start") + F.col("n_bytes") - 1
    stretches = found.select("k", last.alias("last"), F.explode(F.sequence("start", last, F.lit(BLOCK_BYTES).cast("bigint"))).alias("at"))
    sized = stretches.select("k", "at", F.least(F.lit(BLOCK_BYTES), F.col("last") - F.col("at") + 1).cast("bigint").alias("n_bytes"))
    return (sized.repartition(spark.sparkContext.defaultParallelism, "k", "at")
            .mapInPandas(_read_stretches(parts["location"].tolist(), starts), "k BIGINT, at BIGINT, content BINARY"))
