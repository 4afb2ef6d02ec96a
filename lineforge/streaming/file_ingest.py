"""Incremental ingest of files landing in a folder into a bytes table, as a batch poll.

For a continuously running query use :mod:`lineforge.streaming.file_stream`; this
module is the same ingest for schedulers that run one batch job per interval.

Spark's streaming file source skips empty files and names starting with ``_`` or
``.``, and by default ignores files much older than the newest one seen.  Files
of every name, size and age must be ingested here, so each poll:

1. lists the watched folder (see :func:`lineforge.sources.files.list_files`);
2. anti-joins the listing with the paths already committed to the table;
3. reads only the new files and writes them as one new run folder
   ``run=<n>`` of the Parquet table, marked complete by Spark's ``_SUCCESS``.

Only runs with a ``_SUCCESS`` marker count as ingested and are read.  A run that
was stopped before committing has no marker; the next poll reuses its number
and overwrites it, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

import os
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.sources.files import filesystem, list_files, spread_by_size, FILES_SCHEMA, _read_contents
from lineforge.sources.paths import check_disjoint

_RUN = re.compile(r"^run=(\d+)$")


def committed_runs(table: str) -> list[tuple[int, str]]:
    """``(number, location)`` of every run folder holding a ``_SUCCESS`` marker."""
    from pyarrow import fs as pafs

    fs, base = filesystem(table)
    info = fs.get_file_info(base)
    if info.type != pafs.FileType.Directory:
        return []
    runs = []
    for entry in fs.get_file_info(pafs.FileSelector(base, recursive=False)):
        match = _RUN.match(os.path.basename(entry.path))
        if entry.type == pafs.FileType.Directory and match:
            marker = fs.get_file_info(entry.path + "/_SUCCESS")
            if marker.type == pafs.FileType.File:
                runs.append((int(match.group(1)), table.rstrip("/") + "/" + os.path.basename(entry.path)))
    return sorted(runs)


def read_file_table(spark: SparkSession, table: str) -> DataFrame:
    """All committed rows of the table: ``path, modified, length, content`` (plus ``run``)."""
    runs = committed_runs(table)
    if not runs:
        return spark.createDataFrame([], FILES_SCHEMA + ", run INT")
    return spark.read.option("basePath", table).parquet(*[loc for _, loc in runs])


def ingest_new_files(spark: SparkSession, watch_dir: str, table: str) -> int:
    """One poll: append the files under ``watch_dir`` not yet in ``table``; returns the run number used
    (or -1 when nothing was new)."""
    check_disjoint(spark, watch_dir, table)
    runs = committed_runs(table)
    listing = list_files(spark, watch_dir)
    if runs:
        done = read_file_table(spark, table).select("path")
        listing = listing.join(done, "path", "left_anti")
    fresh = spread_by_size(spark, listing)
    if fresh.isEmpty():
        return -1
    number = (runs[-1][0] + 1) if runs else 0
    contents = fresh.mapInPandas(_read_contents, FILES_SCHEMA)
    contents.write.mode("overwrite").parquet(f"{table.rstrip('/')}/run={number}")
    return number


def run_continuously(spark: SparkSession, watch_dir: str, table: str, interval_seconds: float = 30.0,
                     max_polls: int | None = None) -> None:
    """Poll ``watch_dir`` every ``interval_seconds`` (forever, or ``max_polls`` times)."""
    polls = 0
    while max_polls is None or polls < max_polls:
        ingest_new_files(spark, watch_dir, table)
        polls += 1
        if max_polls is None or polls < max_polls:
            time.sleep(interval_seconds)


def file_table_digests(spark: SparkSession, table: str) -> DataFrame:
    """``(path, n_bytes, md5)`` of every committed file in the table."""
    rows = read_file_table(spark, table)
    return rows.select("path", F.length("content").cast("bigint").alias("n_bytes"), F.md5("content").alias("md5"))
