"""Files as rows of bytes.

Spark's ``binaryFile`` source skips empty files and every name starting with ``_``
or ``.`` (even when the path is given explicitly).  Ingest and export must keep
those files, so this module completes it, still as Spark jobs:

* listing: the driver lists the first folder levels until there are enough
  folders to spread; each remaining subtree is listed recursively inside a task,
  so deep and wide trees are listed in parallel;
* reading: ordinary files are read by ``binaryFile`` in the JVM; the files it
  skips are found by an anti-join with the listing, spread over tasks by size,
  and read by each task into Arrow batches capped at a byte budget.

Storage access goes through ``pyarrow.fs``, which covers local and mounted
paths, HDFS (with libhdfs) and object stores.  Paths in the output are relative
to the root, start with ``/`` and carry no URL escapes.  Arrow would decompress files
named ``.gz`` and the like as it reads them, so streams are opened with ``compression=None``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path STRING, location STRING, length BIGINT, modified TIMESTAMP"
FILES_SCHEMA = "path STRING, modified TIMESTAMP, length BIGINT, content BINARY"

# Target bytes of file content per read task and per Arrow batch.
BYTES_PER_TASK = 128 * 1024 * 1024
BYTES_PER_BATCH = 32 * 1024 * 1024
# Folders one task lists before it hands the ones it found on to other tasks.
FOLDERS_PER_TASK = 32


def filesystem(uri: str):
    """``(pyarrow FileSystem, path inside it)`` for a URI or a plain local path."""
    from pyarrow import fs as pafs

    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri
    if uri.startswith("file:") and not uri.startswith("file://"):
        return pafs.LocalFileSystem(), uri[len("file:"):]
    # Hadoop's names for S3; Arrow knows the service as s3.
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def _root_prefix(fs_path: str) -> str:
    return fs_path.rstrip("/")


def _info_rows(infos, root_fs_path: str, scheme_prefix: str) -> list[tuple]:
    from pyarrow import fs as pafs

    rows = []
    root = _root_prefix(root_fs_path)
    for info in infos:
        if info.type != pafs.FileType.File:
            continue
        rel = info.path[len(root):] if info.path.startswith(root + "/") else "/" + info.path.lstrip("/")
        mtime = (pd.Timestamp(info.mtime_ns // 1000, unit="us", tz="UTC").to_pydatetime()
                 if info.mtime_ns is not None else None)
        rows.append((rel, scheme_prefix + info.path, int(info.size), mtime))
    return rows


def _scheme_prefix(root: str, root_fs_path: str) -> str:
    # Rebuild full locations from paths inside the file system: keep whatever
    # prefix (scheme, authority) the root had in front of its file-system path.
    idx = root.find(root_fs_path)
    return root[:idx] if idx > 0 else ""


def _list_folders(root: str, root_fs_path: str, prefix: str, budget: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        fs, _ = filesystem(root)
        names = ["folder", "path", "location", "length", "modified"]
        listed, waiting = 0, []
        for batch in batches:
            waiting.extend(batch["folder"])
            while waiting and listed < budget:
                infos = fs.get_file_info(pafs.FileSelector(waiting.pop(0), recursive=False))
                listed += 1
                waiting.extend(info.path for info in infos if info.type == pafs.FileType.Directory)
                yield pd.DataFrame([(None, *row) for row in _info_rows(infos, root_fs_path, prefix)], columns=names)
        yield pd.DataFrame([(folder, None, None, None, None) for folder in waiting], columns=names)
    return run


def list_files(spark: SparkSession, root: str, folders_per_task: int = FOLDERS_PER_TASK) -> DataFrame:
    """Every file under ``root`` (recursively), hidden and empty ones included.

    Columns: ``path`` (relative to root, starting with ``/``), ``location`` (full
    path to open), ``length`` and ``modified``.  A task lists a bounded number of
    folders and returns those it did not reach, which are spread over the tasks of
    the next round, so a large tree of any shape is soon listed in parallel.  The
    rows stay with the executors.
    """
    from lineforge.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    fs, root_fs_path = filesystem(root)
    run = _list_folders(root, root_fs_path, _scheme_prefix(root, root_fs_path), folders_per_task)
    folders = spark.createDataFrame([(root_fs_path,)], "folder STRING").coalesce(1)
    rounds = []
    while True:
        found = folders.mapInPandas(run, "folder STRING, " + LISTING_SCHEMA).checkpoint(eager=True)
        rounds.append(found.where(F.col("folder").isNull()).drop("folder"))
        left = found.where(F.col("folder").isNotNull()).select("folder")
        count = left.count()
        if not count:
            return reduce(DataFrame.unionAll, rounds)
        folders = left.repartition(math.ceil(count / folders_per_task) if count > folders_per_task else count)


def _read_contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out, size = [], 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            fs, fs_path = filesystem(row.location)
            with fs.open_input_stream(fs_path, compression=None) as stream:
                data = stream.readall()
            out.append((row.path, row.modified, len(data), data))
            size += len(data)
            if size >= BYTES_PER_BATCH:
                yield pd.DataFrame(out, columns=["path", "modified", "length", "content"])
                out, size = [], 0
    if out:
        yield pd.DataFrame(out, columns=["path", "modified", "length", "content"])


DIGEST_SCHEMA = "path STRING, n_bytes BIGINT, md5 STRING, sha256 STRING"
DIGEST_CHUNK = 8 * 1024 * 1024


def _digest_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import hashlib

    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            fs, fs_path = filesystem(row.location)
            md5, sha, size = hashlib.md5(), hashlib.sha256(), 0
            with fs.open_input_stream(fs_path, compression=None) as stream:
                while True:
                    chunk = stream.read(DIGEST_CHUNK)
                    if not chunk:
                        break
                    md5.update(chunk)
                    sha.update(chunk)
                    size += len(chunk)
            out.append((row.path, size, md5.hexdigest(), sha.hexdigest()))
        yield pd.DataFrame(out, columns=["path", "n_bytes", "md5", "sha256"])


def file_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """``(path, n_bytes, md5, sha256)`` of every file under ``root``, hidden and empty ones included.

    Bytes are streamed through the digests inside tasks; contents never become
    rows, so files of any size are fingerprinted.
    """
    from lineforge.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return spread_by_size(spark, list_files(spark, root)).mapInPandas(_digest_files, DIGEST_SCHEMA)


def spread_by_size(spark: SparkSession, listing: DataFrame) -> DataFrame:
    """Checkpoint a listing and spread it over enough partitions for its total size."""
    fixed = listing.checkpoint(eager=True)
    stats = fixed.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes")).first()
    files, total = int(stats["n"]), int(stats["bytes"])
    by_size = math.ceil(total / BYTES_PER_TASK)
    parts = max(1, min(files, max(by_size, spark.sparkContext.defaultParallelism)))
    return fixed.repartition(parts)


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``: ``path`` (relative), ``modified``, ``length``, ``content``.

    Ordinary files are read by Spark's ``binaryFile`` source, inside the JVM.  The
    files it skips (empty ones and names starting with ``_`` or ``.``) are found
    by an anti-join of the full listing against its paths and read in tasks.
    """
    from lineforge.session import ensure_checkpoint_dir
    from lineforge.sources.paths import qualify

    ensure_checkpoint_dir(spark)
    root_uri = qualify(spark, root, resolve_links=False)
    scanned = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select(_relative_to(F.col("path"), root_uri).alias("path"),
                       F.col("modificationTime").alias("modified"), "length", "content"))
    rest = list_files(spark, root).join(scanned.select("path"), "path", "left_anti")
    skipped = spread_by_size(spark, rest).mapInPandas(_read_contents, FILES_SCHEMA)
    return scanned.unionByName(skipped)


def _relative_to(path, root_uri: str):
    root = root_uri.rstrip("/")
    bare = root[len("file:"):] if root.startswith("file:") else root
    return (F.when(path.startswith(root + "/"), path.substr(len(root) + 1, 1 << 30))
            .when(path.startswith("file://" + bare + "/"), path.substr(len("file://" + bare) + 1, 1 << 30))
            .otherwise(path))


CHUNKS_SCHEMA = "path STRING, chunk BIGINT, n_chunks BIGINT, content BINARY"


def _read_chunks(chunk_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                fs, fs_path = filesystem(row.location)
                with fs.open_input_file(fs_path) as file:
                    out, size = [], 0
                    for chunk in range(row.first, row.end):
                        data = file.read_at(min(chunk_bytes, row.length - chunk * chunk_bytes), chunk * chunk_bytes) if row.length else b""
                        out.append((row.path, chunk, row.n_chunks, data))
                        size += len(data)
                        if size >= BYTES_PER_BATCH or len(out) >= CHUNKS_PER_BATCH:
                            yield pd.DataFrame(out, columns=["path", "chunk", "n_chunks", "content"])
                            out, size = [], 0
                yield pd.DataFrame(out, columns=["path", "chunk", "n_chunks", "content"])
    return run


CHUNKS_PER_BATCH = 10_000


def read_file_chunks(spark: SparkSession, root: str, chunk_bytes: int) -> DataFrame:
    """Every file under ``root`` as numbered chunks: ``path``, ``chunk`` (from 0), ``n_chunks`` and ``content``.

    All chunks of a file but its last have ``chunk_bytes`` bytes; an empty file has one empty
    chunk.  Stretches of a large file are read by different tasks, so a file may have any size.
    """
    n_chunks = F.greatest(F.ceil(F.col("length") / chunk_bytes), F.lit(1)).cast("bigint")
    per_task = max(BYTES_PER_TASK // chunk_bytes, 1)
    stretches = list_files(spark, root).select("path", "location", "length", n_chunks.alias("n_chunks")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_chunks") - 1, F.lit(per_task).cast("bigint"))).alias("first"))
    ranged = stretches.withColumn("end", F.least(F.col("first") + per_task, F.col("n_chunks")))
    in_stretch = F.least(F.lit(per_task * chunk_bytes), F.col("length"))
    spread = spread_by_size(spark, ranged.withColumn("whole", F.col("length")).withColumn("length", in_stretch))
    return spread.drop("length").withColumnRenamed("whole", "length").mapInPandas(_read_chunks(chunk_bytes), CHUNKS_SCHEMA)
