"""Writing files at their own relative paths, byte for byte.

Each file is written to a folder of this run beside the target root and then renamed to its
place, so a reader never sees a half-written target and a stopped job leaves no truncated or
temporary file under the root.  Every attempt has a temporary name of its own, so attempts at
the same file that overlap (speculative tasks, or one that lives on after its task was given
up) cannot mix their bytes.  The run's folder goes when the run ends, also when it fails.
Only a run that is killed leaves its folder behind, outside the root.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lineforge.sources.files import filesystem, list_files, spread_by_size

RESULT_SCHEMA = "path STRING, n_bytes BIGINT, md5 STRING"
COPY_CHUNK = 8 * 1024 * 1024


@contextmanager
def incoming_folder(root: str) -> Iterator[Callable[[], str]]:
    """A new folder beside ``root`` for files being written; gives a function that names one."""
    fs, root_path = filesystem(root)
    parent, name = posixpath.split(root_path.rstrip("/"))
    folder = posixpath.join(parent, f".{name}.incoming-{uuid.uuid4().hex}")
    fs.create_dir(folder, recursive=True)
    try:
        yield lambda: posixpath.join(folder, uuid.uuid4().hex)
    finally:
        fs.delete_dir(folder)


def _target(root: str, rel: str):
    fs, root_fs_path = filesystem(root)
    return fs, root_fs_path.rstrip("/") + "/" + rel.lstrip("/")


def _set_mtime(fs, fs_path: str, modified) -> None:
    from pyarrow import fs as pafs
    import os

    if modified is None or pd.isna(modified) or not isinstance(fs, pafs.LocalFileSystem):
        return
    seconds = pd.Timestamp(modified).timestamp()
    os.utime(fs_path, (seconds, seconds))


def _write_rows(root: str, keep_mtime: bool, temp_name: Callable[[], str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made: set[str] = set()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                fs, final = _target(root, row.path)
                data = bytes(row.content) if row.content is not None else b""
                folder = posixpath.dirname(final)
                if folder not in made:
                    fs.create_dir(folder, recursive=True)
                    made.add(folder)
                tmp = temp_name()
                with fs.open_output_stream(tmp) as stream:
                    stream.write(data)
                if keep_mtime:
                    _set_mtime(fs, tmp, row.modified)
                fs.move(tmp, final)
                out.append((row.path, len(data), hashlib.md5(data).hexdigest()))
            yield pd.DataFrame(out, columns=["path", "n_bytes", "md5"])
    return run


def write_files(df: DataFrame, root: str, keep_mtime: bool = False) -> DataFrame:
    """Write each ``(path, content)`` row as the file ``root + path``; returns what was written.

    Missing folders are created and an existing file at a target path is replaced;
    other files under ``root`` are left alone.  The returned DataFrame
    ``(path, n_bytes, md5)`` is computed as the files are written; it is checkpointed
    so that the writes happen exactly once, here.  With ``keep_mtime`` (and a
    ``modified`` column) local targets get that modification time.
    """
    cols = ["path", "content"] + (["modified"] if keep_mtime else [])
    with incoming_folder(root) as temp_name:
        return df.select(*cols).mapInPandas(_write_rows(root, keep_mtime, temp_name), RESULT_SCHEMA).checkpoint(eager=True)


def _copy_rows(target_root: str, temp_name: Callable[[], str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made: set[str] = set()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                src_fs, src_path = filesystem(row.location)
                dst_fs, final = _target(target_root, row.path)
                folder = posixpath.dirname(final)
                if folder not in made:
                    dst_fs.create_dir(folder, recursive=True)
                    made.add(folder)
                tmp = temp_name()
                digest, size = hashlib.md5(), 0
                with src_fs.open_input_stream(src_path, compression=None) as reader, dst_fs.open_output_stream(tmp) as writer:
                    while True:
                        chunk = reader.read(COPY_CHUNK)
                        if not chunk:
                            break
                        digest.update(chunk)
                        size += len(chunk)
                        writer.write(chunk)
                dst_fs.move(tmp, final)
                out.append((row.path, size, digest.hexdigest()))
            yield pd.DataFrame(out, columns=["path", "n_bytes", "md5"])
    return run


def copy_listed(listing: DataFrame, target_root: str) -> DataFrame:
    """Copy the file at each row's ``location`` to ``target_root + path``; returns ``(path, n_bytes, md5)``.

    ``listing`` also has each file's ``length``.  Bytes stream from source to target in chunks;
    file contents never become rows.  The result is checkpointed so the copy runs exactly once, here.
    """
    spread = spread_by_size(listing.sparkSession, listing)
    with incoming_folder(target_root) as temp_name:
        return spread.mapInPandas(_copy_rows(target_root, temp_name), RESULT_SCHEMA).checkpoint(eager=True)


def copy_files(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Copy every file under ``source_root`` to the same relative path under ``target_root``.

    Returns ``(path, n_bytes, md5)`` of the copied bytes, see :func:`copy_listed`.
    """
    from lineforge.sources.paths import check_disjoint

    check_disjoint(spark, source_root, target_root)
    return copy_listed(list_files(spark, source_root), target_root)


def _write_chunks(root: str, temp_name: Callable[[], str]):
    """Writes files from their chunks, which arrive sorted by path and number."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if path is None:
                    path, expected, size, digest, tmp = row.path, 0, 0, hashlib.md5(), temp_name()
                    fs, final = _target(root, path)
                    stream = fs.open_output_stream(tmp)
                if row.path != path or row.chunk != expected or row.chunk >= row.n_chunks:
                    raise ValueError(f"{path} lacks chunk {expected} or has a chunk twice")
                content = bytes(row.content)
                stream.write(content)
                digest.update(content)
                size, expected = size + len(content), expected + 1
                if expected == row.n_chunks:
                    stream.close()
                    fs.create_dir(posixpath.dirname(final), recursive=True)
                    fs.move(tmp, final)
                    out.append((path, size, digest.hexdigest()))
                    path = None
            yield pd.DataFrame(out, columns=["path", "n_bytes", "md5"])
        if path is not None:
            raise ValueError(f"{path} lacks chunk {expected}")
    return run


def write_chunked_files(chunks: DataFrame, root: str) -> DataFrame:
    """Write files from ``(path, chunk, n_chunks, content)`` rows; returns ``(path, n_bytes, md5)``.

    A missing or doubled chunk fails the job, and that file is not written.  One task writes a
    file, chunk by chunk, so files may be larger than its memory.
    """
    ordered = chunks.select("path", "chunk", "n_chunks", "content").repartition("path").sortWithinPartitions("path", "chunk")
    with incoming_folder(root) as temp_name:
        return ordered.mapInPandas(_write_chunks(root, temp_name), RESULT_SCHEMA).checkpoint(eager=True)
