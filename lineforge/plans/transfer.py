"""Moving file contents in and out of storage.

* :func:`ingest_files`: every file under a folder into a Parquet table of
  ``(path, modified, length, content)`` at a target, replacing what was there.
* :func:`export_files`: every row of such a table back out as a file at its path.
* :func:`upload_files`: copy a folder tree into storage under the same relative
  paths, replacing files at those paths and leaving other files alone.
* :func:`store_chunks` and :func:`restore_chunks`: the same through a table of numbered
  chunks, for files of any size.
* :func:`verify_roundtrip`: ingest, export to a second folder and compare each
  exported file with its source.

Comparisons join small digest rows, never file contents: the round-trip check
streams each file through MD5 and SHA-256 inside tasks, and bytes tables are
fingerprinted with Spark's built-in ``md5``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.sinks.files import copy_files, write_chunked_files, write_files
from lineforge.sources.files import file_fingerprints, read_file_chunks, read_files
from lineforge.sources.paths import check_disjoint


def file_digests(files: DataFrame) -> DataFrame:
    """``(path, n_bytes, md5)`` of a bytes table with ``path`` and ``content``."""
    return files.select("path", F.length("content").cast("bigint").alias("n_bytes"),
                        F.md5("content").alias("md5"))


def ingest_files(spark: SparkSession, source: str, target: str) -> None:
    """Write every file under ``source`` into a Parquet table at ``target`` (replacing it)."""
    check_disjoint(spark, source, target)
    read_files(spark, source).write.mode("overwrite").parquet(target)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The bytes table written by :func:`ingest_files`."""
    return spark.read.parquet(table)


def export_files(files: DataFrame, target: str) -> DataFrame:
    """Write each ``(path, content)`` row to ``target + path``; returns ``(path, n_bytes, md5)``."""
    return write_files(files, target)


def store_chunks(spark: SparkSession, source: str, target: str, chunk_bytes: int = 64 << 20) -> None:
    """Write every file under ``source`` as chunks into a Parquet table at ``target`` (replacing it)."""
    check_disjoint(spark, source, target)
    read_file_chunks(spark, source, chunk_bytes).write.mode("overwrite").parquet(target)


def restore_chunks(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Write the files of a chunk table under ``target``; returns ``(path, n_bytes, md5)``.

    Fails on a missing or doubled chunk instead of writing a wrong file.
    """
    check_disjoint(spark, table, target)
    return write_chunked_files(spark.read.parquet(table), target)


def upload_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the tree under ``source`` into ``target``; returns ``(path, n_bytes, md5)`` copied."""
    return copy_files(spark, source, target)


def verify_roundtrip(spark: SparkSession, source: str, table: str, export_root: str) -> DataFrame:
    """Ingest ``source`` into ``table``, export it to ``export_root`` and compare the copies.

    Returns one row per source file: ``path``, ``n_bytes`` (source length) and
    ``identical``, true when the exported file has exactly the source's bytes (a
    missing exported file gives false).
    """
    check_disjoint(spark, source, export_root)
    check_disjoint(spark, table, export_root)
    ingest_files(spark, source, table)
    export_files(read_ingested(spark, table), export_root)

    def fingerprint(root: str, prefix: str) -> DataFrame:
        return file_fingerprints(spark, root).select(
            "path", F.col("n_bytes").alias(f"{prefix}_bytes"), F.col("sha256").alias(f"{prefix}_sha"))

    src = fingerprint(source, "src")
    out = fingerprint(export_root, "out")
    joined = src.join(out, "path", "left")
    same = (F.col("src_bytes") == F.col("out_bytes")) & (F.col("src_sha") == F.col("out_sha"))
    return joined.select("path", F.col("src_bytes").alias("n_bytes"),
                         F.coalesce(same, F.lit(False)).alias("identical"))
