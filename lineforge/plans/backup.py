"""Backups of a folder that store each distinct content once.

A store has two parts: ``contents/`` holds one file per distinct content, named by its SHA-256,
and ``files/backup=<n>/`` lists the files of backup ``n`` with the content of each.  Contents are
never changed, so later backups leave earlier ones as they are.  The list is written last: a
backup that fails is not listed, and the next one takes its number.

One backup may write to a store at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.session import stage
from lineforge.sinks.files import copy_listed
from lineforge.sources.files import file_fingerprints, list_files
from lineforge.sources.paths import check_disjoint

FILES_SCHEMA = "path STRING, n_bytes BIGINT, md5 STRING, sha256 STRING, stored_in INT"


def _content_path(sha256: Column) -> Column:
    return F.concat(F.lit("/"), F.substring(sha256, 1, 2), F.lit("/"), sha256)


def backups(spark: SparkSession, store: str) -> list[int]:
    """The numbers of the complete backups in a store, in order."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(store, "files/backup=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return sorted(int(status.getPath().getParent().getName().removeprefix("backup=")) for status in found)


def backed_up_files(spark: SparkSession, store: str) -> DataFrame:
    """One row per complete backup and file: ``backup, path, n_bytes, md5, sha256, stored_in``.

    ``stored_in`` is the first backup that held a file with these bytes, under whatever path.
    """
    folders = [os.path.join(store, f"files/backup={n}") for n in backups(spark, store)]
    if not folders:
        return spark.createDataFrame([], "backup INT, " + FILES_SCHEMA)
    listed = spark.read.schema(FILES_SCHEMA + ", backup INT").option("basePath", os.path.join(store, "files")).parquet(*folders)
    return listed.select("backup", "path", "n_bytes", "md5", "sha256", "stored_in")


def _check_copies(copied: DataFrame, expected: DataFrame, message: str) -> None:
    """Fail unless every expected ``(path, md5)`` was copied with these bytes."""
    if not expected.select("path", "md5").join(copied.select("path", "md5"), ["path", "md5"], "left_anti").isEmpty():
        raise ValueError(message)


def backup_folder(spark: SparkSession, source: str, store: str) -> int:
    """Back up every file under ``source``, hidden and empty ones included; returns the backup's number.

    Only contents that no earlier backup holds are copied.  A file that changes while it is
    backed up fails the backup.
    """
    check_disjoint(spark, source, store)
    number = max(backups(spark, store), default=0) + 1
    locations = list_files(spark, source).select("path", "location", F.col("length"))
    found = stage(file_fingerprints(spark, source), "fingerprints")
    # Each content is listed as stored once per file in its first backup.
    known = backed_up_files(spark, store).where("stored_in = backup").select("sha256", "stored_in").distinct()
    files = stage(found.join(known, "sha256", "left").select(
        "path", "n_bytes", "md5", "sha256", F.coalesce("stored_in", F.lit(number)).alias("stored_in")), "backup-files")
    new = files.where(F.col("stored_in") == number).groupBy("sha256", "md5").agg(F.min("path").alias("path"))
    to_copy = stage(new.join(locations, "path").select(_content_path(F.col("sha256")).alias("path"), "location", "length", "md5"), "new-contents")
    copied = copy_listed(to_copy, os.path.join(store, "contents"))
    _check_copies(copied, to_copy, f"files under {source} changed while they were backed up")
    files.write.mode("overwrite").parquet(os.path.join(store, f"files/backup={number}"))
    return number


def restore_backup(spark: SparkSession, store: str, number: int, target: str) -> DataFrame:
    """Write the files of a backup under ``target``, byte for byte; returns ``(path, n_bytes, md5)`` as written.

    Files at the same paths are replaced, others are left alone.  Fails if a stored content is damaged.
    """
    check_disjoint(spark, store, target)
    if number not in backups(spark, store):
        raise ValueError(f"{store} has no complete backup {number}")
    files = backed_up_files(spark, store).where(F.col("backup") == number)
    location = F.concat(F.lit(os.path.join(store, "contents")), _content_path(F.col("sha256")))
    restored = copy_listed(files.select("path", location.alias("location"), F.col("n_bytes").alias("length")), target)
    _check_copies(restored, files, f"contents of backup {number} in {store} are damaged")
    return restored
