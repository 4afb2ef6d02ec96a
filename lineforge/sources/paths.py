"""Path handling shared by readers and writers: qualification and overlap checks.

Spark's overwrite deletes the output location before it has read its input, so a
job whose output equals, contains or lies inside its input would destroy that input.
Every job that overwrites checks its locations with :func:`check_disjoint` first.
"""

from __future__ import annotations

import os
import re
from urllib.parse import urlparse

from pyspark.sql import SparkSession

_GLOB_CHARS = re.compile(r"[*?\[\]{}]")


def qualify(spark: SparkSession, path: str, resolve_links: bool = True) -> str:
    """Fully qualified form of a path (scheme and authority added, ``..`` removed).

    Local paths are also resolved through symbolic links unless ``resolve_links`` is false.
    """
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    qualified = jpath.getFileSystem(hadoop_conf).makeQualified(jpath).toString()
    parsed = urlparse(qualified)
    if parsed.scheme == "file" and resolve_links:
        return "file:" + os.path.realpath(parsed.path)
    return qualified.rstrip("/") or qualified


def non_glob_prefix(path: str) -> str:
    """The leading part of a path before its first component holding a glob character."""
    parts = path.split("/")
    kept = []
    for part in parts:
        if _GLOB_CHARS.search(part):
            break
        kept.append(part)
    prefix = "/".join(kept)
    return prefix or "/"


def overlaps(a: str, b: str) -> bool:
    """True when two qualified paths are equal or one lies inside the other."""
    a = a.rstrip("/")
    b = b.rstrip("/")
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def check_disjoint(spark: SparkSession, source: str, target: str) -> None:
    """Refuse a target equal to, inside or containing the source (globs are allowed in source)."""
    src = qualify(spark, non_glob_prefix(source))
    dst = qualify(spark, target)
    if overlaps(src, dst):
        raise ValueError(f"output location {target!r} overlaps input location {source!r}; refusing to overwrite")


def local_path(uri: str) -> str:
    """The file-system path of a ``file:`` URI (other strings are returned unchanged)."""
    parsed = urlparse(uri)
    return parsed.path if parsed.scheme == "file" else uri

