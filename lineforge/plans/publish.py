"""Publishing a dataset as a catalog table that changes as a whole.

Each version is written to a folder of its own.  Only when it is complete does the catalog
entry point to it, in one step, so readers find either the old version or the new one, and a
run that fails changes nothing.  Earlier versions stay on storage, for readers that are still
at work, until their owner removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from lineforge.operators.pairs import parse_pairs
from lineforge.plans.validation import pairs_and_invalid_lines
from lineforge.sources.paths import check_disjoint
from lineforge.sources.text import read_lines


def publish_table(df: DataFrame, table: str, folder: str) -> str:
    """Make ``df`` the whole content of the catalog table ``table``; returns where this version lies.

    Versions are written as Parquet under ``folder``.  The table is created if it is missing.  A
    table with other columns is left as it is, and the call fails.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(table)
    columns = [(f.name, f.dataType) for f in df.schema]
    if exists and [(f.name, f.dataType) for f in spark.table(table).schema] != columns:
        raise ValueError(f"the columns of {table} differ from those to publish")
    version = os.path.join(folder, f"version-{uuid.uuid4().hex[:12]}")
    try:
        df.write.parquet(version)
    except BaseException:
        jvm = spark.sparkContext._jvm
        unfinished = jvm.org.apache.hadoop.fs.Path(version)  # made by this call
        unfinished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(unfinished, True)
        raise
    if exists:
        location = version.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=version, source="parquet", schema=df.schema)
    return version


def publish_pairs_job(spark: SparkSession, source: str, table: str, folder: str, quarantine: str | None = None) -> str:
    """Publish the pairs ``(k, v)`` of a folder of number lines as ``table``; returns where this version lies.

    Any invalid line fails the run and leaves the table as it was.  With ``quarantine``, invalid
    lines are written there with their file and byte offset, and the valid ones are published.
    """
    check_disjoint(spark, source, folder)
    if quarantine is None:
        return publish_table(parse_pairs(read_lines(spark, source)), table, folder)
    for other in (source, folder):
        check_disjoint(spark, other, quarantine)
    pairs, invalid = pairs_and_invalid_lines(spark, source)
    invalid.write.mode("overwrite").parquet(quarantine)
    return publish_table(pairs, table, folder)
