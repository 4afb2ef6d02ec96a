"""Text sinks.

Pairs are written as ``key<TAB>value<LF>`` in canonical decimal (no plus sign, no
leading zeros, ``-0`` as ``0``), with no header or quoting.  A NULL key or value
fails the job instead of silently writing a short line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.sources.paths import check_disjoint


def pair_line(k: Column, v: Column) -> Column:
    """``k<TAB>v`` for two integer columns; raises when either is NULL."""
    line = F.concat(k.cast("string"), F.lit("\t"), v.cast("string"))
    return F.when(k.isNotNull() & v.isNotNull(), line).otherwise(
        F.raise_error(F.lit("cannot write a pair with a NULL key or value")))


def write_lines(df: DataFrame, path: str, column: str = "line", sources: tuple[str, ...] = ()) -> None:
    """Write one string column as plain text, one line per row, replacing ``path``.

    Each task writes exactly one file, so file-name order is partition order.
    ``sources`` are the locations the DataFrame reads; overwriting a location equal
    to, inside or containing one of them is refused, since overwrite deletes the
    location before the input is read.
    """
    for source in sources:
        check_disjoint(df.sparkSession, source, path)
    (df.select(column).write.mode("overwrite")
     .option("lineSep", "\n").option("maxRecordsPerFile", 0)
     .text(path))


def write_pairs(df: DataFrame, path: str, k: str = "k", v: str = "v", sources: tuple[str, ...] = ()) -> None:
    """Write ``(k, v)`` rows as key TAB value text lines, replacing ``path``.

    Row order inside each task is kept, so a sorted DataFrame gives sorted parts
    whose file-name order is the global order.
    """
    write_lines(df.select(pair_line(F.col(k), F.col(v)).alias("line")), path, sources=sources)


def clear_output(spark, path: str) -> None:
    """Replace whatever is at ``path`` by an empty dataset that is not marked complete.

    Used before a job that stages its data elsewhere first: the old output is gone
    from the start, and if the job then fails nothing at ``path`` claims success.
    """
    (spark.createDataFrame([], "line STRING").coalesce(1).write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .text(path))
