"""Comparing two sorted outputs, such as before and after a rerun or a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.sources.text import scan_text


def diff_sorted_outputs(spark: SparkSession, a: str, b: str) -> DataFrame:
    """Every pair that two ``key<TAB>value`` outputs don't hold equally often: ``k, v, n_a, n_b``.

    How either is divided into files doesn't matter.  Both are read once and counted in one
    aggregation, which adds up equal pairs before it shuffles them.
    """
    def lines(path: str, in_a: int) -> DataFrame:
        return scan_text(spark, path).select("value", F.lit(in_a).alias("in_a"))

    both = lines(a, 1).unionAll(lines(b, 0)).select(
        F.substring_index("value", "\t", 1).cast("bigint").alias("k"), F.substring_index("value", "\t", -1).cast("bigint").alias("v"), "in_a")
    counted = both.groupBy("k", "v").agg(F.sum("in_a").alias("n_a"), F.sum(1 - F.col("in_a")).alias("n_b"))
    return counted.where("n_a <> n_b")
