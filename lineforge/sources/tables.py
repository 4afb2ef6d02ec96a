"""Warehouse tables: by catalog name, or from a remote SQL endpoint over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table (``db.table`` or ``table``), unordered."""
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower_bound: int,
              upper_bound: int, num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` through JDBC as ``num_partitions`` parallel range reads on ``column``.

    The bounds only set the stride: the first range also takes values below the
    lower bound and NULLs, the last takes values above the upper bound, so every
    row is read exactly once.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=properties or {})


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Minimum and maximum of a numeric column, computed by the endpoint itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    lo = 0 if row is None or row["lo"] is None else int(row["lo"])
    hi = lo if row is None or row["hi"] is None else int(row["hi"])
    return lo, hi
