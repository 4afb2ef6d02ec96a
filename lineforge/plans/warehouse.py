"""Reading a warehouse table's first column as an integer and writing it as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.functions.columns import first_column_int
from lineforge.sinks.text import write_lines
from lineforge.sources.tables import jdbc_bounds, read_jdbc, read_table


def table_location(spark: SparkSession, table: str) -> str | None:
    """Where a catalog table keeps its files; None for views."""
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return row["data_type"] if row else None


def write_first_column(df: DataFrame, target: str, sources: tuple[str, ...] = ()) -> None:
    """Write the first column of ``df`` as 32-bit integers, one decimal text line per row."""
    ints = first_column_int(df)
    write_lines(ints.select(F.col("c1").cast("string").alias("line")), target, sources=sources)


def warehouse_first_column_job(spark: SparkSession, table: str, target: str) -> None:
    """Read ``table`` by catalog name and write its first column, one line per row.

    A target that overlaps the table's own location is refused.
    """
    location = table_location(spark, table)
    write_first_column(read_table(spark, table), target, sources=(location,) if location else ())


def warehouse_first_column_jdbc_job(spark: SparkSession, url: str, table: str, column: str,
                                    target: str, num_partitions: int = 4,
                                    properties: dict[str, str] | None = None) -> None:
    """The same job reading ``SELECT * FROM table`` through JDBC in parallel range reads."""
    lo, hi = jdbc_bounds(spark, url, table, column, properties)
    df = read_jdbc(spark, url, table, column, lo, hi + 1, num_partitions, properties)
    write_first_column(df, target)


def read_first_column_output(spark: SparkSession, target: str) -> DataFrame:
    """The written lines read back as ``c1 INT``."""
    return spark.read.text(target).select(F.col("value").cast("int").alias("c1"))
