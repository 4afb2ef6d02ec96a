"""A whole table as text files from which exactly the same table can be rebuilt.

Each row is one line of JSON that holds its values by position.  JSON tells null, empty and
blank strings and lists apart and escapes line breaks; types that it lacks are written as exact
numbers or text: timestamps in microseconds, dates in days, bytes in base64.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineforge.plans.warehouse import table_location
from lineforge.sinks.text import write_lines
from lineforge.sources.tables import read_table


def plain_type(kind: T.DataType) -> T.DataType:
    """The type that JSON holds in place of ``kind``."""
    if isinstance(kind, T.TimestampType):
        return T.LongType()
    if isinstance(kind, T.DateType):
        return T.IntegerType()
    if isinstance(kind, T.BinaryType):
        return T.StringType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(plain_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f"c{i}", plain_type(f.dataType)) for i, f in enumerate(kind)])
    if isinstance(kind, T.MapType):
        return plain_type(T.ArrayType(T.StructType([T.StructField("key", kind.keyType), T.StructField("value", kind.valueType)])))
    if isinstance(kind, (T.StringType, T.BooleanType, T.NumericType)):
        return kind
    raise TypeError(f"a column of type {kind.simpleString()} cannot be written as text")


def to_plain(value: Column, kind: T.DataType) -> Column:
    """A value as its plain type."""
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(value)
    if isinstance(kind, T.DateType):
        return F.unix_date(value)
    if isinstance(kind, T.BinaryType):
        return F.translate(F.base64(value), "\r\n", "")
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: to_plain(x, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = [to_plain(value.getField(f.name), f.dataType).alias(f"c{i}") for i, f in enumerate(kind)]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.MapType):
        return F.transform(F.map_entries(value), lambda e: F.struct(
            to_plain(e["key"], kind.keyType).alias("c0"), to_plain(e["value"], kind.valueType).alias("c1")))
    return value


def from_plain(value: Column, kind: T.DataType) -> Column:
    """The value that a plain one stands for."""
    if isinstance(kind, T.TimestampType):
        return F.timestamp_micros(value)
    if isinstance(kind, T.DateType):
        return F.date_from_unix_date(value)
    if isinstance(kind, T.BinaryType):
        return F.unbase64(value)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: from_plain(x, kind.elementType))
    if isinstance(kind, T.StructType):
        fields = [from_plain(value.getField(f"c{i}"), f.dataType).alias(f.name) for i, f in enumerate(kind)]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.MapType):
        return F.map_from_entries(F.transform(value, lambda e: F.struct(from_plain(e["c0"], kind.keyType), from_plain(e["c1"], kind.valueType))))
    return value


def row_lines(df: DataFrame) -> DataFrame:
    """``line``: every row of a table as one line of text."""
    by_place = df.toDF(*(f"c{i}" for i in range(len(df.columns))))  # names may repeat or hold dots
    values = [to_plain(F.col(f"c{i}"), f.dataType).alias(f"c{i}") for i, f in enumerate(df.schema)]
    return by_place.select(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("line"))


def rows_of(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The table behind lines of text, given its schema; a line that is not such a row fails the query."""
    parsed = lines.select(F.from_json("line", plain_type(schema), {"mode": "FAILFAST"}).alias("row"))
    columns = [from_plain(F.col(f"row.c{i}"), f.dataType).alias(f.name) for i, f in enumerate(schema)]
    return parsed.select(*columns)


def export_table_job(spark: SparkSession, table: str, target: str) -> None:
    """Write a catalog table to ``target`` as text, one line per row, replacing what was there.

    A target that overlaps the table's own location is refused.
    """
    location = table_location(spark, table)
    write_lines(row_lines(read_table(spark, table)), target, sources=(location,) if location else ())


def rebuild_table(spark: SparkSession, exported: str, schema: T.StructType) -> DataFrame:
    """The table that :func:`export_table_job` wrote."""
    return rows_of(spark.read.option("lineSep", "\n").text(exported).withColumnRenamed("value", "line"), schema)
