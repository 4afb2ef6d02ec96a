"""Positional column access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def positional_names(df: DataFrame) -> DataFrame:
    """Rename every column to ``c1, c2, ...`` by position.

    Selecting ``df.columns[0]`` resolves by name and breaks on duplicate or dotted
    names; renaming by position first avoids that.
    """
    return df.toDF(*[f"c{i + 1}" for i in range(len(df.columns))])


def int_or_zero(col: Column, source_type: T.DataType) -> Column:
    """A value read as a 32-bit integer with NULL read as 0; out-of-range values fail.

    The range check does not depend on the session's ANSI setting.
    """
    if isinstance(source_type, T.IntegerType):
        return F.coalesce(col, F.lit(0))
    as_int = col.try_cast("int")
    checked = F.when(col.isNull() | as_int.isNotNull(), as_int).otherwise(
        F.raise_error(F.concat(F.lit("value does not fit a 32-bit integer: "), col.cast("string"))))
    return F.coalesce(checked, F.lit(0))


def first_column_int(df: DataFrame) -> DataFrame:
    """Project the first column, by position, as INT ``c1`` with NULL read as 0."""
    source_type = df.schema.fields[0].dataType
    renamed = positional_names(df)
    return renamed.select(int_or_zero(F.col("c1"), source_type).alias("c1"))
