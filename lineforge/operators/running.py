"""Running totals over all rows of a DataFrame in an order, without a single-task window.

Rows are sorted in ranges, each task adds up its own range, and the small table of range
totals gives where each range begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from lineforge.session import stage


def _add_up(value: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch.column(value).to_numpy()
            before = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(before, pa.int64())],
                                             names=[*batch.schema.names, "_part", "_before"])
    return run


def with_total_before(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with a BIGINT column: the sum of ``value`` over all rows that come earlier in ``order``.

    ``value`` is a BIGINT without nulls, and ``order`` identifies a row.  The result is stored on
    shared scratch storage in files that follow the order.
    """
    schema = StructType([*df.schema.fields, StructField("_part", IntegerType()), StructField("_before", LongType())])
    added = stage(df.orderBy(*order).mapInArrow(_add_up(value), schema), "running-totals")
    totals = added.groupBy("_part").agg(F.sum(value).alias("_total"))
    # One row per range: a small task, whatever the data's size.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(totals.select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")), "range-starts")
    return added.join(starts, "_part").withColumn(name, F.col("_start") + F.col("_before")).drop("_part", "_start", "_before")
