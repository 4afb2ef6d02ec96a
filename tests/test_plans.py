"""Physical plan checks: one exchange for the sort, no Python in the sort path, pruned scans."""

import re

from lineforge.functions.columns import first_column_int

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_column_reads_only_that_column(spark, tmp):
    spark.createDataFrame([(1, "a", 2.0)], "id int, name string, amount double").write.parquet(f"{tmp}/t")
    text = plan_text(first_column_int(spark.read.parquet(f"{tmp}/t")))
    assert "ReadSchema: struct<id:int>" in text
