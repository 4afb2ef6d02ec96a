import datetime

import pytest
from pyspark.errors import PySparkException

from lineforge.functions.columns import first_column_int
from lineforge.functions.greeting import greet
from lineforge.plans.warehouse import read_first_column_output, warehouse_first_column_job
from lineforge.sources.tables import read_table


def test_first_column_by_position_with_null_as_zero(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (1, "c")], "id int, note string")
    assert sorted(r.c1 for r in first_column_int(df).collect()) == [0, 1, 1]


def test_first_column_ignores_names(spark):
    df = spark.createDataFrame([(5, 6)], "x int, y int").toDF("a.b", "a.b")
    assert [r.c1 for r in first_column_int(df).collect()] == [5]


def test_first_column_out_of_range_fails(spark):
    df = spark.createDataFrame([(2147483648,)], "id bigint")
    with pytest.raises(PySparkException):
        first_column_int(df).collect()


def test_first_column_of_wider_type_in_range(spark):
    df = spark.createDataFrame([(-2147483648,), (None,), (7,)], "id bigint")
    assert sorted(r.c1 for r in first_column_int(df).collect()) == [-2147483648, 0, 7]


def test_greeting(spark):
    df = spark.createDataFrame([("x",), ("",), (None,), ("null",), (" Ana\t",)], "name string")
    assert [r.g for r in df.select(greet("name").alias("g")).collect()] == \
        ["hellox", "hello", "hellonull", "hellonull", "hello Ana\t"]


def test_catalog_table_job_with_dotted_column(spark, tmp):
    df = spark.createDataFrame(
        [(3, "a", datetime.datetime(2026, 1, 1, 0, 0, 0, 123456)), (None, "b", None)],
        "id int, `odd.name` string, created timestamp")
    df.write.mode("overwrite").parquet(f"{tmp}/t")
    spark.sql("DROP TABLE IF EXISTS test_dotted")
    spark.catalog.createTable("test_dotted", path=f"{tmp}/t", source="parquet")
    back = read_table(spark, "test_dotted")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    warehouse_first_column_job(spark, "test_dotted", f"{tmp}/out")
    assert sorted(r.c1 for r in read_first_column_output(spark, f"{tmp}/out").collect()) == [0, 3]


def test_first_column_refuses_the_tables_own_location(spark, tmp):
    spark.range(3).write.parquet(f"{tmp}/t")
    spark.catalog.createTable("guarded_table", path=f"{tmp}/t", source="parquet")
    try:
        with pytest.raises(ValueError):
            warehouse_first_column_job(spark, "guarded_table", f"{tmp}/t")
        assert spark.table("guarded_table").count() == 3
    finally:
        spark.sql("DROP TABLE guarded_table")
