import os

import pytest
from pyspark.errors import PySparkException


def output_text(path: str) -> str:
    names = sorted(n for n in os.listdir(path) if not n.startswith((".", "_")))
    return "".join(open(os.path.join(path, n), encoding="utf-8").read() for n in names)


def data_files(path: str) -> list[str]:
    return sorted(n for n in os.listdir(path) if not n.startswith((".", "_")))


def test_sink_refuses_to_overwrite_its_own_input(spark, tmp, make_file):
    from lineforge.sinks.text import write_lines

    make_file(tmp, "data/a.txt", b"x\n")
    df = spark.read.text(f"{tmp}/data").withColumnRenamed("value", "line")
    with pytest.raises(ValueError):
        write_lines(df, f"{tmp}/data", sources=(f"{tmp}/data",))
    with pytest.raises(ValueError):
        write_lines(df, tmp, sources=(f"{tmp}/data",))
    assert open(f"{tmp}/data/a.txt", "rb").read() == b"x\n"


def test_tsv_sink_fails_on_a_null_value(spark, tmp):
    from lineforge.sinks.text import write_pairs

    df = spark.createDataFrame([(1, None)], "k bigint, v bigint")
    with pytest.raises(PySparkException):
        write_pairs(df, f"{tmp}/out")
    assert not os.path.exists(f"{tmp}/out/_SUCCESS")


def test_tsv_sink_writes_canonical_lines(spark, tmp):
    from lineforge.sinks.text import write_pairs

    df = spark.createDataFrame([(-9223372036854775808, 0), (7, -1)], "k bigint, v bigint").coalesce(1)
    write_pairs(df, f"{tmp}/out")
    assert output_text(f"{tmp}/out") == "-9223372036854775808\t0\n7\t-1\n"
