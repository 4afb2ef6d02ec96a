import pytest
from pyspark.errors import PySparkException

from lineforge.functions.numbers import is_long, parse_long, try_parse_long
from lineforge.operators.pairs import parse_pairs, split_pairs

VALID = [
    ("1\t2\tjunk", (1, 2)),
    ("1\t2\t", (1, 2)),
    ("+7\t007", (7, 7)),
    ("-0\t0", (0, 0)),
    ("9223372036854775807\t-9223372036854775808", (9223372036854775807, -9223372036854775808)),
    ("٣\t1", (3, 1)),            # Arabic-Indic digit three
    ("\U0001D7D9\t\U0001E953", (1, 3)),  # digits beyond the Basic Multilingual Plane
    ("１２\t-٥", (12, -5)),  # full-width one, two; Arabic-Indic five
]
INVALID = ["", "1", "1\t", "\t1", "1\t\t2", " 1\t2", "1\t2 ", "1 2", "1.0\t2", '"1"\t2', "k\tv",
           "key\tvalue", "9223372036854775808\t1", "1\t-9223372036854775809", "NaN\t1", "0x1F\t2",
           "null\t1", "1,2", "+\t1", "-\t1", "1\r\t2", "1\t2\r", "\t\t"]


def test_valid_lines_parse(spark):
    df = spark.createDataFrame([(line,) for line, _ in VALID], "line string")
    got = [(r.k, r.v) for r in parse_pairs(df).collect()]
    assert got == [pair for _, pair in VALID]


@pytest.mark.parametrize("line", INVALID)
def test_invalid_line_fails_strict_parse(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    with pytest.raises(PySparkException):
        parse_pairs(df).collect()


def test_strict_parse_fails_even_when_one_column_is_selected(spark):
    df = spark.createDataFrame([("1\tx",)], "line string")
    with pytest.raises(PySparkException):
        parse_pairs(df).select("k").collect()


def test_split_pairs_separates_valid_and_invalid(spark):
    lines = [line for line, _ in VALID] + INVALID
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id int, line string")
    valid, invalid = split_pairs(df, keep=("id",))
    assert sorted(r.id for r in valid.collect()) == list(range(len(VALID)))
    assert sorted(r.line for r in invalid.collect()) == sorted(INVALID)


def test_scalar_parse_long(spark):
    df = spark.createDataFrame([("-00123",), ("+0",), ("٣٠",)], "s string")
    assert [r.n for r in df.select(parse_long("s").alias("n")).collect()] == [-123, 0, 30]
    bad = spark.createDataFrame([("12a",)], "s string")
    with pytest.raises(PySparkException):
        bad.select(parse_long("s")).collect()
    both = bad.select(try_parse_long("s").alias("n"), is_long("s").alias("ok")).first()
    assert both.n is None and both.ok is False


def test_parse_does_not_depend_on_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(" 1",), ("1.5",), ("99999999999999999999",)], "s string")
        assert [r.n for r in df.select(try_parse_long("s").alias("n")).collect()] == [None, None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_row_guard_fails_even_a_bare_count(spark):
    df = spark.createDataFrame([("1\t2",), ("1\tx",)], "line string")
    assert parse_pairs(df).count() == 2  # no column read, no parse
    with pytest.raises(PySparkException):
        parse_pairs(df, guard_rows=True).count()
    ok = spark.createDataFrame([("1\t2",), ("+3\t٤",)], "line string")
    assert [(r.k, r.v) for r in parse_pairs(ok, guard_rows=True).collect()] == [(1, 2), (3, 4)]
