from pyspark.sql import functions as F

from lineforge.functions.fields import field, field_count, first_two_fields

CASES = [
    ("1\t2\tjunk", 3, "1", "2"),
    ("1\t2\t", 2, "1", "2"),
    ("1\t", 1, "1", None),
    ("1\t\t2", 3, "1", ""),
    ("", 1, "", None),
    ("\t\t", 0, None, None),
    ("\tx", 2, "", "x"),
    (" a \t B ", 2, " a ", " B "),
    ("no tabs", 1, "no tabs", None),
]


def test_fields_follow_split_semantics(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    f0, f1 = first_two_fields(F.col("line"))
    rows = df.select(field_count("line").alias("n"), f0.alias("f0"), f1.alias("f1")).collect()
    assert [(r.n, r.f0, r.f1) for r in rows] == [c[1:] for c in CASES]


def test_field_by_position_matches_python_split(spark):
    lines = [c[0] for c in CASES] + ["a\tb\tc\td", "a\t\t\td\t\t"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    rows = df.select(*[field("line", i).alias(f"f{i}") for i in range(5)]).collect()
    for line, row in zip(lines, rows):
        parts = line.split("\t")
        if len(parts) > 1:
            while parts and parts[-1] == "":
                parts.pop()
        expected = [parts[i] if i < len(parts) else None for i in range(5)]
        assert list(row) == expected, line
