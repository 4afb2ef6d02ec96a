"""Tables written as text and rebuilt from it, and lines of files with byte-order marks."""

import datetime as dt
import math
import struct
from decimal import Decimal

import pytest

from lineforge.plans.table_text import export_table_job, rebuild_table, row_lines, rows_of
from lineforge.sources.text import read_lines_with_offsets

SCHEMA = ("id INT, name STRING, amount DOUBLE, at TIMESTAMP, tags ARRAY<STRING>, day DATE, raw BINARY, exact DECIMAL(38,10), "
          "inner STRUCT<`a.b`: TIMESTAMP, c: ARRAY<BINARY>>, m MAP<STRING, DATE>, flag BOOLEAN, name STRING")
STRINGS = [None, "", " ", "\t x ", "NULL", "null", "a\nb\r\nc\r", '"\\"\\\\', "é", "é", " \x85\x00﻿", "😀" * 900]
DOUBLES = [None, 0.1, -0.0, 1e308, 5e-324, math.inf, -math.inf, 123456789.12, 1 / 3, 1e22]
LISTS = [None, [], [""], [None], ["", None, "a,b"], ["red", "Red", " blue"]]


def rows():
    for i in range(24):
        moment = [None, dt.datetime(2026, 1, 1, 0, 0, 0, 1), dt.datetime(1500, 3, 1, 5, 7, 9, 999999), dt.datetime(9999, 12, 31, 23, 59, 59)][i % 4]
        raw = [None, b"", b"\x00\xff" * 60][i % 3]
        yield (i % 5 or None, STRINGS[i % len(STRINGS)], DOUBLES[i % len(DOUBLES)], moment, LISTS[i % len(LISTS)], moment and moment.date(), raw,
               [None, Decimal("12345678901234567890.0000000001")][i % 2], None if i % 5 == 0 else (moment, [raw]),
               [None, {}, {"k": None, "": dt.date(2026, 2, 3)}][i % 3], [None, True, False][i % 3], STRINGS[-1 - i % 5])
    yield (None,) * 12


def as_key(row):
    values = [bytes(x) if isinstance(x, bytearray) else struct.pack("d", x) if isinstance(x, float) else x for x in row]
    return repr(values).replace("bytearray(b", "(b")


def test_any_table_comes_back_from_its_text(spark):
    table = spark.createDataFrame(list(rows()), SCHEMA)
    lines = row_lines(table)
    for line in lines.collect():
        assert not set("\r\n") & set(line.line)
    assert sorted(map(as_key, rows_of(lines, table.schema).collect())) == sorted(map(as_key, table.collect()))


def test_catalog_table_is_exported_and_rebuilt(spark, tmp):
    table = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (None, None)], "id int, name string")
    table.write.parquet(f"{tmp}/stored")
    spark.sql("DROP TABLE IF EXISTS exported_names")
    spark.catalog.createTable("exported_names", path=f"{tmp}/stored", source="parquet")
    for _ in range(2):  # the second run replaces the first
        export_table_job(spark, "exported_names", f"{tmp}/text")
    assert spark.read.text(f"{tmp}/text").count() == 3
    assert sorted(rebuild_table(spark, f"{tmp}/text", table.schema).collect(), key=str) == sorted(table.collect(), key=str)
    with pytest.raises(ValueError, match="overlaps"):
        export_table_job(spark, "exported_names", f"{tmp}/stored/text")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        rows_of(spark.createDataFrame([("{",)], "line string"), table.schema).collect()


@pytest.mark.parametrize("split_bytes", [8, 1 << 20])
def test_marks_count_in_offsets_and_only_the_first_is_no_text(spark, tmp, make_file, split_bytes):
    mark = "﻿".encode()
    files = {"none.txt": b"ab\ncd\n", "one.txt": mark + b"ab\r\n\r\ncd" + mark + b"\n" + mark + b"e", "two.txt": mark * 2 + b"\nx\n",
             "blank.txt": mark + b"\n" + b"x\n", "end.txt": mark + b"long line without end"}
    expected = []
    for name, data in files.items():
        make_file(tmp, f"in/{name}", data)
        at = 0
        for line in data.removesuffix(b"\n").split(b"\n"):
            text = line.removeprefix(mark) if at == 0 else line
            expected.append((name, at, text.removesuffix(b"\r").decode()))
            at += len(line) + 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        found = [(r.path.rsplit("/", 1)[1], r.offset, r.line) for r in read_lines_with_offsets(spark, f"{tmp}/in").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(found) == sorted(expected)
