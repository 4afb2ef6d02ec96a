import gzip

from lineforge.sources.paths import qualify
from lineforge.sources.text import read_lines, read_lines_with_offsets, strip_root


def test_lines_keep_text_and_strip_terminators(spark, tmp, make_file):
    make_file(tmp, "a/crlf.txt", b"x\ty\r\n\r\n  spaced  \r\n")
    make_file(tmp, "a/lf.txt", b"one\n\ntwo\rstill two\nlast")
    rows = sorted((r.path.rsplit("/", 1)[1], r.line) for r in read_lines(spark, tmp, with_path=True).collect())
    assert rows == sorted([("crlf.txt", "x\ty"), ("crlf.txt", ""), ("crlf.txt", "  spaced  "),
                           ("lf.txt", "one"), ("lf.txt", ""), ("lf.txt", "two\rstill two"), ("lf.txt", "last")])


def test_paths_are_decoded(spark, tmp, make_file):
    make_file(tmp, "d/naïve a+b %20=x.txt", b"1\n")
    df = read_lines(spark, tmp, with_path=True)
    rel = df.select(strip_root(df.path, qualify(spark, tmp)).alias("p")).first().p
    assert rel == "/d/naïve a+b %20=x.txt"


def test_byte_offsets_across_many_splits(spark, tmp, make_file):
    # Non-ASCII text and a mix of terminators; small splits force one file over many tasks.
    lines = [("é" * (i % 7)) + f"{i}\tv" for i in range(3000)]
    data = "".join(line + ("\r\n" if i % 2 else "\n") for i, line in enumerate(lines)).encode()
    make_file(tmp, "big.txt", data)
    make_file(tmp, "small.txt", b"a\nbb\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines_with_offsets(spark, tmp).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = sorted((r.offset, r.line) for r in rows if r.path.endswith("big.txt"))
    expected, pos = [], 0
    for i, line in enumerate(lines):
        expected.append((pos, line))
        pos += len(line.encode()) + (2 if i % 2 else 1)
    assert big == expected
    assert sorted((r.offset, r.line) for r in rows if r.path.endswith("small.txt")) == [(0, "a"), (2, "bb")]


def test_compressed_files_are_read_by_suffix(spark, tmp, make_file):
    make_file(tmp, "c/z.txt.gz", gzip.compress(b"1\t2\r\n3\t4\r\n"))
    make_file(tmp, "c/plain.txt", b"5\t6\n")
    assert sorted(r.line for r in read_lines(spark, f"{tmp}/c").collect()) == ["1\t2", "3\t4", "5\t6"]


def test_offsets_of_selected_lines_across_splits_and_batches(spark, tmp, make_file):
    from pyspark.sql import functions as F

    from lineforge.sources.text import offsets_of_selected_lines, strip_cr

    lines = [("ü" * (i % 5)) + (f"bad{i}" if i % 97 == 0 else f"{i}\tok") for i in range(4000)]
    data = "".join(line + ("\r\n" if i % 3 else "\n") for i, line in enumerate(lines)).encode()
    make_file(tmp, "f1.txt", data)
    make_file(tmp, "sub/f2.txt", b"x\nbad-a\ny\nbad-b")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        line = strip_cr(F.col("value"))
        rows = offsets_of_selected_lines(spark, tmp, line.contains("bad"), line).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected, pos = [], 0
    for i, text in enumerate(lines):
        if "bad" in text:
            expected.append(("f1.txt", pos, text))
        pos += len(text.encode()) + (2 if i % 3 else 1)
    expected += [("f2.txt", 2, "bad-a"), ("f2.txt", 10, "bad-b")]
    got = sorted((r.path.rsplit("/", 1)[1], r.offset, r.line) for r in rows)
    assert got == sorted(expected)


def test_offsets_when_a_line_is_longer_than_a_split(spark, tmp, make_file):
    lines = ["a", "x" * 10000, "b\tc", "é" * 3000, "d"]
    make_file(tmp, "long.txt", "".join(line + "\n" for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        rows = read_lines_with_offsets(spark, tmp).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected, pos = [], 0
    for line in lines:
        expected.append((pos, line))
        pos += len(line.encode()) + 1
    assert sorted((r.offset, r.line) for r in rows) == expected
