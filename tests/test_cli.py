import os

from lineforge.__main__ import main


def test_sort_and_check_from_the_command_line(spark, tmp, make_file):
    make_file(tmp, "in/a.tsv", b"3\t1\n1\t2\nbad line\n")
    assert main(["sort", f"{tmp}/in", f"{tmp}/out", "--quarantine", f"{tmp}/bad"]) == 0
    assert main(["check-sorted", f"{tmp}/out"]) == 0
    names = sorted(n for n in os.listdir(f"{tmp}/out") if n.startswith("part-"))
    assert "".join(open(f"{tmp}/out/{n}").read() for n in names) == "1\t2\n3\t1\n"
    assert [r.line for r in spark.read.parquet(f"{tmp}/bad").collect()] == ["bad line"]


def test_file_commands(spark, tmp, make_file):
    make_file(tmp, "src/a/_hidden.bin", b"\x00\xff")
    make_file(tmp, "src/b.txt", b"b\r\n")
    assert main(["ingest", f"{tmp}/src", f"{tmp}/table"]) == 0
    assert main(["export", f"{tmp}/table", f"{tmp}/exported"]) == 0
    assert main(["upload", f"{tmp}/src", f"{tmp}/copy"]) == 0
    for root in ("exported", "copy"):
        assert open(f"{tmp}/{root}/a/_hidden.bin", "rb").read() == b"\x00\xff"
        assert open(f"{tmp}/{root}/b.txt", "rb").read() == b"b\r\n"


def test_validate_and_first_column_commands(spark, tmp, make_file):
    make_file(tmp, "in/a.tsv", b"1\t2\nx\n")
    assert main(["validate", f"{tmp}/in", f"{tmp}/bad"]) == 0
    assert [(r.offset, r.line) for r in spark.read.parquet(f"{tmp}/bad").collect()] == [(4, "x")]
    spark.createDataFrame([(5, "a"), (None, "b")], "id int, name string").write.parquet(f"{tmp}/t")
    spark.sql("DROP TABLE IF EXISTS cli_t")
    spark.catalog.createTable("cli_t", path=f"{tmp}/t", source="parquet")
    assert main(["first-column", "cli_t", f"{tmp}/c1"]) == 0
    assert sorted(r.value for r in spark.read.text(f"{tmp}/c1").collect()) == ["0", "5"]
