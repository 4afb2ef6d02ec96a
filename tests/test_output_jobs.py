"""Indexing, comparing, compacting and publishing outputs."""

import os
import random

import pytest
from lineforge.operators.running import with_total_before
from lineforge.plans import compaction, key_index
from lineforge.plans.publish import publish_pairs_job, publish_table


def pairs(seed, n):
    rng = random.Random(seed)
    return [(0 if rng.random() < 0.3 else rng.randint(-500, 500), rng.randint(-3, 3)) for _ in range(n)]


def write_pairs(make_file, root, rows, name="a.tsv"):
    return make_file(root, name, "".join(f"{k}\t{v}\n" for k, v in rows).encode())


def joined_parts(path):
    return b"".join(open(os.path.join(path, name), "rb").read() for name in sorted(os.listdir(path)) if name.startswith("part-"))


def test_total_before_each_row(spark):
    rows = [(i, (i * 7) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, size long").repartition(5)
    got = {r.id: r.before for r in with_total_before(df, ["id"], "size", "before").collect()}
    assert got == {i: sum(size for j, size in rows if j < i) for i, _ in rows}
    assert with_total_before(df.where("id < 0"), ["id"], "size", "before").collect() == []


@pytest.mark.parametrize("num_files", [1, 5])
def test_index_gives_the_bytes_of_every_key(spark, tmp, make_file, num_files, monkeypatch):
    monkeypatch.setattr(key_index, "BLOCK_BYTES", 50)
    rows = pairs(1, 900)
    write_pairs(make_file, f"{tmp}/in", rows)
    key_index.sort_with_index_job(spark, f"{tmp}/in", f"{tmp}/out", f"{tmp}/index", num_files=num_files)
    text = joined_parts(f"{tmp}/out")
    index = {r.k: r for r in spark.read.parquet(f"{tmp}/index").collect()}
    lines = {k: "".join(f"{k}\t{v}\n" for key, v in sorted(rows) if key == k).encode() for k, _ in rows}
    assert {k: text[r.start:r.start + r.n_bytes] for k, r in index.items()} == lines
    assert {k: r.n_lines for k, r in index.items()} == {k: data.count(b"\n") for k, data in lines.items()}
    wanted = spark.createDataFrame([(0,), (rows[3][0],), (9999,), (0,), (None,)], "k long")
    read = {}
    for r in sorted(key_index.read_indexed(spark, f"{tmp}/out", f"{tmp}/index", wanted).collect(), key=lambda r: r.at):
        read[r.k] = read.get(r.k, b"") + r.content
    assert read == {k: lines[k] for k in {0, rows[3][0]}}


def test_failed_sort_leaves_no_index_of_the_old_output(spark, tmp, make_file):
    write_pairs(make_file, f"{tmp}/in", [(1, 1)])
    key_index.sort_with_index_job(spark, f"{tmp}/in", f"{tmp}/out", f"{tmp}/index")
    make_file(f"{tmp}/in", "b.tsv", b"no number\n")
    with pytest.raises(Exception, match="invalid sort input line"):
        key_index.sort_with_index_job(spark, f"{tmp}/in", f"{tmp}/out", f"{tmp}/index")
    assert spark.read.parquet(f"{tmp}/index").isEmpty()


# Made-up files: marks at the start, twice and inside, both line ends, no last line end, names out of order.
TEXTS = {
    "b/2.txt": "\ufeff\ufeffmarked twice\n\n\nx\n", "b/10.txt": "\ufeffone\r\ntwo\r\n\r\n", "a.txt": "no end", "é.txt": "last \ufeff\n",
    "Z.txt": "long " * 60 + "\n" + "s\n" * 90, "empty.txt": "", "_SUCCESS": "", ".hidden": "skipped\n", "_logs/x.txt": "skipped\n",
}


def test_compaction_refuses_nested_folders(spark, tmp, make_file):
    make_file(f"{tmp}/in", "a.txt", b"x\n")
    for target in (f"{tmp}/in", f"{tmp}/in/out", tmp):
        with pytest.raises(ValueError, match="overlaps"):
            compaction.compact_text_job(spark, f"{tmp}/in", target)


def test_published_table_changes_as_a_whole(spark, tmp, make_file):
    table = "published_" + os.path.basename(tmp).replace("-", "_")
    write_pairs(make_file, f"{tmp}/one", [(1, 1), (1, 1)])
    write_pairs(make_file, f"{tmp}/two", [(2, 2)])
    make_file(f"{tmp}/two", "bad.tsv", b"x\ty\n")

    def stored():
        return sorted(map(tuple, spark.table(table).collect()))

    try:
        publish_pairs_job(spark, f"{tmp}/one", table, f"{tmp}/versions")
        assert stored() == [(1, 1), (1, 1)]
        with pytest.raises(Exception, match="invalid sort input line"):
            publish_pairs_job(spark, f"{tmp}/two", table, f"{tmp}/versions")
        assert stored() == [(1, 1), (1, 1)] and len(os.listdir(f"{tmp}/versions")) == 1
        with pytest.raises(ValueError, match="columns"):
            publish_table(spark.range(3), table, f"{tmp}/versions")
        publish_pairs_job(spark, f"{tmp}/two", table, f"{tmp}/versions", quarantine=f"{tmp}/bad")
        assert stored() == [(2, 2)]
        assert [r.line for r in spark.read.parquet(f"{tmp}/bad").collect()] == ["x\ty"]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
