import gzip
import hashlib
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lineforge.plans.transfer import (export_files, file_digests, ingest_files, read_ingested, restore_chunks, store_chunks,
                                      upload_files, verify_roundtrip)
from lineforge.sinks.files import incoming_folder, write_chunked_files, write_files
from lineforge.sources.files import filesystem, list_files, read_files

# Made-up file contents covering the awkward cases: CRLF, a byte-order mark, NUL and 0xFF bytes.
FILES = {
    "/a/prose.txt": "héllo\r\nwörld".encode(),
    "/a/bom.txt": b"\xef\xbb\xbfwith bom\n",
    "/b/c/blob.bin": bytes(range(256)) + b"\x00\xff" * 10,
    "/b/_SUCCESS": b"",
    "/b/.keep": b"",
    "/b/empty-1.txt": b"",
    "/b/_under.txt": b"u",
    "/d/sp ace %25 =eq (p).txt": b"odd name",
    "/top.txt": b"at the root",
    "/_staging/inner.txt": b"inside a folder Spark would skip",
    "/.cache/x.bin": b"\x01",
    "/part=1/looks-partitioned.txt": b"k=v folder",
    "/packed/lines.txt.gz": gzip.compress(b"1\t2\n", mtime=0),
    "/packed/_hidden.gz": gzip.compress(b"3\t4\n", mtime=0),
    "/packed/not-really.bz2": b"plain text under a compressed file's name",
}


@pytest.fixture()
def tree(tmp, make_file):
    root = os.path.join(tmp, "src")
    for rel, data in FILES.items():
        make_file(root, rel, data)
    return root


def expected_digests():
    return sorted((p, len(d), hashlib.md5(d).hexdigest()) for p, d in FILES.items())


def rows(df):
    return sorted((r.path, r.n_bytes, r.md5) for r in df.collect())


def test_listing_includes_hidden_and_empty_files(spark, tree):
    listed = sorted((r.path, r.length) for r in list_files(spark, tree).collect())
    assert listed == sorted((p, len(d)) for p, d in FILES.items())


def test_read_files_is_byte_exact(spark, tree):
    assert rows(file_digests(read_files(spark, tree))) == expected_digests()


def test_ingest_replaces_target_and_is_idempotent(spark, tree, tmp):
    target = os.path.join(tmp, "table")
    spark.range(3).select(F.lit("/old").alias("path")).write.parquet(target)
    ingest_files(spark, tree, target)
    ingest_files(spark, tree, target)
    assert rows(file_digests(read_ingested(spark, target))) == expected_digests()


def test_ingest_refuses_nested_target(spark, tree):
    with pytest.raises(ValueError):
        ingest_files(spark, tree, os.path.join(tree, "inside"))


def test_export_writes_every_row_at_its_path(spark, tmp):
    table = spark.createDataFrame([(p, bytearray(d)) for p, d in FILES.items()], "path string, content binary")
    out = os.path.join(tmp, "out")
    os.makedirs(os.path.join(out, "a"))
    with open(os.path.join(out, "a", "prose.txt"), "wb") as fh:
        fh.write(b"old")
    written = export_files(table, out)
    assert rows(written) == expected_digests()
    for rel, data in FILES.items():
        assert open(out + rel, "rb").read() == data


def test_upload_replaces_same_paths_and_keeps_others(spark, tree, tmp, make_file):
    target = os.path.join(tmp, "dst")
    make_file(target, "/a/prose.txt", b"stale")
    make_file(target, "/other/keep.txt", b"keep me")
    upload_files(spark, tree, target)
    for rel, data in FILES.items():
        assert open(target + rel, "rb").read() == data
    assert open(target + "/other/keep.txt", "rb").read() == b"keep me"


def files_on_disk(root):
    return sorted(os.path.join(folder, name)[len(root):] for folder, _, names in os.walk(root) for name in names)


def test_stopped_upload_leaves_only_whole_source_files(spark, tree, tmp, make_file):
    make_file(tree, "/b/notes.lineforge-partial", b"a user's own file")
    target = os.path.join(tmp, "dst")
    # A stopped attempt: it has begun to write a file when its process dies.
    with incoming_folder(target) as temp_name:
        with open(temp_name(), "wb") as begun:
            begun.write(b"\x00\x01")
        assert not os.path.exists(target)
    upload_files(spark, tree, target)
    assert files_on_disk(target) == files_on_disk(tree)
    assert sorted(os.listdir(tmp)) == ["dst", "src"]


def test_failed_write_leaves_nothing_behind(spark, tmp):
    broken = spark.range(3).select(F.concat(F.lit("/f"), "id").alias("path"), F.when(F.col("id") < 2, F.lit(b"x")).otherwise(
        F.raise_error(F.lit("stopped half-way"))).alias("content"))
    with pytest.raises(Exception, match="half-way"):
        write_files(broken, f"{tmp}/out")
    assert [name for name in os.listdir(tmp) if name != "out"] == []


@pytest.mark.parametrize("chunk_bytes", [7, 1024])
def test_files_pass_through_numbered_chunks(spark, tree, tmp, chunk_bytes, monkeypatch):
    monkeypatch.setattr("lineforge.sources.files.BYTES_PER_TASK", 5 * chunk_bytes)  # several tasks for one file
    store_chunks(spark, tree, f"{tmp}/chunks", chunk_bytes)
    rows = spark.read.parquet(f"{tmp}/chunks").select("path", "chunk", F.octet_length("content").alias("n")).collect()
    expected = [(p, i, min(chunk_bytes, len(d) - i * chunk_bytes)) for p, d in FILES.items() for i in range(max(-(-len(d) // chunk_bytes), 1))]
    assert sorted(map(tuple, rows)) == sorted(expected)
    restore_chunks(spark, f"{tmp}/chunks", f"{tmp}/restored")
    assert files_on_disk(f"{tmp}/restored") == files_on_disk(tree)
    for rel, data in FILES.items():
        with open(f"{tmp}/restored{rel}", "rb") as fh:
            assert fh.read() == data


@pytest.mark.parametrize("chunks", [[0, 2], [0, 1], [1, 2], [0, 1, 1, 2], [0, 1, 2, 2]])
def test_missing_and_doubled_chunks_write_no_file(spark, tmp, chunks):
    table = spark.createDataFrame([("/a", i, 3, b"x") for i in chunks], "path string, chunk long, n_chunks long, content binary")
    with pytest.raises(Exception, match="chunk"):
        write_chunked_files(table, f"{tmp}/out")
    assert len(chunks) == 4 or not os.path.exists(f"{tmp}/out/a")


def test_roundtrip_reports_every_file_identical(spark, tree, tmp):
    result = verify_roundtrip(spark, tree, os.path.join(tmp, "t"), os.path.join(tmp, "x"))
    got = sorted((r.path, r.n_bytes, r.identical) for r in result.collect())
    assert got == sorted((p, len(d), True) for p, d in FILES.items())


def test_fingerprints_stream_every_file(spark, tree):
    from lineforge.sources.files import file_fingerprints

    got = sorted((r.path, r.n_bytes, r.md5, r.sha256) for r in file_fingerprints(spark, tree).collect())
    assert got == sorted((p, len(d), hashlib.md5(d).hexdigest(), hashlib.sha256(d).hexdigest())
                         for p, d in FILES.items())


def test_overlapping_attempts_leave_exact_bytes_and_no_temporary_file(tmp):
    from lineforge.sinks.files import _write_rows

    batch = pd.DataFrame({"path": ["/a.bin"], "content": [b"x" * 100_000]})
    with incoming_folder(f"{tmp}/out") as temp_name:
        first, second = (_write_rows(f"{tmp}/out", False, temp_name)(iter([batch])) for _ in range(2))
        next(first)
        next(second)
        second.close()
    assert os.listdir(tmp) == ["out"] and os.listdir(f"{tmp}/out") == ["a.bin"]
    with open(f"{tmp}/out/a.bin", "rb") as fh:
        assert fh.read() == b"x" * 100_000


def test_a_deep_chain_of_folders_is_listed_by_several_tasks(spark, tmp, make_file):
    for i in range(12):
        make_file(tmp, f"tree/a/b/c/d/f{i}/x.txt", b"1")
    listed = list_files(spark, f"{tmp}/tree", folders_per_task=4)
    assert listed.count() == 12
    tasks = listed.select(F.spark_partition_id()).distinct().count()
    assert tasks > 1


def test_hadoop_names_of_s3_are_understood():
    system, path = filesystem("s3a://bucket/key?region=eu-west-1")
    assert (system.type_name, path) == ("s3", "bucket/key")
