import hashlib
import os
import time

import pytest
from pyspark.sql.datasource import InputPartition
import shutil

from lineforge.streaming.file_ingest import file_table_digests, ingest_new_files
from lineforge.streaming.greetings import read_answers, start_greeting_stream


def land(staged: str, watch: str, name: str) -> None:
    os.makedirs(watch, exist_ok=True)
    os.replace(os.path.join(staged, name), os.path.join(watch, name))


def test_greeting_stream_answers_each_call_once(spark, tmp):
    calls = spark.createDataFrame(
        [(1, "Ana"), (2, None), (3, " x\t"), (1, "Ana")], "call_id bigint, name string"
    ).selectExpr("call_id", "name", "timestamp'2026-01-01 00:00:00' AS called_at",
                 "timestamp'2026-01-02 00:00:00' AS arrived_at")
    staged, watch = os.path.join(tmp, "staged"), os.path.join(tmp, "watch")
    calls.coalesce(1).write.parquet(staged)
    os.makedirs(watch)
    answers, ckpt = os.path.join(tmp, "answers"), os.path.join(tmp, "ckpt")
    start_greeting_stream(spark, watch, answers, ckpt).awaitTermination()
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(staged, name), os.path.join(watch, name))
    start_greeting_stream(spark, watch, answers, ckpt).awaitTermination()
    start_greeting_stream(spark, watch, answers, ckpt).awaitTermination()
    got = sorted((r.call_id, r.greeting) for r in read_answers(spark, answers).collect())
    assert got == [(1, "helloAna"), (1, "helloAna"), (2, "hellonull"), (3, "hello x\t")]


def test_file_ingest_takes_every_file_once(spark, tmp, make_file):
    # Made-up files, including names Spark's file sources would skip and an old modification time.
    files = {"/_SUCCESS": b"", "/.keep": b"", "/x/a.bin": b"\x00\xff", "/x/empty-1.txt": b"", "/y/old.txt": b"old"}
    staged, watch, table = (os.path.join(tmp, n) for n in ("staged", "watch", "table"))
    for rel, data in files.items():
        make_file(staged, rel, data)
    os.utime(staged + "/y/old.txt", (0, 0))
    order = sorted(files)
    for rel in order[:2]:
        land_rel(staged, watch, rel)
    ingest_new_files(spark, watch, table)
    for rel in order[2:]:
        land_rel(staged, watch, rel)
    ingest_new_files(spark, watch, table)
    ingest_new_files(spark, watch, table)
    got = sorted((r.path, r.n_bytes, r.md5) for r in file_table_digests(spark, table).collect())
    assert got == sorted((p, len(d), hashlib.md5(d).hexdigest()) for p, d in files.items())


def land_rel(staged: str, watch: str, rel: str) -> None:
    os.makedirs(os.path.dirname(watch + rel), exist_ok=True)
    os.replace(staged + rel, watch + rel)


def test_file_ingest_recovers_from_a_run_stopped_before_commit(spark, tmp, make_file):
    watch, table = os.path.join(tmp, "watch"), os.path.join(tmp, "table")
    make_file(watch, "/a.txt", b"alpha")
    make_file(watch, "/b/_c.txt", b"")
    # What a run stopped before its commit leaves behind: a run folder with a data
    # file but no _SUCCESS marker (made up for the test).
    spark.createDataFrame([("/a.txt", None, 5, bytearray(b"alpha"))],
                          "path string, modified timestamp, length bigint, content binary") \
        .write.parquet(os.path.join(table, "run=0"))
    os.remove(os.path.join(table, "run=0", "_SUCCESS"))
    assert ingest_new_files(spark, watch, table) == 0
    got = sorted((r.path, r.n_bytes) for r in file_table_digests(spark, table).collect())
    assert got == [("/a.txt", 5), ("/b/_c.txt", 0)]


def test_file_stream_delivers_every_file_once(spark, tmp, make_file):
    from lineforge.streaming.file_stream import start_file_ingest_stream

    # Made-up files, including names Spark's own file source skips.
    files = {"/_SUCCESS": b"", "/.keep": b"k", "/x/a.bin": b"\x00\xff", "/x/empty-1.txt": b"", "/y/old.txt": b"old"}
    staged, watch, table, ckpt = (os.path.join(tmp, n) for n in ("staged", "watch", "table", "ckpt"))
    for rel, data in files.items():
        make_file(staged, rel, data)
    os.utime(staged + "/y/old.txt", (0, 0))
    os.makedirs(watch)
    order = sorted(files)
    for rel in order[:2]:
        land_rel(staged, watch, rel)
    start_file_ingest_stream(spark, watch, table, ckpt).awaitTermination()
    for rel in order[2:]:
        land_rel(staged, watch, rel)
    start_file_ingest_stream(spark, watch, table, ckpt).awaitTermination()
    start_file_ingest_stream(spark, watch, table, ckpt).awaitTermination()
    rows = spark.read.parquet(table).collect()
    got = sorted((r.path, r.length, hashlib.md5(bytes(r.content)).hexdigest()) for r in rows)
    assert got == sorted((p, len(d), hashlib.md5(d).hexdigest()) for p, d in files.items())


def test_a_discovered_file_that_vanished_stops_the_stream(tmp):
    from lineforge.streaming.file_stream import LandedFiles

    reader = LandedFiles({"path": tmp, "discoveryLog": f"{tmp}/log"}).streamReader(None)
    with pytest.raises(FileNotFoundError):
        list(reader.read(InputPartition({"root": tmp, "paths": ["/gone.txt"]})))
