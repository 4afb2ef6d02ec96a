"""Web archives in the WARC format: written by Spark's text writer, read by a data source.

Records with equal payloads are stored once: the one with the smallest page id is a
``response``, the others are ``revisit`` records that name it and hold no payload.  A page
that shares both payload and id with that one is a response too.  Null pages are empty,
and a null url leaves its header out.

The reader splits an archive by files and reads record heads first.  Conditions on record
columns reach it, so records they exclude, and payloads nobody asked for, are skipped on
disk without being read.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition

from lineforge.llm.staging import stage
from lineforge.sources.files import filesystem

RECORD_END = "\r\n\r\n"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
                 "payload_length long, payload binary")
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
BATCH_BYTES = 8 << 20
BATCH_RECORDS = 4096
COPY_SLOTS = 1 << 20


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of binary data in upper-case base32."""
    digest = F.sha1(data)
    fives = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_first_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(page_id, url, html)`` rows with ``digest`` and, for later copies, the ``first_id`` they repeat.

    Only pages that may have a copy are joined to the first ones, so the texts of all others
    are never shuffled.  They are told apart by a part of their digest's hash, of which there
    are few enough values to broadcast.  ``pages`` is read three times and must not change.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                         base32_sha1(html.cast("binary")).alias("digest"))
    copies = (pages.where(F.octet_length("html") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    copies = stage(copies, "page-copies")
    slot = F.pmod(F.xxhash64("digest"), F.lit(COPY_SLOTS))
    slots = F.broadcast(copies.select(slot.alias("slot")).distinct())
    single = pages.join(slots, slot == F.col("slot"), "left_anti").withColumn("first_id", F.lit(None).cast("long"))
    copied = pages.join(slots, slot == F.col("slot"), "left_semi").join(copies, "digest", "left").withColumn(
        "first_id", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")))
    return single.unionByName(copied)


def record_text(date: Column) -> Column:
    """The whole record of a page, but for the two line ends that close it."""
    length = F.octet_length("html").cast("string")
    revisit = F.col("first_id").isNotNull()
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length, F.lit("\r\n\r\n"))
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("html")))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page_uri(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page_id).cast("string"), F.lit(">"))

    return F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", page_uri("page_id")),
        header("WARC-Date", date),
        # Control characters and spaces would end the header or the address.
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", page_uri("first_id")),
        header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archive(pages: DataFrame, path: str, records_per_file: int = 100_000) -> None:
    """Write every page as one record; tasks write files of at most ``records_per_file`` records."""
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    (with_first_copies(pages).select(record_text(date).alias("value")).write
     .option("lineSep", RECORD_END).option("maxRecordsPerFile", records_per_file).text(path))


class ArchiveFile(InputPartition):
    """One archive file, read by one task."""


def read_head(file: io.BufferedIOBase) -> dict[str, str] | None:
    """The next block of headers, by lower-case name; None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):  # the line ends that close the record before
        line = file.readline()
    if not line:
        return None
    found = {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.partition(b":")
        found[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    return found


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.accepted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            column = condition.attribute[0] if hasattr(condition, "attribute") else None
            if column not in HEADERS or not isinstance(condition, (EqualTo, EqualNullSafe, In)):
                yield condition
                continue
            values = set(condition.value) if isinstance(condition, In) else {condition.value}
            self.accepted[column] = self.accepted.get(column, values) & values

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        system, path = filesystem(self.path)
        infos = system.get_file_info(fs.FileSelector(path, recursive=True)) if system.get_file_info(path).type == fs.FileType.Directory else [
            system.get_file_info(path)]
        return [ArchiveFile(i.path) for i in infos if i.type == fs.FileType.File and i.size and i.base_name[0] not in "._"]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # what Spark passes if there are no files
            return
        system, _ = filesystem(self.path)
        with system.open_input_file(partition.value) as raw:
            file = io.BufferedReader(raw, 1 << 18)
            if partition.value.endswith(".gz"):
                file = gzip.GzipFile(fileobj=file)
            rows, size = [], 0
            while (head := read_head(file)) is not None:
                length = int(head.get("content-length", 0))
                record = {column: head.get(name) for column, name in HEADERS.items()}
                if any(record[column] not in values for column, values in self.accepted.items()):
                    file.seek(length, io.SEEK_CUR)
                    continue
                begin = file.tell()
                http = read_head(file) or {} if length and "http" in head.get("content-type", "") else {}
                left = length - (file.tell() - begin)
                record["payload_length"] = int(http.get("content-length", left))
                record["payload"] = file.read(left) if self.payloads and record["record_type"] != "revisit" else None
                file.seek(begin + length)
                rows.append(record)
                size += left if self.payloads else 0
                if size >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                    yield self.batch(rows)
                    rows, size = [], 0
            if rows:
                yield self.batch(rows)

    @staticmethod
    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [(name, pa.string()) for name in HEADERS] + [("payload_length", pa.int64()), ("payload", pa.binary())]))


class ArchiveSource(DataSource):
    """Format ``warc``; option ``payloads`` false leaves the payload column null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ArchiveReader(self.options["path"], self.options.get("payloads", "true").lower() == "true")


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of a file or folder.  Switches on filter push-down for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)
