"""Joining a folder's many small text files into a few large ones.

Files are taken in the order of their paths, byte by byte.  Large ones are cut into stretches,
and consecutive stretches form an output file.  One task per output file streams their bytes,
so no line is shuffled or parsed and no task holds more than a block (or one longer line).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.operators.running import with_total_before
from lineforge.plans.sort_job import MAX_PARTS
from lineforge.sinks.joined import line_blocks
from lineforge.sinks.text import write_lines
from lineforge.sources.files import filesystem, list_files
from lineforge.sources.paths import check_disjoint
from lineforge.sources.text import COMPRESSED

FILE_BYTES = 512 << 20
BLOCK_BYTES = 4 << 20
MARK = b"\xef\xbb\xbf"
# Names that Spark's readers skip: hidden files and folders, and markers such as _SUCCESS.
SKIPPED = r"/(\.|_[^=/]*(/|$))"


def next_line_start(file, at: int, length: int) -> int:
    """Where the first line that begins at or after byte ``at`` begins; ``length`` if there is none."""
    if at == 0:
        return 0
    at -= 1
    while at < length:
        block = file.read_at(min(BLOCK_BYTES, length - at), at)
        found = block.find(b"\n")
        if found >= 0:
            return at + found + 1
        at += len(block)
    return length


class _Stretch:
    """The bytes of a file from ``at`` to ``end``, as a stream."""

    def __init__(self, file, at: int, end: int):
        self.file, self.at, self.end = file, at, end

    def read(self, size: int) -> bytes:
        block = self.file.read_at(min(size, self.end - self.at), self.at) if self.at < self.end else b""
        self.at += len(block)
        return block


def _unmarked(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Blocks of lines from the start of a file, without its byte-order mark."""
    for i, block in enumerate(blocks):
        yield block.removeprefix(MARK) if i == 0 else block


def _stretch_lines(location: str, length: int, first: int, last: int, compressed: bool) -> Iterator[bytes]:
    """The lines that begin in a stretch of a file, in blocks without their last line end."""
    fs, path = filesystem(location)
    if compressed:
        with fs.open_input_stream(path) as stream:
            yield from _unmarked(line_blocks(stream))
        return
    with fs.open_input_file(path) as file:
        start = next_line_start(file, first, length)
        if start == 0 and length == len(MARK) and file.read_at(length, 0) == MARK:
            return  # a mark and no line
        blocks = line_blocks(_Stretch(file, start, next_line_start(file, last, length)))
        yield from _unmarked(blocks) if start == 0 else blocks


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file = None
    for batch in batches:
        for row in batch.to_pylist():
            for lines in _stretch_lines(row["location"], row["length"], row["first"], row["last"], row["compressed"]):
                lines = lines.replace(b"\r\n", b"\n").removesuffix(b"\r")
                if file != row["file"]:
                    file = row["file"]
                    # Readers drop one mark at the start of a file.  If the text itself begins with one, that needs another.
                    lines = MARK + lines if lines.startswith(MARK) else lines
                yield pa.RecordBatch.from_arrays([pa.array([lines], pa.binary())], names=["line"])


def compact_text_job(spark: SparkSession, source: str, target: str, file_bytes: int = FILE_BYTES) -> None:
    """Join the text files under the folder ``source`` into files of about ``file_bytes`` at ``target``, replacing it.

    Every line is kept, in the order of files and lines, and ends in LF.  A byte-order mark at the
    start of a source file is dropped; any other U+FEFF is text.  Compressed files are
    decompressed; each is read by one task.  Files that Spark's readers skip are skipped.  A
    source without any line gives one empty file.
    """
    check_disjoint(spark, source, target)
    files = list_files(spark, source).where((F.col("length") > 0) & ~F.col("path").rlike(SKIPPED))
    compressed = F.col("path").rlike(COMPRESSED)
    step = F.when(compressed, F.col("length")).otherwise(F.lit(file_bytes)).cast("bigint")
    stretches = files.select("path", "location", "length", compressed.alias("compressed"), step.alias("step"),
                             F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, step)).alias("first"))
    sized = stretches.withColumn("last", F.least(F.col("first") + F.col("step"), F.col("length"))).withColumn("size", F.col("last") - F.col("first"))
    placed = with_total_before(sized, ["path", "first"], "size", "before").withColumn("file", F.floor(F.col("before") / file_bytes).cast("int"))
    count = (placed.agg(F.max("file")).first()[0] or 0) + 1
    if count > MAX_PARTS:
        raise ValueError(f"more than {MAX_PARTS} files would not keep their names in order; choose larger files")
    lines: DataFrame = (placed.select("file", "before", "location", "length", "first", "last", "compressed")
                        .repartitionById(count, "file").sortWithinPartitions("before").mapInArrow(_join, "line BINARY"))
    write_lines(lines.select(F.col("line").cast("string").alias("line")), target)
