"""Text line sources.

Lines are read with Spark's text source, split at LF only; a CR before the LF is
removed, so LF and CRLF files both give the bare line text, and a CR inside a line
is kept.  Files are decompressed by name suffix (``.gz``, ``.bz2``, ...) and files
whose names start with ``_`` or ``.`` are skipped, as Spark's file sources do.

Byte offsets (:func:`read_lines_with_offsets`) are rebuilt without shuffling any
line: each task walks its input splits in order and keeps running byte counts
(UTF-8 size plus the LF), and each split's start is the total size of the
earlier splits of its file.  Only one row per split travels, so one huge file
is still read by many tasks.  A split that holds no line start (inside a line
longer than a split) emits nothing and needs nothing: that line's bytes are
counted by the split that emits it.

Spark's text reader drops one UTF-8 byte-order mark at the very start of a file.  Its
three bytes are found again where a file is longer than its lines, and count in the
offsets of all lines but the first, which stays at 0.  A compressed file's length says
nothing about its lines, so there a mark is not counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineforge.session import stage

LINE_SEP = "\n"
MARK_BYTES = 3
# Name suffixes of files that are decompressed while they are read.
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def strip_cr(value: Column) -> Column:
    """The line without a CR left over from a CRLF terminator."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def decoded_file_path() -> Column:
    """The scanned file's URI with percent escapes decoded (``+`` is kept as a plus).

    Most paths hold no escape, so the decoder only runs on those that do.
    """
    raw = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return F.when(F.instr(raw, "%") > 0, decoded).otherwise(raw)


def part_order(path: str) -> list[Column]:
    """Sort columns that put written parts in the order of their numbers, then of their names.

    Part numbers have five digits or more, so names alone misplace the parts from 100,000 on.
    """
    return [F.regexp_extract(path, r"/?part-(\d+)[^/]*$", 1).try_cast("bigint").asc_nulls_first(), F.col(path).asc()]


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw text scan of a file, folder (recursively) or glob: one ``value`` row per line."""
    reader = (spark.read.format("text")
              .option("lineSep", LINE_SEP)
              .option("recursiveFileLookup", "true"))
    return reader.load(path)


def read_lines(spark: SparkSession, path: str | list[str], with_path: bool = False) -> DataFrame:
    """One row per line: ``line`` (and ``path``, the decoded URI of its file, when asked)."""
    raw = scan_text(spark, path)
    line = strip_cr(F.col("value")).alias("line")
    if with_path:
        return raw.select(decoded_file_path().alias("path"), line)
    return raw.select(line)


def scan_with_split_order(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw lines with their file, input split start and a per-task sequence number.

    Within one split, ``seq`` increases by one per line in file order.
    """
    raw = scan_text(spark, path)
    return raw.select(
        decoded_file_path().alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value"),
    )


SPLIT_KEYS = ["_h1", "_h2", "split_start"]
_WALKED = "_split BOOLEAN, _h1 BIGINT, _h2 INT, split_start BIGINT, _file_size BIGINT, _bytes BIGINT"
_KEYS = 4  # the columns that come first, without the one for bytes


def _walk_splits(selected: str | None):
    """Per task: running byte offsets within each input split, in scan order.

    Takes ``_h1, _h2, split_start, _file_size, _nbytes`` and any further columns.  Emits one row
    per line with its offset inside its split and the further columns (only lines where
    ``selected`` is not null, if given), and one row per finished split with its total.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        open_key, open_bytes, schema = None, 0, None

        def rows(is_split: bool, keys: list, sizes, carried: list | None = None) -> pa.RecordBatch:
            carried = carried or [pa.nulls(len(sizes), field.type) for field in list(schema)[_KEYS + 1:]]
            names = ["_split", *schema.names[:_KEYS], "_bytes", *schema.names[_KEYS + 1:]]
            arrays = [pa.array(np.full(len(sizes), is_split)), *(pa.array(k, schema.field(i).type) for i, k in enumerate(keys)),
                      pa.array(sizes, pa.int64()), *carried]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            size = batch.num_rows
            if size == 0:
                continue
            schema = batch.schema
            keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(_KEYS)]
            nbytes = batch.column(_KEYS).to_numpy(zero_copy_only=False)
            new = np.empty(size, dtype=bool)
            new[0] = open_key is None or tuple(k[0] for k in keys) != open_key
            new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
            exclusive = np.cumsum(nbytes) - nbytes
            first = np.maximum.accumulate(np.where(new, np.arange(size), 0))
            within = exclusive - exclusive[first] + np.where((first == 0) & (not new[0]), open_bytes, 0)
            if new[0] and open_key is not None:
                yield rows(True, [[k] for k in open_key], [open_bytes])
            ends = np.flatnonzero(new[1:])  # a split ends at each index before a new one
            if len(ends):
                yield rows(True, [k[ends] for k in keys], within[ends] + nbytes[ends])
            lines = rows(False, keys, within, [batch.column(i) for i in range(_KEYS + 1, batch.num_columns)])
            yield lines.filter(lines.column(selected).is_valid()) if selected else lines
            open_key = tuple(k[-1] for k in keys)
            open_bytes = int(within[-1] + nbytes[-1])
        if open_key is not None:
            yield rows(True, [[k] for k in open_key], [open_bytes])

    return run


def _split_columns(path: Column, split_start: Column, file_size: Column, value: Column) -> list[Column]:
    # Two independent hashes of the file path identify a file in the offset
    # computation, so the (long) path string is not carried for every line.
    return [F.xxhash64(path).alias("_h1"), F.hash(path).alias("_h2"), split_start.alias("split_start"),
            F.when(path.rlike(COMPRESSED), F.lit(-1)).otherwise(file_size).cast("bigint").alias("_file_size"),
            (F.octet_length(value) + 1).cast("bigint").alias("_nbytes")]


def _split_starts(splits: DataFrame) -> DataFrame:
    """Byte position of each split's first line, and the bytes of a mark at the start of its file.

    A split begins after the file's earlier splits.  A file with a mark is longer than its lines
    by three bytes, or by two if its last line has no terminator.
    """
    file = Window.partitionBy("_h1", "_h2")
    earlier = file.orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    unread = F.col("_file_size") - F.sum("_bytes").over(file)
    return splits.select(*SPLIT_KEYS, F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_start"),
                         F.when(unread.isin(MARK_BYTES - 1, MARK_BYTES), MARK_BYTES).otherwise(0).alias("_mark"))


def _with_offsets(lines: DataFrame, splits: DataFrame) -> DataFrame:
    starts = stage(_split_starts(splits), "split-starts")
    position = F.col("_start") + F.col("_bytes")
    return lines.join(starts, SPLIT_KEYS).withColumn("offset", F.when(position == 0, position).otherwise(position + F.col("_mark")))


def walk_lines(spark: SparkSession, path: str | list[str], columns: dict[str, tuple[str, Column]],
               selected: str | None = None) -> DataFrame:
    """One scan of text files that keeps what byte offsets need, stored on shared scratch storage.

    ``columns`` are computed from each line's ``value`` and file and kept under their names, with
    their types.  With ``selected``, lines where that column is null are left out.  The lines
    are not shuffled: each task walks its input splits in order and keeps running byte counts.
    Read the result with :func:`walked_lines`.
    """
    meta = F.col("_metadata")
    narrow = scan_text(spark, path).select(
        *_split_columns(decoded_file_path(), meta["file_block_start"], meta["file_size"], F.col("value")),
        *(column.alias(name) for name, (_, column) in columns.items()))
    carried = "".join(f", {name} {kind}" for name, (kind, _) in columns.items())
    return stage(narrow.mapInArrow(_walk_splits(selected), _WALKED + carried), "walked-lines")


def walked_lines(walked: DataFrame, where: str = "true") -> DataFrame:
    """The kept columns and the ``offset`` of the lines for which a condition holds."""
    return _with_offsets(walked.where(f"not _split and ({where})"), walked.where("_split"))


def offsets_of_selected_lines(spark: SparkSession, path: str | list[str], selected: Column,
                              line: Column) -> DataFrame:
    """``(path, offset, line)`` of the lines for which ``selected`` holds (a small subset).

    One pass over the input; only the selected lines and one row per split leave the tasks.
    """
    walked = walk_lines(spark, path, {"path": ("STRING", F.when(selected, decoded_file_path())),
                                      "line": ("STRING", F.when(selected, line))}, selected="line")
    return walked_lines(walked).select("path", "offset", "line")


def line_offsets(scanned: DataFrame, line: Column) -> DataFrame:
    """``(path, offset, line)`` for every row of a text scan.

    ``scanned`` must be rows straight from a text scan with columns ``path``
    (decoded file URI), ``split_start``, ``file_size`` and ``value``, in scan order.  Each task
    walks its splits in order (no shuffle of the lines); the split totals come
    from a partial aggregation of a second scan.  The resulting table of split
    starts, one row per input split, is written first, so Spark joins it by its
    real size.
    """
    keys = _split_columns(F.col("path"), F.col("split_start"), F.col("file_size"), F.col("value"))
    walked = scanned.select(*keys, "path", line.alias("line")).mapInArrow(_walk_splits(None), _WALKED + ", path STRING, line STRING")
    totals = scanned.select(*keys).groupBy(*SPLIT_KEYS, "_file_size").agg(F.sum("_nbytes").alias("_bytes"))
    return _with_offsets(walked.where("not _split"), totals).select("path", "offset", "line")


def read_lines_with_offsets(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line: ``path`` (decoded file URI), ``offset`` (byte position) and ``line``."""
    meta = F.col("_metadata")
    scanned = scan_text(spark, path).select(
        decoded_file_path().alias("path"), meta["file_block_start"].alias("split_start"), meta["file_size"].alias("file_size"), "value")
    return line_offsets(scanned, strip_cr(F.col("value")))


def strip_root(path_col: Column, root_uri: str) -> Column:
    """Make a decoded file URI relative to a qualified root URI (the result starts with ``/``)."""
    root = root_uri.rstrip("/")
    return F.when(path_col.startswith(root + "/"), path_col.substr(len(root) + 1, 1 << 30)).otherwise(path_col)
