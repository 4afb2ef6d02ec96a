"""Jobs over a data folder that holds the input tables as Parquet files.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir/<table>.parquet`` and returns a DataFrame.  Jobs that write output
write it under a fresh folder inside the session's checkpoint folder and return
the written data read back, so the result reflects what is actually stored.

Tables:

* ``pair_lines(path, offset, line)``: lines of tab-separated number files;
* ``src_files(path, modified, content)``: files and their exact bytes;
* ``warehouse_t1(id, name, amount, created, tags, meta_src)``: a warehouse table;
* ``greet_calls(call_id, name, called_at, arrived_at)``: a log of greeting calls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.functions.columns import first_column_int as first_column_int_of
from lineforge.functions.fields import first_two_fields
from lineforge.functions.greeting import greet as greeting_of
from lineforge.operators.pairs import valid_pairs
from lineforge.operators.position import read_lines_in_name_order, with_position
from lineforge.operators.sorting import group_emit as group_emit_of
from lineforge.operators.sorting import bucket_sort
from lineforge.operators.sorting import range_sort, sort_by_key as sort_by_key_of
from lineforge.plans.greetings import answer_calls
from lineforge.plans.transfer import export_files
from lineforge.sinks.text import write_lines, write_pairs
from lineforge.sources.files import file_fingerprints
from lineforge.sources.paths import check_disjoint
from lineforge.sources.sorted_parts import stored_values
from lineforge.session import stage, work_dir

BUCKETS = 4
RANGE_FILES = 8


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def output_dir(spark: SparkSession, data_dir: str, purpose: str, *inputs: str) -> str:
    """A fresh output folder, checked not to overlap the input tables it is written from."""
    target = work_dir(spark, purpose)
    for name in inputs:
        check_disjoint(spark, table_path(data_dir, name), target)
    return target


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of ``pair_lines`` parsed to ``(k, v)``, with a unique line identity as tie-breaker."""
    lines = table(spark, data_dir, "pair_lines")
    return valid_pairs(lines, keep=("path", "offset")).select(
        "k", "v", F.xxhash64("path", "offset").alias("line_id"))


def greet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(call_id, greeting)`` for every logged greeting call, retried duplicates kept."""
    return answer_calls(table(spark, data_dir, "greet_calls"))


def greet(spark: SparkSession, data_dir: str) -> DataFrame:
    """``greeting``: hello followed by each warehouse name (NULL reads as 'null')."""
    return table(spark, data_dir, "warehouse_t1").select(greeting_of("name").alias("greeting"))


def first_column_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """``c1``: the warehouse table's first column, by position, as INT with NULL read as 0."""
    return first_column_int_of(table(spark, data_dir, "warehouse_t1"))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, offset, f0, f1)``: the first two tab-separated fields of every line."""
    lines = table(spark, data_dir, "pair_lines")
    f0, f1 = first_two_fields(F.col("line"))
    return lines.select("path", "offset", f0.alias("f0"), f1.alias("f1"))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pairs ordered by key then value, with their 1-based position ``pos`` in that order."""
    pairs = _pairs(spark, data_dir)
    ordered = sort_by_key_of(pairs, tie=F.col("line_id")).select("k", "v")
    return with_position(ordered)


def partition_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pairs in 4 key buckets, each sorted; ``pos`` is the position within the bucket."""
    placed = bucket_sort(_pairs(spark, data_dir), BUCKETS, tie=F.col("line_id")).select("k", "v", "bucket")
    numbered = with_position(placed)
    before = stage(numbered.groupBy("bucket").agg((F.min("pos") - 1).alias("before")), "bucket-starts")
    return numbered.join(before, "bucket").select("k", "v", "bucket", (F.col("pos") - F.col("before")).alias("pos"))


def group_emit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every key of the valid pairs, duplicates kept."""
    return group_emit_of(_pairs(spark, data_dir), tie=F.col("line_id"))


def _read_pairs_back(spark: SparkSession, path: str) -> DataFrame:
    lines = read_lines_in_name_order(spark, path)
    k = F.substring_index("line", "\t", 1).cast("bigint")
    v = F.substring_index("line", "\t", -1).cast("bigint")
    return lines.select(k.alias("k"), v.alias("v"), "file_index", "pos")


def range_partitioned_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pairs sorted into 8 similar-sized text files whose name order is key order."""
    target = output_dir(spark, data_dir, "range-sort", "pair_lines")
    write_pairs(range_sort(_pairs(spark, data_dir), RANGE_FILES, tie=F.col("line_id")), target)
    return _read_pairs_back(spark, target)


def tsv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pairs written as key TAB value lines, read back as ``line``."""
    target = output_dir(spark, data_dir, "tsv", "pair_lines")
    write_pairs(_pairs(spark, data_dir), target)
    return spark.read.option("lineSep", "\n").text(target).withColumnRenamed("value", "line")


def call_lines(calls: DataFrame) -> DataFrame:
    """``call_id TAB called_at`` (microseconds since the epoch, UTC) for each logged call."""
    micros = F.unix_micros("called_at").cast("string")
    return calls.select(F.concat(F.col("call_id").cast("string"), F.lit("\t"), micros).alias("line"))


def overwrite_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pairs to a path, then the call log to the same path; read back what remains."""
    target = output_dir(spark, data_dir, "overwrite", "pair_lines", "greet_calls")
    write_pairs(_pairs(spark, data_dir), target)
    write_lines(call_lines(table(spark, data_dir, "greet_calls")), target)
    return spark.read.option("lineSep", "\n").text(target).withColumnRenamed("value", "line")


def file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every ``src_files`` row as a file at its path; read the files back as digests."""
    target = output_dir(spark, data_dir, "export", "src_files")
    export_files(table(spark, data_dir, "src_files"), target)
    return file_fingerprints(spark, target).select("path", "n_bytes", "md5")


def sorted_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value stored under each key of a new delivery; keys the sorted output lacks have a null value."""
    target = output_dir(spark, data_dir, "sorted", "pair_lines")
    write_pairs(sort_by_key_of(_pairs(spark, data_dir), tie=F.col("line_id")), target)
    # A byte-order mark at the start of a file is not part of its first line.
    marked = (F.col("offset") == 0) & F.col("line").startswith("\ufeff")
    lines = table(spark, data_dir, "new_pair_lines").select(F.when(marked, F.substring("line", 2, 1 << 30)).otherwise(F.col("line")).alias("line"))
    return stored_values(spark, target, valid_pairs(lines))
