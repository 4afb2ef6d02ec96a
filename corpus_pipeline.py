"""From raw documents to token ids, in five stages over whole tables.

Each stage takes all documents that the one before kept.  Stages but the last return the
columns of ``documents``; ``run`` writes each result as Parquet and hands the written
table on, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm import byte_bpe, phrase_index, quality_rules, repeats, simhash
from lineforge.llm.jobs import ranks_path, read
from lineforge.llm.staging import stage
from lineforge.llm.text_stats import computed_once, with_text_stats

# Shorter repeats are idiom, longer ones are copied passages.
PASSAGE_WORDS = 51
# The least that so many words take: a letter each and the gaps between them.
PASSAGE_BYTES = 2 * PASSAGE_WORDS - 1


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the adaptive quality rules of their language and source.

    The texts are measured twice, for the limits and for the verdicts, so no copy of them is stored.
    """
    rows = docs.select(F.struct("*").alias("row"), "text", "lang", "source")
    return quality_rules.judge(computed_once(with_text_stats(rows).drop("text"))).where("kept").select("row.*")


def row_key() -> Column:
    """Tells rows apart by id and text, since ids may be missing or repeated; rows without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies the document with the smallest id, and of a repeated row one."""
    rows = docs.withColumn("__row", row_key())
    groups = simhash.near_duplicates(rows, doc_id="__row").groupBy("doc_id", "component_id").agg(F.count(F.lit(1)).alias("n"))
    found = stage(groups.select(F.col("doc_id").alias("__row"), (F.col("doc_id") != F.col("component_id")).alias("copy"), "n")
                  .where("copy or n > 1"), "near-copies")
    kept = rows.join(found.where("copy").select("__row"), "__row", "left_anti")
    repeated = found.where("not copy").select("__row")
    if not repeated.isEmpty():
        once = kept.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
        kept = kept.join(repeated, "__row", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def whole_characters(data: Column) -> Column:
    """Bytes as text, without the bytes of characters that were cut in two."""
    whole = r"[\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"
    return F.encode(F.regexp_replace(F.decode(data, "ISO-8859-1"), f"({whole})|[\\x80-\\xFF]", "$1"), "ISO-8859-1").cast("string")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share; a character cut in two goes as a whole."""
    rows = docs.select(F.struct("*").alias("__row"), "doc_id", "text")
    cut = repeats.remove_repeats(rows, PASSAGE_BYTES, min_words=PASSAGE_WORDS)
    text = F.when(F.size("removed_spans") > 0, whole_characters(F.col("kept_bytes"))).otherwise(F.col("text"))
    return cut.select(F.col("__row").withField("text", text).alias("__row")).select("__row.*").withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no 10-word phrase of a benchmark item."""
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))  # ids may be missing or repeated
    found = phrase_index.find_phrases(rows, read(spark, sf_dir, "benchmark"), doc_id="__row")
    leaks = stage(found.where(F.size("matches") > 0).select(F.col("doc_id").alias("__row")), "benchmark-leaks")
    return rows.join(leaks, "__row", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text again."""
    encoded = byte_bpe.encode(docs, ranks_path(), keep=("doc_id", "lang", "source", "text"))
    return byte_bpe.decode(encoded, ranks_path()).select(
        "doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_near_copy),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
