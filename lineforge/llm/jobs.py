"""The operators over a folder of Parquet tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm import (byte_bpe, html_text, licences, periodic_runs as runs_of, phrase_index, quality_classifier, quality_rules,
                           relative_parse, repeats, secrets, simhash, spelling, warc)
from lineforge.llm.staging import stage
from lineforge.session import work_dir

RANKS_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and of decoded bytes."""
    encoded = byte_bpe.encode(read(spark, data_dir, "documents"), ranks_path(), packed=True, decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text statistics and whether the adaptive quality rules keep it."""
    stats = quality_rules.with_text_stats(read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")).drop("text")
    return quality_rules.judge(stage(stats, "quality-rated")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in 10-word phrases of benchmark items, and those items."""
    found = phrase_index.find_phrases(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    hit = F.size(F.array_distinct(F.flatten(F.transform(
        "matches", lambda m: F.sequence(m["start"], m["start"] + m["n_words"] - 1)))))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", hit.cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 400-byte strings that also start elsewhere."""
    cut = repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed_spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      removed.cast("long").alias("n_removed"), F.size("removed_spans").cast("long").alias("n_spans"),
                      F.sha2("kept_bytes", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's calibrated quality score; one fifth of the ids is never learned from."""
    inputs = stage(quality_classifier.with_inputs(read(spark, data_dir, "documents")), "quality-inputs")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(inputs.join(labels.where(~held_out), "doc_id"))
    return quality_classifier.score(inputs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a web archive and read back: length and digest of its payload, and what it repeats."""
    path = work_dir(spark, "archive")
    warc.write_archive(read(spark, data_dir, "pages"), path)
    payload = F.col("payload")
    stored = warc.read_archive(spark, path).where("record_type = 'response'").select(
        "*", F.octet_length(payload).cast("long").alias("n"), warc.base32_sha1(payload).alias("digest"))
    repeated = warc.read_archive(spark, path, payloads=False).where("record_type = 'revisit'").select(
        "*", F.col("payload_length").alias("n"), F.substring_index("payload_digest", ":", -1).alias("digest"))

    def page(uri: str) -> Column:
        return F.regexp_extract(uri, "[0-9-]+", 0).try_cast("long")

    return stored.union(repeated).select(
        page("record_id").alias("page_id"), F.col("n").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def earlier_sequences_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words of 20-word sequences that occurred before."""
    parsed = relative_parse.remove_earlier_sequences(read(spark, data_dir, "documents"))
    removed = F.aggregate("removed_spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    return parsed.select("doc_id", "n_words", removed.cast("long").alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence it most resembles, if any, and all that it carries."""
    found = licences.find_licences(read(spark, data_dir, "documents"))
    best = F.get("licences", F.lit(0))
    return found.select("doc_id", best["licence"].alias("licence"), best["score"].alias("score"), F.size("licences").cast("long").alias("n_licences"),
                        F.array_join(F.transform("licences", lambda x: x["licence"]), ",").alias("licences"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, a digest of those that match a pattern, and all spans."""
    docs = read(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(docs)))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    matched = F.filter("secrets", lambda s: s["kind"] != secrets.RANDOM)
    return found.select("doc_id", *(count(kind) for kind in secrets.PATTERNS), F.sha2(joined(matched), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's longest run of repeating words, and digests of all runs and of the text without repeats."""
    found = runs_of.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest["run"].alias("longest"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every longer word that occurs twice or more, with the more frequent spelling it is a variant of."""
    return spelling.group_spellings(docs).select("word", "form", "root", "n", "n_near", "form_n")
