"""Answering the greeting call log as a stream.

The log is read with Structured Streaming's file source and each call is
answered by the same projection as the batch job.  The answers go to a Parquet
file sink whose commit log, together with the query checkpoint, makes the output
exactly once across restarts.  The projection keeps no state, so late calls are
answered like any other and nothing is dropped.  Log files are read whatever their
modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lineforge.plans.greetings import answer_calls
from lineforge.streaming import ANY_AGE

CALL_SCHEMA = "call_id BIGINT, name STRING, called_at TIMESTAMP, arrived_at TIMESTAMP"


def call_stream(spark: SparkSession, log_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The call log landing as Parquet files under ``log_dir``, read as a stream."""
    reader = spark.readStream.schema(CALL_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(log_dir)


def start_greeting_stream(spark: SparkSession, log_dir: str, answers_dir: str, checkpoint: str,
                          available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Start answering calls from ``log_dir`` into the Parquet sink ``answers_dir``."""
    answers = answer_calls(call_stream(spark, log_dir, files_per_batch))
    writer = (answers.writeStream.format("parquet")
              .option("path", answers_dir)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, answers_dir: str) -> DataFrame:
    """The committed answers (the sink's commit log hides files of unfinished batches)."""
    return spark.read.parquet(answers_dir)
