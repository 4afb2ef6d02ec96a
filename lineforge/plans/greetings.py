"""Answering logged greeting calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineforge.functions.greeting import greet


def answer_calls(calls: DataFrame) -> DataFrame:
    """``(call_id, greeting)`` for every call row; a pure projection, so it works on streams too."""
    return calls.select(F.col("call_id"), greet(F.col("name")).alias("greeting"))
