"""The greeting projection: ``hello`` followed directly by a name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineforge.functions._util import as_column

GREETING_PREFIX = "hello"
# A missing name is rendered as this word, the way string concatenation prints a null reference.
NULL_NAME = "null"


def greet(col) -> Column:
    """``'hello' || name`` with no space; the name is kept byte for byte and NULL reads as 'null'."""
    return F.concat(F.lit(GREETING_PREFIX), F.coalesce(as_column(col), F.lit(NULL_NAME)))
