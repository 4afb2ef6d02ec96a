"""Turning text lines into (key, value) pairs of 64-bit integers.

A line is valid when its first two tab-separated fields are both strict 64-bit
decimal numbers (see :mod:`lineforge.functions.numbers`); later fields are ignored.
Blank lines, headers, spaces around numbers, fractions, quotes, missing or empty
fields and overflow are invalid.

Two modes:

* :func:`parse_pairs` is strict: any invalid line fails the query.  Each output
  column checks the whole line, so selecting only ``k`` still fails on a bad ``v``.
* :func:`split_pairs` keeps going: it returns the valid pairs and, separately,
  the invalid lines, for a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.functions.fields import leading_fields
from lineforge.functions.numbers import try_parse_long

VALID = "_valid"


def pair_columns(line: Column) -> tuple[Column, Column, Column]:
    """(k, v, valid) for a line column; k and v are NULL on invalid lines."""
    f0, f1, has_two = leading_fields(line)
    k = try_parse_long(f0)
    v = try_parse_long(f1)
    valid = has_two & k.isNotNull() & v.isNotNull()
    return F.when(valid, k), F.when(valid, v), valid


def parse_pairs(df: DataFrame, line: str = "line", keep: tuple[str, ...] = (),
                guard_rows: bool = False) -> DataFrame:
    """Strictly parse ``line`` into ``k BIGINT, v BIGINT``; an invalid line raises.

    Every output column checks the whole line, so the query fails whenever ``k``
    or ``v`` is read.  A query that reads no column at all (a bare ``count()``)
    skips the parse; ``guard_rows`` adds a row filter that validates every line
    even then, at the cost of parsing each line a second time.
    """
    line_col = F.col(line)
    k, v, valid = pair_columns(line_col)
    error = F.raise_error(F.concat(F.lit("invalid sort input line: "), line_col))
    if guard_rows:
        df = df.where(F.when(valid, F.lit(True)).otherwise(error))
    return df.select(*keep,
                     F.when(valid, k).otherwise(error).alias("k"),
                     F.when(valid, v).otherwise(error).alias("v"))


def with_pair_columns(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``k``, ``v`` and a boolean validity flag computed in one projection."""
    k, v, valid = pair_columns(F.col(line))
    return df.select("*", k.alias("k"), v.alias("v"), valid.alias(VALID))


def _rows_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    # A filter above a projection is pushed below it with the projected expressions
    # copied in, which would parse every line twice.  A generator is not rewritten
    # that way: the projection parses once and ``inline`` emits 0 or 1 rows.
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def split_pairs(df: DataFrame, line: str = "line", keep: tuple[str, ...] = (),
                invalid_keep: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, invalid)``: parsed pairs and the rejected lines.

    ``keep`` lists extra columns carried into the valid output; the invalid output
    carries ``invalid_keep`` (by default ``keep``) plus the line itself.  Each line
    is parsed once per output.
    """
    invalid_cols = keep if invalid_keep is None else invalid_keep
    carried = list(dict.fromkeys([*keep, *invalid_cols, line]))
    k, v, valid = pair_columns(F.col(line))
    parsed = df.select(*carried, F.struct(k.alias("k"), v.alias("v"), valid.alias("ok")).alias("_p"))
    good = _rows_where(parsed, F.col("_p.ok"),
                       [*[F.col(c) for c in keep], F.col("_p.k").alias("k"), F.col("_p.v").alias("v")])
    bad = _rows_where(parsed, ~F.col("_p.ok"), [*[F.col(c) for c in invalid_cols], F.col(line)])
    return good, bad


def valid_pairs(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the parsed pairs of valid lines; invalid lines are left out."""
    return split_pairs(df, line, keep)[0]
