"""Strict decimal parsing to signed 64-bit integers.

Accepted syntax is an optional ``+`` or ``-`` followed by one or more decimal
digits and nothing else: no spaces, fractions, quotes, exponents or hex.  Leading
zeros are allowed and any Unicode decimal digit counts by its value, so ``٣`` is
3 and ``１２`` is 12.  Values outside the signed 64-bit range are rejected.

Spark's own string-to-long cast trims whitespace and would accept ``" 1"``, so
the syntax is checked before casting.  Everything stays a JVM-side expression.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineforge.functions._util import as_column


def _decimal_digit_table() -> tuple[str, str]:
    """All non-ASCII decimal digits and their ASCII values.

    Built from the Unicode database by rule (general category ``Nd``) rather than
    listed by hand.
    """
    sources, targets = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            sources.append(ch)
            targets.append(str(unicodedata.decimal(ch)))
    return "".join(sources), "".join(targets)


NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES = _decimal_digit_table()

# Optional sign, then ASCII digits, then the end of input (\z, so no trailing newline slips through).
ASCII_LONG_PATTERN = r"^[+-]?[0-9]+\z"


def ascii_digits(col) -> Column:
    """Replace every non-ASCII decimal digit with its ASCII equivalent."""
    return F.translate(as_column(col), NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES)


def try_parse_long(col) -> Column:
    """Parse a decimal string to BIGINT; NULL when the string is not a valid 64-bit number.

    Fast path: a string that casts to a number whose canonical text is the string
    itself (no sign, no leading zero) is valid as is.  Everything else (``+7``,
    ``007``, ``-0``, non-ASCII digits, junk) takes the full check.
    """
    c = as_column(col)
    direct = c.try_cast("bigint")
    canonical = direct.isNotNull() & (direct.cast("string") == c)
    normalized = ascii_digits(c)
    checked = F.when(normalized.rlike(ASCII_LONG_PATTERN), normalized.try_cast("bigint"))
    return F.when(canonical, direct).otherwise(checked)


def is_long(col) -> Column:
    """True when the string is a valid signed 64-bit decimal number (NULL input gives false)."""
    return F.coalesce(try_parse_long(col).isNotNull(), F.lit(False))


def parse_long(col, what: str = "number") -> Column:
    """Parse a decimal string to BIGINT, failing the query on anything invalid (never NULL)."""
    c = as_column(col)
    parsed = try_parse_long(c)
    message = F.concat(F.lit(f"invalid {what}: "), F.coalesce(c, F.lit("NULL")))
    return F.when(parsed.isNotNull(), parsed).otherwise(F.raise_error(message))

