"""Tab-separated field access with the semantics of a plain ``split`` on tab.

Fields are the pieces between tabs with trailing empty pieces dropped:

* ``"1\\t2\\tjunk"`` has three fields, ``"1\\t2\\t"`` has two,
* ``"1\\t"`` has one, ``"1\\t\\t2"`` has three (the second is empty),
* an empty line has one empty field and a line of only tabs has none.

Only the first two fields are ever needed, so no array of all fields is built;
long lines cost one scan from each end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineforge.functions._util import as_column

TAB = "\t"


def _without_trailing_tabs(c: Column) -> Column:
    return F.rtrim(c, F.lit(TAB))


def field_count(col) -> Column:
    """Number of fields after dropping trailing empty ones."""
    c = as_column(col)
    trimmed = _without_trailing_tabs(c)
    tabs = F.length(trimmed) - F.length(F.replace(trimmed, F.lit(TAB), F.lit("")))
    return (F.when(c == "", F.lit(1))
            .when(trimmed == "", F.lit(0))
            .otherwise(tabs + 1))


def first_two_fields(col) -> tuple[Column, Column]:
    """The first and second field of each line; NULL where the field does not exist."""
    c = as_column(col)
    trimmed = _without_trailing_tabs(c)
    f0 = F.when((c == "") | (trimmed != ""), F.substring_index(trimmed, TAB, 1))
    f1 = F.when(F.instr(trimmed, TAB) > 0,
                F.substring_index(F.substring_index(trimmed, TAB, 2), TAB, -1))
    return f0, f1


def field(col, index: int) -> Column:
    """The field at 0-based ``index``; NULL where the line has no such field."""
    if index < 0:
        raise ValueError("field index must be 0 or more")
    c = as_column(col)
    trimmed = _without_trailing_tabs(c)
    piece = F.substring_index(F.substring_index(trimmed, TAB, index + 1), TAB, -1)
    return F.when(field_count(c) > index, piece)


def split_fields(col) -> Column:
    """The first two fields as a struct ``(f0, f1)``."""
    f0, f1 = first_two_fields(col)
    return F.struct(f0.alias("f0"), f1.alias("f1"))


def leading_fields(col) -> tuple[Column, Column, Column]:
    """``(f0, f1, has_two)``: the first two tab-separated pieces, trailing empty ones kept.

    Cheaper than :func:`first_two_fields` (no scan from the end of long lines) and
    equivalent wherever an empty field is rejected anyway, as in number parsing:
    the pieces differ only when the second field would be empty or missing.  ``f1``
    is only meaningful where ``has_two`` holds; it is left unconditional so that
    expressions using it several times share one evaluation.
    """
    c = as_column(col)
    f0 = F.substring_index(c, TAB, 1)
    f1 = F.substring_index(F.substring_index(c, TAB, 2), TAB, -1)
    return f0, f1, F.instr(c, TAB) > 0
