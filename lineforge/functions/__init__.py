"""Column expressions; every one compiles to built-in Spark SQL expressions."""

from lineforge.functions.columns import first_column_int, int_or_zero, positional_names
from lineforge.functions.fields import field, field_count, first_two_fields, leading_fields, split_fields
from lineforge.functions.greeting import greet
from lineforge.functions.numbers import ascii_digits, is_long, parse_long, try_parse_long

__all__ = [
    "ascii_digits",
    "field",
    "field_count",
    "first_column_int",
    "first_two_fields",
    "greet",
    "int_or_zero",
    "is_long",
    "leading_fields",
    "parse_long",
    "positional_names",
    "split_fields",
    "try_parse_long",
]
