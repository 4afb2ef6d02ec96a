"""DataFrame operators: strict pair parsing, sort layouts and output positions."""

from lineforge.operators.pairs import pair_columns, parse_pairs, split_pairs, valid_pairs

__all__ = [
    "pair_columns",
    "parse_pairs",
    "split_pairs",
    "valid_pairs",
]
