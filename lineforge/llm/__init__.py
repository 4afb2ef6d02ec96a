"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions over DataFrames; ``jobs`` applies them to
a folder of Parquet tables (``documents``, ``pages``, ``benchmark``, ``labels``).
Operators read only the columns they name, so further columns never clash with
their own, and every one accepts null texts, empty texts and empty tables.
"""
