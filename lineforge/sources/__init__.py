"""Readers: text lines (with origin and byte offsets), files as bytes, catalog and JDBC tables."""
