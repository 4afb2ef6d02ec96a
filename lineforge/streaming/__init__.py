"""Incremental and streaming jobs: pair ingest, file ingest and greeting answers."""

# Spark's file stream sources skip files that are older than the newest one by more than
# their ``maxFileAge``, a week by default.  This is longer than any two time stamps can differ.
ANY_AGE = "1000000d"
