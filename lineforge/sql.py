"""SQL (DuckDB dialect) stating what the table jobs in :mod:`lineforge.jobs` return.

Each constant is a complete query over the tables registered as views under their
own names; tests run it in DuckDB and compare with the Spark job's rows.
"""

from __future__ import annotations

from lineforge.functions.numbers import NON_ASCII_DIGIT_VALUES, NON_ASCII_DIGITS


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# Lines of a later delivery, without the byte-order mark that a file may start with.
MARKED_LINES_SQL = """
    SELECT path, "offset", CASE WHEN "offset" = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS line
    FROM new_pair_lines"""


def _parsed(table: str) -> str:
    digits, values = _sql_literal(NON_ASCII_DIGITS), _sql_literal(NON_ASCII_DIGIT_VALUES)
    return f"""
    WITH trimmed AS (
        SELECT path, "offset", line, rtrim(line, chr(9)) AS tr FROM {table}
    ), fields AS (
        SELECT *,
               CASE WHEN strpos(tr, chr(9)) > 0 THEN translate(split_part(tr, chr(9), 1), {digits}, {values}) END AS f0,
               CASE WHEN strpos(tr, chr(9)) > 0 THEN translate(split_part(tr, chr(9), 2), {digits}, {values}) END AS f1
        FROM trimmed
    ), parsed AS (
        SELECT *,
               CASE WHEN regexp_full_match(f0, '[+-]?[0-9]+') THEN TRY_CAST(f0 AS BIGINT) END AS k,
               CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS v
        FROM fields
    )"""


# Valid pairs of pair_lines: both leading fields strict 64-bit decimals.
VALID_PAIRS_SQL = _parsed("pair_lines") + """
    SELECT k, v FROM parsed WHERE k IS NOT NULL AND v IS NOT NULL"""

# Invalid lines of pair_lines with their origin.
INVALID_PAIR_LINES_SQL = _parsed("pair_lines") + """
    SELECT path, "offset", line FROM parsed WHERE k IS NULL OR v IS NULL"""

# Valid pairs ordered by key then value, with their 1-based position.
SORTED_PAIRS_SQL = f"""
    SELECT k, v, row_number() OVER (ORDER BY k, v) AS pos FROM ({VALID_PAIRS_SQL}) p"""

NEW_VALID_PAIRS_SQL = _parsed(f"({MARKED_LINES_SQL})") + """
    SELECT k, v FROM parsed WHERE k IS NOT NULL AND v IS NOT NULL"""

# Valid pairs of both deliveries in one order.
MERGED_PAIRS_SQL = f"""
    SELECT k, v, row_number() OVER (ORDER BY k, v) AS pos
    FROM (SELECT * FROM ({VALID_PAIRS_SQL}) a UNION ALL SELECT * FROM ({NEW_VALID_PAIRS_SQL}) b) p"""

# What is stored under each key of the new delivery; v is null where there is nothing.
STORED_VALUES_SQL = f"""
    SELECT n.k, p.v FROM (SELECT DISTINCT k FROM ({NEW_VALID_PAIRS_SQL}) d) n LEFT JOIN ({VALID_PAIRS_SQL}) p ON n.k = p.k"""

# Valid pairs in 4 buckets of the low 31 key bits, with the position inside each bucket.
BUCKETED_PAIRS_SQL = f"""
    SELECT k, v, bucket, row_number() OVER (PARTITION BY bucket ORDER BY k, v) AS pos
    FROM (SELECT k, v, CAST((k & 2147483647) % 4 AS INTEGER) AS bucket FROM ({VALID_PAIRS_SQL}) p) b"""

# Valid pairs written as canonical key TAB value lines.
PAIR_TEXT_LINES_SQL = f"""
    SELECT CAST(k AS VARCHAR) || chr(9) || CAST(v AS VARCHAR) AS line FROM ({VALID_PAIRS_SQL}) p"""

# The call log written as call_id TAB microseconds of called_at.
CALL_LINES_SQL = """
    SELECT CAST(call_id AS VARCHAR) || chr(9) || CAST(epoch_us(called_at) AS VARCHAR) AS line FROM greet_calls"""

# First two tab-separated fields of every line, trailing empty fields dropped.
FIRST_TWO_FIELDS_SQL = """
    SELECT path, "offset",
           CASE WHEN line = '' THEN ''
                WHEN rtrim(line, chr(9)) = '' THEN NULL
                ELSE split_part(rtrim(line, chr(9)), chr(9), 1) END AS f0,
           CASE WHEN strpos(rtrim(line, chr(9)), chr(9)) > 0
                THEN split_part(rtrim(line, chr(9)), chr(9), 2) END AS f1
    FROM pair_lines"""

# Greeting for every logged call.
CALL_GREETINGS_SQL = """
    SELECT call_id, 'hello' || coalesce(name, 'null') AS greeting FROM greet_calls"""

# Greeting for every warehouse name.
NAME_GREETINGS_SQL = """
    SELECT 'hello' || coalesce(name, 'null') AS greeting FROM warehouse_t1"""

# First warehouse column as an integer with NULL read as 0.
FIRST_COLUMN_INT_SQL = """
    SELECT CAST(coalesce(id, 0) AS INTEGER) AS c1 FROM warehouse_t1"""

# Byte size and MD5 of every source file.
FILE_DIGESTS_SQL = """
    SELECT path, CAST(octet_length(content) AS BIGINT) AS n_bytes, md5(content) AS md5 FROM src_files"""


def expected_sql() -> dict[str, str]:
    """The expected-result SQL of the table jobs, by job name."""
    return {
        "greet_job": CALL_GREETINGS_SQL,
        "greet": NAME_GREETINGS_SQL,
        "first_column_int": FIRST_COLUMN_INT_SQL,
        "split_fields": FIRST_TWO_FIELDS_SQL,
        "sort_by_key": SORTED_PAIRS_SQL,
        "partition_sort": BUCKETED_PAIRS_SQL,
        "group_emit": VALID_PAIRS_SQL,
        "tsv_sink": PAIR_TEXT_LINES_SQL,
        "overwrite_output": CALL_LINES_SQL,
        "file_export": FILE_DIGESTS_SQL,
        "sorted_key_lookup": STORED_VALUES_SQL,
    }
