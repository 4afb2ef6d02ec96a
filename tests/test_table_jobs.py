"""The table jobs against their expected-result SQL, run in DuckDB over the same sf0.001 tables."""

import collections
import math
import os

import duckdb
import pandas as pd
import pytest

from lineforge import jobs
from lineforge.sql import expected_sql

TABLES = ["pair_lines", "new_pair_lines", "src_files", "warehouse_t1", "greet_calls"]


def normalize(value):
    if value is None or value is pd.NA or value is pd.NaT or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    """The smallest scale, and a copy of the tables with nulls, repeated rows and repeated keys."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    return folder


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_job_matches_expected_sql(spark, duck, tables_dir, name):
    data_dir = tables_dir
    df = getattr(jobs, name)(spark, data_dir)
    cols = df.columns
    got = collections.Counter(tuple(normalize(r[c]) for c in cols) for r in df.collect())
    expected = duck.execute(expected_sql()[name]).fetchdf()
    want = collections.Counter(tuple(normalize(v) for v in row)
                               for row in expected[cols].itertuples(index=False, name=None))
    assert got == want


def test_range_partitioned_sort_files(spark, data_dir):
    rows = jobs.range_partitioned_sort(spark, data_dir).collect()
    n = len(rows)
    per_file = collections.Counter(r.file_index for r in rows)
    assert sorted(per_file) == list(range(jobs.RANGE_FILES))
    assert max(per_file.values()) <= 2 * n / jobs.RANGE_FILES
    ordered = sorted(rows, key=lambda r: r.pos)
    assert [r.pos for r in ordered] == list(range(1, n + 1))
    assert [(r.k, r.v) for r in ordered] == sorted((r.k, r.v) for r in rows)
