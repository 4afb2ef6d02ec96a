import os
import tempfile

import pytest

from lineforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lineforge-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
    })
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture()
def tmp(tmp_path):
    """A fresh folder for one test's files."""
    return str(tmp_path)


@pytest.fixture(scope="session")
def data_dir():
    """The sf0.001 tables; the folder holding the scale folders comes from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def write_bytes(root: str, rel: str, data: bytes) -> str:
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


@pytest.fixture()
def make_file():
    return write_bytes


@pytest.fixture(scope="session")
def scratch_root():
    return tempfile.mkdtemp(prefix="lineforge-test-")
