import os

import pytest
from samples import TEXTS

from lineforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lineforge-llm-tests", conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture(scope="session")
def docs(spark):
    """The texts with further columns whose names operators use themselves."""
    rows = [(i, t, "en" if (i or 0) % 2 else None, None, 0, "x", 1.5, "y") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "start string, kept double, mark string").repartition(3)


@pytest.fixture(scope="session")
def ranks_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")
