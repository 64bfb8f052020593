import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def small_docs(spark, tables_root):
    """The documents of the smallest tables with odd rows."""
    return spark.read.parquet(f"{tables_root}/odd/documents.parquet")
