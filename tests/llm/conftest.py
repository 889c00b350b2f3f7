import os
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_df, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def tokenizer_dir():
    if not (directory := os.environ.get("TOKENIZER_DIR")):
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the vocabulary files.", pytrace=False
        )
    return Path(directory)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(make_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_df(spark, [])
