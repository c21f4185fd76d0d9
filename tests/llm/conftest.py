import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def documents(spark):
    """Makes a documents table; doc_id, text and source, with columns that clash with internal names."""

    def make(texts, sources=None):
        rows = [(i, text, sources[i] if sources else "a", 1, "x", 2.0) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, id int, label string, score double")

    return make
