import os

import pytest


@pytest.fixture(scope="session")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns named like the operators' own."""

    def make(rows):
        schema = "doc_id long, text string, n_words string, ranges int, doc string"
        return spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], schema)

    return make
