import os

import pytest

from playerpulse.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_json():
    return tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with extra columns that clash."""

    def build(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, length int"
        return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", 1) for i, t in rows], schema)

    return build
