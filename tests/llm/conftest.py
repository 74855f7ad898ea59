import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with columns whose names the operators use inside."""

    def make(texts, lang="en", source="web"):
        rows = [(number, text, lang, source, len(text or ""), "x", "y", "z") for number, text in enumerate(texts)]
        names = "doc_id long, text string, lang string, source string, n_chars int, digest string, bits string, length string"
        return spark.createDataFrame(rows, names)

    return make
