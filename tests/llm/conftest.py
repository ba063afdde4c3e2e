import os
from pathlib import Path

import pytest

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, key string, doc long, hash long, score string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with columns whose names clash with those that operators use."""
    def make(texts, sources=None, ids=None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en", sources[k] if sources else "s", None, "k", 1, 2, "x") for k, (i, t) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, FIELDS)
    return make


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
