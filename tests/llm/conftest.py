"""Small tables for the text operators, with odd rows."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, bits string"


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Made-up documents: usual, empty, null, wordless, very long and repeated
    ones; the last two columns have names that operators use inside."""
    usual = "The quick brown fox jumps over the lazy dog, and then it sleeps under an old oak tree until the evening comes."
    texts = [usual, usual, usual + " Again.", None, "", " \n\t ", "12345 67.89", "Größe déjà vu 日本語 😀", usual * 400, "<|endoftext|> in a text", "word " * 500]
    made = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return [*made, made[0], (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
