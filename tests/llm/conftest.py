"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, _keep string"


def table(spark, texts, sources=None):
    """Documents 0, 1, ... with extra columns named like those the operators add."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    long_text = " ".join(f"word{i % 997} and{i % 31}" for i in range(40_000))
    return ["one two three", None, "", "   \n", "one two three", "é" * 5000, long_text, long_text, "a b c d e f g h", "one two three"]
