"""Small document tables for the text operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (id, text) pairs; other columns are filled in."""
    def build(rows, lang="en"):
        return spark.createDataFrame(
            [(i, t, lang, "made", None if t is None else len(t)) for i, t in rows], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Texts that tend to break things: null, empty, blank, controls, very long."""
    return [None, "", " ", "\n\n", "\t \x0b", "a", "é", "x" * 50_000, "word " * 30_000,
            "▁ \x00 　 ", "One line.\nOne line.\n", "\U0001f600" * 3]
