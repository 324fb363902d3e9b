"""Helpers for small document tables that the tests build."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def make(rows):
        return spark.createDataFrame(
            [(r[0], r[1], None, r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows], DOCS)
    return make
