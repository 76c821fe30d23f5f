"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of (doc_id, text) with a column whose name operators use themselves."""

    def make(*rows):
        rows = [(i, text, "own") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, digest string")

    return make
