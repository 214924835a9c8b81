"""Session and small tables for the corpus operators."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))



@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, with a column that clashes with internal names."""

    def make(texts, first=0):
        rows = [(first + i, text, None, f"src{i % 3}", 0) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, digest string, source string, bucket long")

    return make
