"""Shared sample corpus fixture for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    """Sample corpus texts keyed by ``doc_id``."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
