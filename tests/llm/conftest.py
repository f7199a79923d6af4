"""Corpus fixtures shared by the LLM operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus(sample_dir) -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` for 300 realistic documents, followed by the edge-case rows."""
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return [tuple(row.values()) for row in table.to_pylist()[:300]] + EDGE_CASE_ROWS
