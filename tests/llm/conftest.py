from __future__ import annotations

import os
from pathlib import Path

import pytest

from routeloom.llm import arrays


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tiny_chunks(monkeypatch):
    """Lower the chunk size limits so tasks split small inputs into many chunks."""
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 2_048)
    monkeypatch.setattr(arrays, "CHUNK_ROWS", 16)
