import os
from pathlib import Path

import pytest

from chainkpi.operators import joins


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def few_rows_are_hot(monkeypatch) -> None:
    """Lower the skew threshold so that join keys with about eight or more rows are salted."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "SAMPLED_PER_SALT", 2)
