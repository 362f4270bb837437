"""Fixtures for the corpus tests. TOKENIZER_DIR points to the directory of public vocabularies."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from fundtrail.llm.verdicts import MAX_BROADCAST_BYTES_KEY
from tests.support import settings


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder with the vocabulary files.", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def at_scale(spark, at_scale):
    """Extend ``at_scale`` to force the code path for verdict tables too large to broadcast."""
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: 0}):
        yield
