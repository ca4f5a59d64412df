"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from ordermart.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """Return the path to a public tokenizer that splits on whitespace."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
