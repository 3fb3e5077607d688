"""Fixture that locates the tokenizer files for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
