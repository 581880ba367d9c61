"""The folder of public tokenizer files."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]
