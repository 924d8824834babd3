"""Shared fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from playstrata.llm.vocabularies import BYTE_BPE_FILE, resolve_tokenizer_path


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    """Load the Hugging Face tokenizer used as the reference for expected token IDs."""
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
