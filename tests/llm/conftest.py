"""Fixtures for the corpus tokenizer and the reference implementation it must match."""

import pytest
import tokenizers

from reefwright.llm.queries import TOKENIZER_FILE, corpus_tokenizer
from reefwright.llm.tokenizer import vocabulary_path


@pytest.fixture(scope="session")
def tokenizer():
    return corpus_tokenizer()


@pytest.fixture(scope="session")
def library_ids():
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path(TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
