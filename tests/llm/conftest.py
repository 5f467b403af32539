"""Tokenizer fixtures shared by the packing and token file tests."""

import pytest
from tokenizers import Tokenizer

from clickmill.llm.queries import WORD_TOKENIZER
from clickmill.llm.tokenizing import SharedTokenizer, resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer(spark):
    return SharedTokenizer.load(spark, resolve_tokenizer_path(WORD_TOKENIZER), end_id=7)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that calls the ``tokenizers`` library directly and appends an EOS token ID."""
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return lambda text, end_id=7: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
