"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest
import tiktoken

from grantbook.llm.bpe import Vocabulary
from grantbook.llm.queries import standard_vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return standard_vocabulary()


@pytest.fixture(scope="session")
def merging_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """Return an independent reference encoder that applies BPE merges sequentially."""
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
