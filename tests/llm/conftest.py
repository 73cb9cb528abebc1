"""Shared fixtures for the corpus tests."""

import base64

import pytest
import tiktoken

from funnelworks.llm.queries import RANK_FILE, resolve_tokenizer_path
from funnelworks.llm.segments import SPLIT_PATTERN


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small shuffles still exercise partition boundaries."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def tiktoken_ids():
    """Return a function that encodes text to token ids with tiktoken, treating null as an empty string."""
    with open(resolve_tokenizer_path(RANK_FILE), "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: tuple(encoding.encode_ordinary(text or ""))
