import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from credlens.llm.tokenizing import DEFAULT_TOKENIZER, TextEncoder


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def encoder(spark):
    return TextEncoder(spark)


@pytest.fixture
def relays(monkeypatch):
    """Force packets to be routed through relays, as they are at high shard counts."""
    monkeypatch.setattr("credlens.llm.packets.MAX_FAN_OUT", 1)
