import base64
import os
from pathlib import Path

import pytest
import tiktoken

from peerlake.llm import bpe, pieces, queries


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="session")
def tiktoken_encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = pieces.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
