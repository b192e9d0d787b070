import pytest
import tiktoken

from tallyhouse.llm.bpe import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tiktoken_ids(vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
