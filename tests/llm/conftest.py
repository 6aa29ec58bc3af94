import os

import pytest

from storecast.llm import queries
from storecast.llm.token_counts import Vocabulary


@pytest.fixture(scope="session")
def bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="session")
def vocabulary(bpe_file: str) -> Vocabulary:
    return Vocabulary(bpe_file)
