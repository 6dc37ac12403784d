import os

import pytest

from tallyflow.llm.queries import PIECE_MODEL, WORD_VOCABULARY


@pytest.fixture(scope="session")
def word_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
