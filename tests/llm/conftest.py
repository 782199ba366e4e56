import os

import pytest

from footfall.llm.vocabulary import vocabulary_path


@pytest.fixture(scope="session")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(
            "Set TOKENIZER_DIR to the folder that holds the SentencePiece model"
        )
    return str(vocabulary_path(None))
