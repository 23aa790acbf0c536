import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tillroll.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def byte_bpe(tokenizer_dir) -> str:
    return str(tokenizer_dir / TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(byte_bpe) -> Tokenizer:
    return Tokenizer.from_file(byte_bpe)
