import os

import pytest

from trimeter.llm import queries


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def word_bpe(tokenizer_dir) -> str:
    return queries.get_tokenizer_path(queries.WORD_BPE, tokenizer_dir)


@pytest.fixture(scope="session")
def byte_bpe(tokenizer_dir) -> str:
    return queries.get_tokenizer_path(queries.BYTE_BPE, tokenizer_dir)


@pytest.fixture(scope="session", params=["word_bpe", "byte_bpe"])
def either_bpe(request) -> str:
    return request.getfixturevalue(request.param)
