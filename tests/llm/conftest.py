"""Fixtures for tokenizer file paths and sample documents."""

import pyarrow.parquet as pq
import pytest

from roadflow.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER
from roadflow.llm.vocabulary import tokenizer_path
from tests.compare import collect_rows
from tests.llm.corpora import Doc


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def sample_docs(data_dir: str) -> list[Doc]:
    return collect_rows(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
