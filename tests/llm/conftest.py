"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfcast.llm.vocabulary import DEFAULT_TOKENIZER, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    Document,
    create_docs_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[Document]:
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_docs_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(None, DEFAULT_TOKENIZER)))
