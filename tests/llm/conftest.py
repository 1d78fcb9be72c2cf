"""Synthetic corpus and on-disk dataset fixtures for the LLM operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpus.documents(spark, corpus.EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.documents(spark, [])
