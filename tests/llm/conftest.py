"""Fixtures for the sample corpus."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample_documents(corpus_dir):
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
