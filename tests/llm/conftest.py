"""Fixtures for the training-data operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    """Load the sample ``documents`` table as a list of dicts."""
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
