"""Shared document fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd(spark):
    """Return the edge-case documents as both a list and a DataFrame."""
    rows = make_edge_case_rows()
    return rows, create_documents_df(spark, rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
