"""Fixtures that load the sample corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_rows}
