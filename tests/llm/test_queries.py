"""Tests for behavior shared by all corpus queries."""

import duckdb
import pytest

from motionlake.llm import queries
from motionlake.llm.__main__ import main
from motionlake.llm.tables import SCHEMAS
from motionlake.plans.catalogue import queries_in
from motionlake.plans.sql import load_expected_sql
from tests.compare import assert_same_rows
from tests.llm.corpora import table

QUERIES = queries_in(queries)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table(spark, name, []).write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    assert result_df.dtypes[0] == ("doc_id", "bigint") and result_df.collect() == []


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_expected_sql(query)]
)
def test_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_expected_sql(QUERIES[name])).to_arrow_table()
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


def test_cli_writes_query_result(spark, data_dir, sample_rows, tmp_path):
    main(
        [
            "secret_spans",
            "--data",
            data_dir,
            "--output",
            output_path := str(tmp_path / "spans"),
        ]
    )
    assert spark.read.parquet(output_path).count() == len(sample_rows)
