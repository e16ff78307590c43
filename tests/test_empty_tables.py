"""Every query handles empty input tables."""

import pytest

from motionlake.plans.catalogue import all_queries
from motionlake.schemas import TABLE_SCHEMAS
from tests.builders import write_tables


@pytest.fixture(scope="module")
def results(run_side_by_side, tmp_path_factory):
    tables = {table: [] for table in TABLE_SCHEMAS}
    return run_side_by_side(write_tables(tmp_path_factory.mktemp("empty"), **tables))


@pytest.mark.parametrize("name", all_queries())
def test_empty_input_returns_no_rows(results, name):
    assert len(results[name].result()) == 0
