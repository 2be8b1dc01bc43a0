"""Test each named query against its reference SQL on realistic data, edge cases and large groups split into blocks."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotledger.plans import expected
from lotledger.plans.catalog import QUERIES
from tests.builders import override_block_size
from tests.compare import assert_same_rows, open_tables
from tests.odd_tables import EdgeCaseTableGenerator

QUERIES_WITH_SQL = [name for name in QUERIES if name in expected.names()]


@pytest.fixture(scope="class")
def results(request, spark, folder, block_rows):
    """Yield futures for the test class's selected queries, keyed by query name.

    Queries run concurrently because a single query leaves most cores idle.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with override_block_size(spark, block_rows), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def block_rows():
    return None


def assert_equals_sql(query_name, results, folder):
    actual_table = results[query_name].result()
    expected_table = open_tables(folder).sql(expected.sql(query_name)).to_arrow_table()
    assert (actual_table.schema.names, actual_table.schema.types) == (
        expected_table.schema.names,
        expected_table.schema.types,
    )
    assert expected_table.num_rows > 0
    assert_same_rows(actual_table, expected_table)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        empty_tables_dir = tmp_path_factory.mktemp("empty")
        for table_path in Path(
            EdgeCaseTableGenerator(seed=1).write(tmp_path_factory.mktemp("filled"))
        ).iterdir():
            pq.write_table(
                pq.read_schema(table_path).empty_table(),
                empty_tables_dir / table_path.name,
            )
        return str(empty_tables_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_no_rows(self, name, results):
        base_currency_candles = 1 if name == "candle_import" else 0
        assert results[name].result().num_rows == base_currency_candles
