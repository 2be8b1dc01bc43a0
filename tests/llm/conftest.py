"""Fixtures for the edge-case and empty document tables that every operator must handle."""

from contextlib import nullcontext

import pytest

from tests.llm.corpus import make_edge_case_table, without_broadcasts


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(make_edge_case_table())


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame(make_edge_case_table().schema.empty_table())


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(spark, request):
    """Run a test with both strategies for joining results back to documents: broadcast and shuffle."""
    with without_broadcasts(spark) if request.param == "shuffle" else nullcontext():
        yield request.param
