"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lotledger.plans import (
    audits,
    books,
    flows,
    insights,
    ledgers,
    markets,
    portfolios,
    prices,
    runs,
    streams,
    taxes,
)

QUERY_MODULES = (
    runs,
    ledgers,
    books,
    prices,
    markets,
    taxes,
    portfolios,
    flows,
    audits,
    insights,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
