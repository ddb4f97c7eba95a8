"""Query discovery by name across all domains."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tidymill.plans.admissions import queries as admissions
from tidymill.plans.intake import queries as intake
from tidymill.plans.layoffs import queries as layoffs
from tidymill.plans.ledger import queries as ledger
from tidymill.plans.sales import queries as sales
from tidymill.plans.social import queries as social

Query = Callable[[SparkSession, str], DataFrame]
QUERY_MODULES = (admissions, intake, layoffs, ledger, sales, social)


def discover_queries(modules: Iterable[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
