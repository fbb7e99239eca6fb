"""Tests that every query with a DuckDB reference statement returns the same result as that SQL."""

import importlib
import pkgutil

import pytest

from clickcast import plans
from tests.helpers import assert_matches_sql

pytestmark = pytest.mark.concurrent


def _discover_sql_queries():
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, statement in vars(importlib.import_module(module.name)).items():
                if (
                    name.isupper()
                    and isinstance(statement, str)
                    and not name.startswith("_")
                ):
                    yield pytest.param(
                        getattr(query_module, name.lower()), statement, id=name.lower()
                    )


@pytest.mark.parametrize("tables", ["data", "awkward"])
@pytest.mark.parametrize(("query", "statement"), list(_discover_sql_queries()))
def test_query_matches_reference_sql(spark, folders, query, statement, tables):
    input_dir = folders[tables]
    assert_matches_sql(query(spark, input_dir), statement, input_dir)
