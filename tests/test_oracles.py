"""Every query that has a ``<NAME>_SQL`` statement must agree with DuckDB on the same tables."""

import importlib
import os
import pkgutil

import pytest

import gridpulse.plans as plans_pkg
from tests.compare import assert_same, duck


def _pairs():
    found = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"gridpulse.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.endswith("_CTE"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(module, name, None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(module, attr), id=name))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", _pairs())
def test_query_matches_duckdb(spark, folder, query, sql):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, tables_dir), duck(tables_dir, sql))
