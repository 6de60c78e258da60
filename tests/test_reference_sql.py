"""Each report against its reference SQL in DuckDB, over the shared test tables."""

import importlib
import os

import pytest

from compare import diff, duckdb_rows
from funnelspark import jobs

MODULES = tuple(f"funnelspark.operators.{name}" for name in (
    "cleaning", "validity", "kpis", "ads", "channels", "sales", "forecast", "rollups", "quality", "reports", "weekly", "history",
)) + ("funnelspark.sources.cells", "funnelspark.plans.bundle")


def reference_queries() -> dict[str, str]:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for key, value in vars(module).items():
            if key.endswith("_SQL") and not key.startswith("_"):
                found[key[: -len("_SQL")].lower()] = value
    return found


REFERENCE = reference_queries()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_report_matches_reference_sql(spark, data_root, table_set, name):
    tables_dir = os.path.join(data_root, table_set)
    df = getattr(jobs, name)(spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, REFERENCE[name])
    assert df.columns == columns
    assert diff([tuple(r) for r in df.collect()], expected) == []
