"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from leadlens.plans import catalog
from leadlens.plans.reference_sql import ORACLE_KEYS, ORACLE_SQL
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import tables

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, name, folder):
    path = tables(folder)
    got = getattr(catalog, name)(spark, path).toPandas()
    want = duckdb_result(path, ORACLE_SQL[name])
    assert_same_rows(got, want, ORACLE_KEYS[name])
