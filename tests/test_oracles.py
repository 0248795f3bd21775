"""Each study query equals the SQL statement of what it returns, run in DuckDB.

The SQL files sit beside the study module and are named after the query.  The
comparison is order-insensitive, with a small tolerance for doubles (p-values
in SQL come from numerical integration, so they get a looser one).
"""

from __future__ import annotations

from pathlib import Path

import pytest

from feedlens.plans import study
from tests.compare import assert_same_rows
from tests.conftest import duckdb_query

SQL_DIR = Path(study.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
P_VALUE_COLUMNS = {"p", "p_welch", "p_mw"}


def check(spark, data_dir: str, name: str) -> None:
    df = getattr(study, name)(spark, data_dir)
    want_columns, want_rows = duckdb_query(data_dir, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(df.columns, df.collect(), want_columns, want_rows, loose=P_VALUE_COLUMNS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf_dir, name):
    check(spark, sf_dir, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
