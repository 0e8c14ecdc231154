"""Each job with reference SQL returns exactly the rows the SQL returns (DuckDB)."""

from __future__ import annotations

import pytest

from comparison import assert_same_rows, duckdb_rows
from starling.jobs import (history_jobs, history_sql, snowflake_jobs, snowflake_sql, star_marts,
                           star_marts_sql)

CASES = [(name, star_marts, sql) for name, sql in star_marts_sql.ORACLE_SQL.items()] + \
        [(name, snowflake_jobs, sql) for name, sql in snowflake_sql.ORACLE_SQL.items()] + \
        [(name, history_jobs, sql) for name, sql in history_sql.ORACLE_SQL.items()]


@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small, name, module, sql):
    got = getattr(module, name)(spark, small).collect()
    assert_same_rows(got, duckdb_rows(small, sql))


@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd_rows(spark, odd, name, module, sql):
    got = getattr(module, name)(spark, odd).collect()
    assert_same_rows(got, duckdb_rows(odd, sql))
