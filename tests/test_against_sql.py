"""Compare each exact query with its reference SQL on realistic, messy and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lanewise.catalogue import commands
from lanewise.sql_checks import all_check_sql
from tests.comparing import assert_matches_sql

SQL = all_check_sql()
SQL_CHECKED_QUERIES = {name: query for name, query in commands().items() if name in SQL}


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def comparisons(request, spark):
    """Return a completed future per query. Comparisons run concurrently as the tables are small."""
    data_dir = request.getfixturevalue(request.param)

    def compare_query(name: str) -> None:
        assert_matches_sql(SQL_CHECKED_QUERIES[name](spark, data_dir), name, data_dir)

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare_query, name)
            for name in reversed(SQL_CHECKED_QUERIES)
        }


@pytest.mark.parametrize("name", SQL_CHECKED_QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
