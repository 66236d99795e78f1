"""Each job with a DuckDB statement must return the same multiset of rows."""

import pytest

from crmlake.operators import reference_sql, reference_sql_names
from crmlake.plans import catalog
from tests.oracle import assert_same


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, name):
    job = catalog.JOBS[name]
    assert_same(job(spark, sf001), reference_sql(name), sf001)
