"""Every analytical query equals its DuckDB statement at sf0.01."""

import pytest

from farelake.plans import analytics
from tests.support import assert_same_rows

CASES = [
    (name.lower(), getattr(analytics, name.lower()), getattr(analytics, name + "_SQL"))
    for name in [n[: -len("_SQL")] for n in dir(analytics) if n.endswith("_SQL") and n != "SILVER_ROWS_SQL"]
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)
