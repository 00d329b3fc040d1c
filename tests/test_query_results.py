"""Compare every query that has an exact result with its SQL or Python reference implementation."""

import pytest

from latelane.queries.catalog import get_entry_points
from latelane.queries.plain_sql import load_sql, list_sql_queries
from tests import brute_force
from tests.support import assert_same_rows, run_sql

QUERIES = get_entry_points()
ORDERED_QUERIES = {
    "late_by_region",
    "late_by_shipping_mode",
    "late_by_category_top15",
    "monthly_late_trend",
    "risk_score",
    "late_by_weather",
    "top_cities",
    "geocode_top_cities",
}


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_reference(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_sql(data_dir, load_sql(name)),
        name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(brute_force, name)]
)
def test_matches_python_reference(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        getattr(brute_force, name)(data_dir),
        name in ORDERED_QUERIES,
    )
