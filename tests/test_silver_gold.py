"""Cleaned tables and the best-year table against their result SQL."""

from restate.plans import silver
from tests.compare import assert_same


def test_silver_all_data(spark, sf):
    assert_same(silver.silver_all_data(spark, sf), sf, silver.SILVER_ALL_DATA_SQL)


def test_silver_current_data(spark, sf):
    assert_same(silver.silver_current_data(spark, sf), sf, silver.SILVER_CURRENT_DATA_SQL)


def test_silver_lookups(spark, sf):
    assert_same(silver.silver_lookups(spark, sf), sf, silver.SILVER_LOOKUPS_SQL)
