"""Analytical reports against their result SQL."""

import pytest

from restate.plans import bulletin, reports, silver
from tests.compare import assert_same

CASES = [
    ("silver_series", silver.silver_series, silver.SILVER_SERIES_SQL),
    ("cleanse_series_lines", silver.cleanse_series_lines, silver.CLEANSE_SERIES_LINES_SQL),
    ("annual_totals", reports.annual_totals, reports.ANNUAL_TOTALS_SQL),
    ("incomplete_years", reports.incomplete_years, reports.INCOMPLETE_YEARS_SQL),
    ("annual_average_check", reports.annual_average_check, reports.ANNUAL_AVERAGE_CHECK_SQL),
    ("series_range_stats", reports.series_range_stats, reports.SERIES_RANGE_STATS_SQL),
    ("yoy_change_by_series", reports.yoy_change_by_series, reports.YOY_CHANGE_BY_SERIES_SQL),
    ("top_growth_series", reports.top_growth_series, reports.TOP_GROWTH_SERIES_SQL),
    ("sector_annual_mean", reports.sector_annual_mean, reports.SECTOR_ANNUAL_MEAN_SQL),
    ("coverage_by_dimension", reports.coverage_by_dimension, reports.COVERAGE_BY_DIMENSION_SQL),
    ("footnote_usage", reports.footnote_usage, reports.FOOTNOTE_USAGE_SQL),
    ("series_trend_slope", reports.series_trend_slope, reports.SERIES_TREND_SLOPE_SQL),
    ("current_vs_all_data_mismatch", reports.current_vs_all_data_mismatch,
     reports.CURRENT_VS_ALL_DATA_MISMATCH_SQL),
    ("catalog_coverage", reports.catalog_coverage, reports.CATALOG_COVERAGE_SQL),
    ("series_code_mismatch", reports.series_code_mismatch, reports.SERIES_CODE_MISMATCH_SQL),
    ("release_bulletin", bulletin.release_bulletin, bulletin.RELEASE_BULLETIN_SQL),
    ("orphan_codes_report", reports.orphan_codes_report, reports.ORPHAN_CODES_REPORT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf, name, query, sql):
    assert_same(query(spark, sf), sf, sql)
