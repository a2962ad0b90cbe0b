"""Version-history reports against their result SQL."""

import pytest

from restate.plans import history
from tests.compare import assert_same

CASES = [
    ("revision_history", history.revision_history, history.REVISION_HISTORY_SQL),
    ("version_diff", history.version_diff, history.VERSION_DIFF_SQL),
    ("observation_lineage", history.observation_lineage, history.OBSERVATION_LINEAGE_SQL),
    ("deleted_keys_report", history.deleted_keys_report, history.DELETED_KEYS_REPORT_SQL),
    ("repeated_keys_within_version", history.repeated_keys_within_version,
     history.REPEATED_KEYS_WITHIN_VERSION_SQL),
    ("late_arrivals_report", history.late_arrivals_report, history.LATE_ARRIVALS_REPORT_SQL),
    ("version_expiry_candidates", history.version_expiry_candidates,
     history.VERSION_EXPIRY_CANDIDATES_SQL),
    ("freshness_report", history.freshness_report, history.FRESHNESS_REPORT_SQL),
    ("label_changes", history.label_changes, history.LABEL_CHANGES_SQL),
    ("series_catalog_diff", history.series_catalog_diff, history.SERIES_CATALOG_DIFF_SQL),
    ("revision_magnitude", history.revision_magnitude, history.REVISION_MAGNITUDE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_history_matches_sql(spark, sf, name, query, sql):
    assert_same(query(spark, sf), sf, sql)
