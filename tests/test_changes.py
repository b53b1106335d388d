"""Change-handling queries against their DuckDB statements at sf0.01."""

import pytest

from farelake.plans import changes
from tests.support import assert_same_rows

CASES = [
    ("gold_deduplicated", changes.GOLD_DEDUPLICATED_SQL),
    ("silver_upsert_changes", changes.SILVER_UPSERT_CHANGES_SQL),
    ("gold_refresh_affected_dates", changes.GOLD_REFRESH_AFFECTED_DATES_SQL),
    ("zone_dimension_upsert", changes.ZONE_DIMENSION_UPSERT_SQL),
    ("zone_dimension_history", changes.ZONE_DIMENSION_HISTORY_SQL),
    ("trips_with_zone_as_of_pickup", changes.TRIPS_WITH_ZONE_AS_OF_PICKUP_SQL),
    ("gold_live_after_deletes", changes.GOLD_LIVE_AFTER_DELETES_SQL),
    ("silver_snapshot_as_of", changes.SILVER_SNAPSHOT_AS_OF_SQL),
    ("gold_as_of_version", changes.GOLD_AS_OF_VERSION_SQL),
    ("change_capture_between_versions", changes.CHANGE_CAPTURE_BETWEEN_VERSIONS_SQL),
    ("extract_diff_reexport", changes.EXTRACT_DIFF_REEXPORT_SQL),
    ("gold_restatement_by_late_rows", changes.GOLD_RESTATEMENT_BY_LATE_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(changes, name)(spark, sf001), sf001, sql)
