"""Landing-page jobs against their reference SQL on regular and odd data."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from vitrine.operators import landing_sql as L
from vitrine.plans import reports as RP

CASES = [
    (RP.parse_page_envelopes, L.PAGE_ENVELOPES_SQL),
    (RP.select_usable_pages, L.USABLE_PAGES_SQL),
    (RP.fetch_stop_report, L.FETCH_STOP_REPORT_SQL),
    (RP.duplicate_landed_pages, L.DUPLICATE_LANDED_PAGES_SQL),
    (RP.extract_page_records, L.EXTRACT_PAGE_RECORDS_SQL),
    (RP.valid_id_records, L.VALID_ID_RECORDS_SQL),
    (RP.first_record_per_fetch, L.FIRST_RECORD_PER_FETCH_SQL),
    (RP.stage_metadata, L.STAGE_METADATA_SQL),
    (RP.stage_media, L.STAGE_MEDIA_SQL),
    (RP.stage_colors, L.STAGE_COLORS_SQL),
    (RP.fetched_record_counts, L.FETCHED_RECORD_COUNTS_SQL),
    (RP.dropped_record_counts, L.DROPPED_RECORD_COUNTS_SQL),
    (RP.fetched_media_by_classification, L.FETCHED_MEDIA_BY_CLASSIFICATION_SQL),
    (RP.latest_object_versions, L.LATEST_OBJECT_VERSIONS_SQL),
    (RP.profile_records, L.PROFILE_RECORDS_SQL),
    (RP.parse_catalog_pages, L.PARSE_CATALOG_PAGES_SQL),
    (RP.large_classifications, L.LARGE_CLASSIFICATIONS_SQL),
    (RP.classification_choices, L.CLASSIFICATION_CHOICES_SQL),
    (RP.catalog_vs_fetched_counts, L.CATALOG_VS_FETCHED_COUNTS_SQL),
    (RP.landing_run_summary, L.LANDING_RUN_SUMMARY_SQL),
    (RP.stored_classification_coverage, L.STORED_CLASSIFICATION_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, fn, sql):
    path = data_dir(folder)
    assert_same_rows(fn(spark, path), duck(path), sql)
