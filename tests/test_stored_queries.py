"""Stored-table queries against their reference SQL, on regular and odd data."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from vitrine.operators import insights as I
from vitrine.operators import integrity as Q
from vitrine.plans import reports as RP

CASES = [
    (RP.hue_share_by_classification, I.HUE_SHARE_BY_CLASSIFICATION_SQL),
    (RP.dominant_hue_per_object, I.DOMINANT_HUE_PER_OBJECT_SQL),
    (RP.culture_century_counts, I.CULTURE_CENTURY_COUNTS_SQL),
    (RP.accession_timeline, I.ACCESSION_TIMELINE_SQL),
    (RP.stored_duplicate_ids, Q.STORED_DUPLICATE_IDS_SQL),
    (RP.unpaired_object_ids, Q.UNPAIRED_OBJECT_IDS_SQL),
    (RP.orphan_color_entries, Q.ORPHAN_COLOR_ENTRIES_SQL),
    (RP.colorcount_mismatch, Q.COLORCOUNT_MISMATCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, fn, sql):
    from tests.conftest import data_dir
    path = data_dir(folder)
    assert_same_rows(fn(spark, path), duck(path), sql)
