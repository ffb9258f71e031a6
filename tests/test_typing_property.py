"""Strict field typing equals a plain-Python reading of the same JSON.

Records are made up for the test with values of every JSON kind.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.operators import records as R
from vitrine.sources.tables import OBJECT_PAGES_SCHEMA

SCALARS = st.one_of(
    st.none(), st.booleans(),
    st.integers(-2**70, 2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=6),
    st.lists(st.integers(0, 3), max_size=2),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 3), max_size=2))
FIELDS = ["id", "title", "accessionyear", "rank", "culture"]
record = st.one_of(
    st.dictionaries(st.sampled_from(FIELDS), SCALARS, max_size=5),
    st.integers(0, 5), st.none(), st.text(max_size=3))


def expect_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -2**63 <= v < 2**63 else None


def expect_text(v):
    return v if isinstance(v, str) else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(record, min_size=1, max_size=12), min_size=1, max_size=8))
def test_fields_typed_like_python_json(spark, pages):
    rows, expected = [], {}
    for page_no, records in enumerate(pages, start=1):
        body = json.dumps({"info": {"pages": len(pages)}, "records": records})
        rows.append((1, 0, "C", page_no, 200, dt.datetime(2026, 1, 1), body))
        for pos, rec in enumerate(json.loads(body)["records"]):
            if isinstance(rec, dict):
                expected[(page_no, pos)] = (expect_int(rec.get("id")),
                                            expect_text(rec.get("title")),
                                            expect_int(rec.get("accessionyear")),
                                            expect_int(rec.get("rank")),
                                            expect_text(rec.get("culture")))
    df = spark.createDataFrame(rows, OBJECT_PAGES_SCHEMA)
    got = {(r["page"], r["pos"]): (r["id"], r["title"], r["accessionyear"], r["rank"],
                                   r["culture"])
           for r in R.extract_page_records(df).collect()}
    assert got == expected
