"""The parallel stop rule equals a sequential pager, on random made-up fetches."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.operators import pages as P
from vitrine.sources.tables import OBJECT_PAGES_SCHEMA

T0 = dt.datetime(2026, 1, 1)

# One landed response: (page, kind, info_pages, minute); kinds are made-up outcomes.
KINDS = ["good", "good", "good", "empty", "status", "no_body", "broken"]
response = st.tuples(st.integers(1, 6), st.sampled_from(KINDS),
                     st.one_of(st.none(), st.integers(1, 6)), st.integers(0, 3))
fetch = st.lists(response, min_size=0, max_size=8)


def body(kind, page, info_pages):
    if kind == "no_body" or kind == "status":
        return None if kind == "no_body" else '{"error": "x"}'
    if kind == "broken":
        return '{"records": [{"id": 1'
    env = {"records": [] if kind == "empty" else [{"id": page}]}
    if info_pages is not None:
        env["info"] = {"pages": info_pages}
    return json.dumps(env)


def sequential_pager(responses):
    """What a pager reading pages 1, 2, ... one at a time would have used."""
    first = {}
    for page, kind, info_pages, minute in sorted(responses, key=lambda r: (r[0], r[3])):
        first.setdefault(page, (kind, info_pages))
    used, page = [], 1
    while page in first:
        kind, info_pages = first[page]
        if kind != "good":
            break
        used.append(page)
        if page >= (info_pages or 1):
            break
        page += 1
    return used


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fetch, min_size=1, max_size=25))
def test_usable_pages_match_sequential_pager(spark, fetches):
    rows, expected = [], set()
    for idx, responses in enumerate(fetches):
        # Equal (page, minute) pairs stand for copies of one response.
        seen = {}
        for page, kind, info_pages, minute in responses:
            seen.setdefault((page, minute), (page, kind, info_pages, minute))
        responses = list(seen.values())
        for page, kind, info_pages, minute in responses:
            rows.append((1, idx, f"C{idx}", page, 500 if kind == "status" else 200,
                         T0 + dt.timedelta(minutes=minute), body(kind, page, info_pages)))
        expected |= {(idx, p) for p in sequential_pager(responses)}
    if not rows:
        return
    df = spark.createDataFrame(rows, OBJECT_PAGES_SCHEMA)
    got = {(r["class_idx"], r["page"])
           for r in P.select_usable_pages(P.parse_page_envelopes(df)).collect()}
    assert got == expected
