"""Small hand-built inputs for the paging rules, JSON typing and laws.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import duckdb
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from vitrine.operators import approx as X
from vitrine.operators import landing_sql as L
from vitrine.operators import pages as P
from vitrine.operators import records as R
from vitrine.plans.landing import quarantine_rejected
from vitrine.sources.tables import OBJECT_PAGES_SCHEMA

T0 = dt.datetime(2026, 1, 1, 10, 0, 0)


def page(run, idx, name, n, status=200, body=None, minutes=0, records=None, pages=None):
    if body is None and records is not None:
        env = {"records": records}
        if pages is not None:
            env["info"] = {"pages": pages, "page": n}
        body = json.dumps(env)
    return (run, idx, name, n, status, T0 + dt.timedelta(minutes=minutes), body)


def frame(spark, rows):
    return spark.createDataFrame(rows, OBJECT_PAGES_SCHEMA)


def both(spark, rows, fn, sql):
    """Compare a job with its reference SQL on the same made-up rows."""
    df = frame(spark, rows)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    pdf = df.toPandas()
    con.register("object_pages_df", pdf)
    con.execute("CREATE VIEW object_pages AS SELECT run_id, class_idx, classification_name, "
                "page, status, fetched_at::TIMESTAMPTZ AS fetched_at, body FROM object_pages_df")
    assert_same_rows(fn(df), con, sql)


def rec(i, **kw):
    return {"id": i, **kw}


def test_stop_rules(spark):
    rows = [
        # fetch A: pages 1-2 good, page 3 missing, page 4 good -> 1,2 usable
        page(1, 0, "A", 1, records=[rec(1)], pages=5),
        page(1, 0, "A", 2, records=[rec(2)], pages=5),
        page(1, 0, "A", 4, records=[rec(4)], pages=5),
        # fetch B: page 1 reaches info.pages -> only page 1, page 2 ignored
        page(1, 1, "B", 1, records=[rec(10)], pages=1),
        page(1, 1, "B", 2, records=[rec(11)], pages=1),
        # fetch C: no info -> pages defaults to 1
        page(1, 2, "C", 1, records=[rec(20)]),
        page(1, 2, "C", 2, records=[rec(21)]),
        # fetch D: 500 on page 2, later pages still fetched
        page(1, 3, "D", 1, records=[rec(30)], pages=3),
        page(1, 3, "D", 2, status=500, body='{"error": "x"}'),
        page(1, 3, "D", 3, records=[rec(32)], pages=3),
        # fetch E: page 1 empty records, page 2 has records -> nothing usable
        page(1, 4, "E", 1, records=[], pages=2),
        page(1, 4, "E", 2, records=[rec(41)], pages=2),
        # fetch F: truncated body, HTML, no body
        page(1, 5, "F", 1, body='{"records": [{"id": 1'),
        page(1, 6, "G", 1, body="<html>busy</html>"),
        page(1, 7, "H", 1, body=None),
        # fetch I: page landed twice with different times; earliest counts (bad)
        page(1, 8, "I", 1, status=503, body=None, minutes=1),
        page(1, 8, "I", 1, records=[rec(80)], pages=1, minutes=5),
        # fetch J: exact copy of a good page
        page(1, 9, "J", 1, records=[rec(90), rec(91)], pages=1),
        page(1, 9, "J", 1, records=[rec(90), rec(91)], pages=1),
    ]
    usable = {(r["class_idx"], r["page"])
              for r in P.select_usable_pages(P.parse_page_envelopes(frame(spark, rows))).collect()}
    assert usable == {(0, 1), (0, 2), (1, 1), (2, 1), (3, 1), (9, 1)}
    both(spark, rows, lambda df: P.select_usable_pages(P.parse_page_envelopes(df)),
         L.USABLE_PAGES_SQL)
    both(spark, rows, lambda df: P.fetch_stop_report(P.parse_page_envelopes(df)),
         L.FETCH_STOP_REPORT_SQL)
    both(spark, rows, P.parse_page_envelopes, L.PAGE_ENVELOPES_SQL)
    report = {r["class_idx"]: r for r in
              P.fetch_stop_report(P.parse_page_envelopes(frame(spark, rows))).collect()}
    assert (report[0]["stop_page"], report[0]["stop_reason"], report[0]["ignored_pages"]) == \
        (3, "missing", 1)
    assert (report[1]["stop_page"], report[1]["stop_reason"], report[1]["ignored_pages"]) == \
        (None, "last_page", 1)
    assert (report[3]["stop_page"], report[3]["stop_reason"]) == (2, "status")
    assert (report[4]["stop_page"], report[4]["stop_reason"], report[4]["usable_pages"]) == \
        (1, "no_records", 0)
    assert report[5]["stop_reason"] == "malformed"
    assert report[6]["stop_reason"] == "malformed"
    assert report[7]["stop_reason"] == "no_body"
    assert report[8]["stop_reason"] == "status"


def test_strict_json_typing(spark):
    # Made-up records covering loosely typed values.
    records = [
        {"id": "2", "title": 5, "accessionyear": 1.0, "colors": "Grey"},
        {"id": 3, "title": "Ewer\nwith é", "culture": None, "rank": 99999999999999999999,
         "colors": [{"color": "#fff", "percent": 1}, 5, None, {}, {"hue": "Red", "percent": "0.5"}]},
        {"id": 0, "colors": {"color": "#000"}},
        {"id": -7, "lastupdate": "2025-11-02T10:00:00-0400", "colors": []},
        {"id": 8, "lastupdate": "not a date", "colors": None},
        7,
        None,
        {},
    ]
    rows = [page(1, 0, "A", 1, records=records, pages=1)]
    out = {r["pos"]: r for r in R.extract_page_records(frame(spark, rows)).collect()}
    assert set(out) == {0, 1, 2, 3, 4, 7}
    assert out[0]["id"] is None and out[0]["title"] is None and out[0]["accessionyear"] is None
    assert out[0]["ncolors"] == 0
    assert out[1]["title"] == "Ewer\nwith é" and out[1]["rank"] is None
    assert out[1]["ncolors"] == 3
    assert out[2]["id"] == 0 and out[2]["ncolors"] == 0
    assert out[3]["lastupdate"] == dt.datetime(2025, 11, 2, 14, 0)
    assert out[4]["lastupdate"] is None
    both(spark, rows, R.extract_page_records, L.EXTRACT_PAGE_RECORDS_SQL)
    colors = R.stage_colors(R.keep_first_per_fetch(R.usable_records(frame(spark, rows))))
    got = sorted((r["color"] or "", r["hue"] or "", r["percent"] if r["percent"] is not None
                  else -1.0) for r in colors.collect() if r["objectid"] == 3)
    assert got == sorted([("#fff", "", 1.0), ("", "", -1.0), ("", "Red", -1.0)])
    kept_ids = {r["id"] for r in R.first_record_per_fetch(
        R.usable_records(frame(spark, rows))).collect()}
    assert kept_ids == {3, -7, 8}


def test_keep_first_laws(spark):
    recs1 = [rec(1, title="first"), rec(2), rec(1, title="later")]
    recs2 = [rec(2, title="p2"), rec(3)]
    rows = [page(5, 0, "A", 2, records=recs2, pages=2, minutes=0),
            page(5, 0, "A", 1, records=recs1, pages=2, minutes=3),
            page(5, 1, "B", 1, records=[rec(1, title="other fetch")], pages=1)]
    records = R.usable_records(frame(spark, rows))
    kept = R.keep_first_per_fetch(records)
    got = {(r["class_idx"], r["id"]): (r["page"], r["pos"], r["title"]) for r in kept.collect()}
    assert got == {(0, 1): (1, 0, "first"), (0, 2): (1, 1, None), (0, 3): (2, 1, None),
                   (1, 1): (1, 0, "other fetch")}
    cols = ["run_id", "class_idx", "id", "page", "pos"]
    again = R.keep_first_per_fetch(kept)
    assert spark_rows(again.select(*cols)) == spark_rows(kept.select(*cols))
    shuffled = R.keep_first_per_fetch(records.repartition(7, "pos"))
    assert spark_rows(shuffled.select(*cols)) == spark_rows(kept.select(*cols))
    counts = R.dropped_record_counts(P.parse_page_envelopes(frame(spark, rows)), records)
    row = {r["class_idx"]: r for r in counts.collect()}[0]
    assert (row["records"], row["invalid_ids"], row["duplicates"], row["kept"]) == (5, 0, 2, 3)


def test_approximations_within_bounds(spark):
    meta = spark.range(0, 60000).select(
        (F.col("id") % 40000).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(
            (F.col("id") % 5).cast("string")).alias("classification"),
        (F.lit(1900) + F.col("id") % 120).alias("accessionyear"))
    est = {r["classification"]: r["objects"]
           for r in X.approx_distinct_objects_by_classification(meta).collect()}
    exact = {r["classification"]: r["n"] for r in
             meta.groupBy("classification").agg(F.count_distinct("id").alias("n")).collect()}
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.02 * n
    q = X.approx_accession_year_quantiles(meta).collect()
    local = meta.select("classification", "accessionyear").toPandas()
    for r in q:
        group = (local["classification"].isna() if r["classification"] is None
                 else local["classification"] == r["classification"])
        years = sorted(local.loc[group, "accessionyear"].tolist())
        n = len(years)
        assert r["years"] == n
        for frac, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            lo = sum(1 for y in years if y < v)
            hi = sum(1 for y in years if y <= v)
            assert lo - 0.01 * n <= frac * n <= hi + 0.01 * n
    colors = spark.range(0, 10000).select(
        F.when(F.col("id") % 10 == 0, F.lit("#323232"))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("#"), (F.col("id") % 500).cast("string"))).alias("color"))
    shares = {r["color"]: r["share"] for r in X.approx_top_colors(colors, 0.01).collect()}
    assert abs(shares["#323232"] - 0.1) < 0.001
    assert all(s >= 0.009 for s in shares.values())


def test_union_batches_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, title string")
    b = spark.createDataFrame([("y", 2, 7)], "title string, id bigint, rank bigint")
    out = R.union_batches([a, b, a])
    assert out.columns == ["id", "title", "rank"]
    assert sorted(spark_rows(out)) == sorted([(1, "x", None), (2, "y", 7), (1, "x", None)])


def test_collation_folds_case_and_accents(spark):
    from vitrine.operators import analytics as A
    # Made-up spellings of one culture.
    meta = spark.createDataFrame(
        [(1, "Byzantine"), (2, "byzantine"), (3, "Býzantine"), (4, "Byzantine "), (5, None)],
        "id bigint, culture string")
    for c in ("title", "period", "century", "medium", "dimensions", "description",
              "department", "classification", "accessionmethod"):
        meta = meta.withColumn(c, F.lit(None).cast("string"))
    meta = meta.withColumn("accessionyear", F.lit(None).cast("bigint"))
    meta = meta.withColumn("century", F.lit("11th century"))
    exact = {r["id"] for r in A.century_culture_objects(meta).collect()}
    folded = {r["id"] for r in A.century_culture_objects(meta, collation="UNICODE_CI_AI").collect()}
    assert exact == {1} and folded == {1, 2, 3}
    assert A.distinct_cultures(meta).count() == 5
    assert A.distinct_cultures(meta, collation="UNICODE_CI_AI").count() == 3


def test_top_ranked_entries_expand_repeats(spark):
    from vitrine.operators import analytics as A
    # Made-up objects: id 1 has two metadata rows and 15 Grey entries.
    meta = spark.createDataFrame([(1, "B"), (1, "A"), (2, "C"), (3, None)], "id bigint, title string")
    media = spark.createDataFrame([(1, 5), (2, 9), (3, None)], "objectid bigint, mediarank bigint")
    colors = spark.createDataFrame([(1, "Grey")] * 15 + [(2, "Grey"), (2, "Red"), (3, "Grey")],
                                   "objectid bigint, hue string")
    got = [tuple(r) for r in A.top_ranked_grey_entries(meta, media, colors, k=10).collect()]
    triples = [(t, rk, h) for (i, t) in [(1, "B"), (1, "A"), (2, "C"), (3, None)]
               for (j, rk) in [(1, 5), (2, 9), (3, None)] if i == j
               for (o, h) in [(1, "Grey")] * 15 + [(2, "Grey"), (2, "Red"), (3, "Grey")]
               if o == i and h == "Grey"]
    triples.sort(key=lambda x: (x[1] is None, -(x[1] or 0), x[0] is not None, x[0] or ""))
    assert got == triples[:10]


def test_title_hue_pairs_multiply_repeats(spark):
    from vitrine.operators import analytics as A
    # Made-up rows: id 1 stored twice with two identical Grey entries and one Red.
    meta = spark.createDataFrame([(1, "T"), (1, "T"), (2, "U"), (4, None)],
                                 "id bigint, title string")
    colors = spark.createDataFrame([(1, "Grey"), (1, "Grey"), (1, "Red"), (3, "Blue"),
                                    (4, None)], "objectid bigint, hue string")
    got = sorted(spark_rows(A.titles_with_hues(meta, colors)),
                 key=lambda r: (r[0] or "", r[1] or ""))
    assert got == sorted([("T", "Grey")] * 4 + [("T", "Red")] * 2 + [(None, None)],
                         key=lambda r: (r[0] or "", r[1] or ""))


def test_rejected_responses_are_set_aside_once(spark, tmp_store):
    rows = [page(1, 0, "A", 1, records=[rec(1)], pages=4),
            page(1, 0, "A", 2, status=503), page(1, 0, "A", 2, status=503),
            page(1, 0, "A", 3, body="<html>"), page(1, 0, "A", 4, records=[])]
    verdicts = quarantine_rejected(frame(spark, rows), tmp_store)
    assert verdicts.count() == 4
    aside = spark.read.parquet(f"{tmp_store}/quarantined_pages.parquet").collect()
    assert sorted((r.page, r.reason, r.body) for r in aside if r.page > 2) == [
        (3, "malformed", "<html>"), (4, "no_records", '{"records": []}')]
    assert [(r.reason, r.body) for r in aside if r.page == 2] == [("status", None)]


def test_last_value_of_a_repeated_key_counts(spark):
    body = '{"info": {"pages": 9, "pages": 1}, "records": [{"id": 1, "id": 2}]}'
    pages = frame(spark, [page(1, 0, "A", 1, body=body)])
    verdict = P.parse_page_envelopes(pages).first()
    assert (verdict.reason, verdict.total_pages) == (None, 1)
    assert [r.id for r in R.extract_page_records(pages).collect()] == [2]
