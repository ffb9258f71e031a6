"""Histories, stored changes, rejected input, late responses and spellings, by worked rows and laws."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, norm_rows
from vitrine.operators import lateness, spelling
from vitrine.plans import ingest as IN
from vitrine.plans import reports as RP
from vitrine.plans.landing import quarantine_rejected_input
from vitrine.sources.split_store import SplitStore
from vitrine.sources.tables import (
    METADATA_SCHEMA,
    OBJECT_PAGES_SCHEMA,
    read_table,
)

START = dt.datetime(2025, 1, 1)


def page(run, number, minutes, records, pages=9, status=200, body=None):
    body = json.dumps({"info": {"pages": pages}, "records": records}) if body is None else body
    return run, 0, "Coins", number, status, START + dt.timedelta(minutes=minutes), body


def landed(spark, folder, rows):
    spark.createDataFrame(rows, OBJECT_PAGES_SCHEMA).repartition(3).write.parquet(
        f"{folder}/object_pages.parquet")
    return folder


def test_history_keeps_states_that_return(spark, tmp_store):
    def coin(title, month, i=1):
        when = None if month is None else f"2024-{month:02}-01T00:00:00+0000"
        return {"id": i, "title": title, "rank": 4, "lastupdate": when}

    store = landed(spark, tmp_store, [
        page(1, 1, 0, [coin("a", 3), coin("b", 5), coin(None, None), coin("x", 1, 0)], 1),
        page(2, 1, 9, [coin("b", 6), coin("a", 7), coin("z", 7, -2)], 1),
        page(2, 1, 9, [coin("b", 6), coin("a", 7), coin("z", 7, -2)], 1)])
    rows = RP.build_object_history(spark, store).select(
        "id", "version", "records", F.month("valid_from"), F.month("valid_to"), "is_current",
        "title", "mediarank").collect()
    assert sorted(map(tuple, rows)) == [
        (-2, 1, 1, 7, None, True, "z", 4), (1, 1, 1, None, 3, False, None, 4),
        (1, 2, 1, 3, 5, False, "a", 4), (1, 3, 2, 5, 7, False, "b", 4), (1, 4, 1, 7, None, True, "a", 4)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_state_is_the_newest_version(spark, folder):
    store = data_dir(folder)
    history = IN.materialize(RP.build_object_history(spark, store))
    newest = IN.latest_version_records(read_table(spark, store, "object_pages"))
    assert norm_rows(map(tuple, history.where("is_current").select("id", "title", "mediarank").collect())
                     ) == norm_rows(map(tuple, newest.select("id", "title", "rank").collect()))
    counts = history.groupBy("id").agg(F.sum("records"))
    assert norm_rows(map(tuple, counts.collect())) == norm_rows(map(tuple, (
        RP.latest_object_versions(spark, store).select("id", "versions").collect())))


def test_nothing_is_left_to_change_after_an_upsert(spark, tmp_store):
    source, store = data_dir("odd"), SplitStore(f"{tmp_store}/split", parts=3)
    for name in ("artifact_metadata", "artifact_media", "artifact_colors"):
        store.append(name, read_table(spark, source, name))
    pages = read_table(spark, source, "object_pages")
    assert RP.stored_value_changes(spark, source).count() > 0
    IN.upsert_stored_objects(spark, pages, store)
    pages.write.parquet(f"{tmp_store}/object_pages.parquet")
    for name in ("artifact_metadata", "artifact_media"):
        store.read(spark, name).write.parquet(f"{tmp_store}/{name}.parquet")
    assert RP.stored_value_changes(spark, tmp_store).count() == 0


def test_stored_changes_by_value(spark, tmp_store):
    store = landed(spark, tmp_store, [page(1, 1, 0, [{"id": 1, "title": "new", "accessionyear": 7}], 1)])
    rows = [(1, title, *[None] * 8, year, None)
            for title, year in (("old", 7), ("old", None), ("new", 7), (None, 7))]
    spark.createDataFrame(rows, METADATA_SCHEMA).write.parquet(f"{store}/artifact_metadata.parquet")
    spark.createDataFrame([], "objectid long, mediarank long").write.parquet(
        f"{store}/artifact_media.parquet")
    table = "artifact_metadata"
    assert sorted(map(tuple, RP.stored_value_changes(spark, store).collect()), key=str) == sorted([
        (table, 1, "title", "old", "new", 2), (table, 1, "title", None, "new", 1),
        (table, 1, "accessionyear", None, "7", 1)], key=str)


def test_rejected_input_by_reason(spark, tmp_store):
    one, broken = {"id": 1, "title": "é"}, '{"records": [{"id"'
    store = landed(spark, tmp_store, [
        page(1, 1, 0, [one, 5, None, {"id": 0}, {"title": "no id"}, {"id": "1"}, one, {"id": 2}]),
        page(1, 1, 5, [{"id": 9}]), page(1, 2, 1, [one, {"id": 3}]), page(1, 2, 1, [one, {"id": 3}]),
        page(1, 3, 2, None, body=broken), page(1, 4, 3, [{"id": 4}]),
        page(2, 1, 3, None, status=500, body="<html>")])
    got = quarantine_rejected_input(read_table(spark, store, "object_pages"), f"{store}/quarantine")
    found = {(r.run_id, r.page, r.pos, r.fetched_at.minute): (r.reason, r.content) for r in got.collect()}
    assert {k: v[0] for k, v in found.items()} == {
        (1, 1, 1, 0): "not_object", (1, 1, 2, 0): "not_object", (1, 1, 3, 0): "invalid_id",
        (1, 1, 4, 0): "invalid_id", (1, 1, 5, 0): "invalid_id", (1, 1, 6, 0): "duplicate",
        (1, 2, 0, 1): "duplicate", (1, 1, None, 5): "superseded", (1, 3, None, 2): "malformed",
        (1, 4, None, 3): "after_stop", (2, 1, None, 3): "status"}
    assert json.loads(found[1, 1, 6, 0][1]) == one and found[1, 3, None, 2][1] == broken
    assert got.count() == len(found)


def test_rejected_records_match_their_counts(spark, tmp_store):
    pages = read_table(spark, data_dir("sf0.01"), "object_pages")
    got = quarantine_rejected_input(pages, tmp_store)
    counts = got.groupBy("run_id", "class_idx").agg(
        F.count_if(F.col("reason") == "invalid_id"), F.count_if(F.col("reason") == "duplicate"))
    want = RP.dropped_record_counts(spark, data_dir("sf0.01")).select(
        "run_id", "class_idx", "invalid_ids", "duplicates")
    assert {r for r in map(tuple, counts.collect()) if any(r[2:])} == {
        r for r in map(tuple, want.collect()) if any(r[2:])}


@pytest.mark.parametrize("block", [1000, 2])
def test_late_responses_follow_the_page_that_landed_before(spark, block):
    rows = [page(1, 2, 0, []), page(1, 3, 60, []), page(1, 3, 200, []), page(1, 3, 200, []),
            page(1, 7, 120.5, []), page(1, 8, 500, []), page(1, 9, 10, []), page(2, 1, 999, [])]
    got = lateness.late_responses(spark.createDataFrame(rows, OBJECT_PAGES_SCHEMA), block=block)
    assert sorted(map(tuple, got.collect())) == [
        (1, 0, "Coins", 6, 3, [3, 7, 8], 379.5 * 60), (2, 0, "Coins", 1, 0, [], None)]


def test_spelling_variants(spark):
    cultures = [(1, "Greek"), (1, "Greek"), (2, "Greek"), (3, "gréek "), (4, "Gréek"), (5, "Gr-eek"),
                (6, " "), (7, ""), (8, None), (9, "A\x1cB"), (10, "a b"), (11, "a\xa0\tB")]
    rows = [(i, None, c, *[None] * 9) for i, c in cultures]
    got = spelling.spelling_variants(spark.createDataFrame(rows, METADATA_SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted([
        ("culture", "Greek", 2, "Greek"), ("culture", "gréek ", 1, "Greek"),
        ("culture", "Gréek", 1, "Greek"), ("culture", " ", 1, ""), ("culture", "", 1, ""),
        ("culture", "a b", 1, "a b"), ("culture", "a\xa0\tB", 1, "a b")])
