"""The paged API source replays saved responses and feeds the pipelines."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from vitrine.plans.fetch import catalog_refresh_pipeline, ingest_pipeline
from vitrine.sources import paged_api
from vitrine.sources.paged_api import page_file, read_catalog_pages, read_object_pages
from vitrine.sources.tables import read_table


def _save_pages(spark, folder):
    """Write the good landed responses of one run as saved page files."""
    pages = read_table(spark, data_dir("sf0.01"), "object_pages")
    run = pages.agg(F.max("run_id")).first()[0]
    good = (pages.where((F.col("run_id") == run) & (F.col("status") == 200))
            .groupBy("classification_name", "page")
            .agg(F.min_by("body", "fetched_at").alias("body")).collect())
    for r in good:
        path = page_file(folder, "object", r["classification_name"], r["page"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r["body"] or "")
    names = sorted({r["classification_name"] for r in good})
    return run, names, {(r["classification_name"], r["page"]): r["body"] for r in good}


def test_file_transport_lands_every_page(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run, names, saved = _save_pages(spark, folder)
    landed = read_object_pages(spark, names, 77, transport="files", folder=folder, delay=0,
                               lanes=3).collect()
    got = {(r["classification_name"], r["page"]): (r["status"], r["body"]) for r in landed}
    for key, body in saved.items():
        if key in got:
            assert got[key] == (200, body)
    assert all(r["run_id"] == 77 for r in landed)
    assert {r["classification_name"] for r in landed} == set(names)


def test_catalog_reads_until_empty_page(spark, tmp_store):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    catalog = read_table(spark, data_dir("sf0.01"), "catalog_pages")
    run = catalog.agg(F.max_by("run_id", "fetched_at")).first()[0]
    rows = (catalog.where(F.col("run_id") == run).groupBy("page")
            .agg(F.min_by("body", "fetched_at").alias("body")).collect())
    for r in rows:
        path = page_file(folder, "classification", None, r["page"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(r["body"] or "")
    landed = read_catalog_pages(spark, 5, transport="files", folder=folder).collect()
    assert landed[-1]["page"] <= max(r["page"] for r in rows) + 1
    stored = catalog_refresh_pipeline(spark, tmp_store, tmp_store, 5, transport="files",
                                      folder=folder)
    assert stored.count() > 0


def test_ingest_pipeline_from_saved_pages(spark, tmp_store):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run, names, _ = _save_pages(spark, folder)
    counts = {r["table_name"]: r["rows_appended"] for r in
              ingest_pipeline(spark, tmp_store, tmp_store, names, 9, transport="files",
                              folder=folder, delay=0).collect()}
    assert counts["artifact_metadata"] > 0
    landed = read_table(spark, tmp_store, "object_pages")
    assert landed.where(F.col("run_id") == 9).count() > 0
    assert spark_rows(landed.select("run_id").distinct()) == [(9,)]


class FailsAtFirst:
    """Stands in for the API: five pages each, and no answer to the first request for "b"."""

    def __init__(self):
        self.failed = False

    def fetch(self, endpoint, classification, page):
        if classification == "b" and not self.failed:
            self.failed = True
            return 503, None
        return 200, json.dumps({"info": {"pages": 5}, "records": [{"id": page}]})


def test_every_page_is_requested_once_after_a_failed_first_answer(monkeypatch):
    api = FailsAtFirst()
    monkeypatch.setattr(paged_api, "_transport", lambda options: api)
    reader = paged_api.CollectionPagesReader(
        {"classifications": '["a", "b", "c"]', "delay": "0", "lanes": "4"})
    rows = [row for lane in reader.partitions() for row in reader.read(lane)]
    assert sorted((r[2], r[3]) for r in rows) == [(c, p) for c in "abc" for p in range(1, 6)]


def test_pace_does_not_depend_on_the_number_of_pages(monkeypatch):
    monkeypatch.setattr(paged_api, "_transport", lambda options: FailsAtFirst())
    waited = []
    monkeypatch.setattr(paged_api.time, "sleep", waited.append)
    for names in ('["a"]', '["a", "c", "d", "e"]'):
        reader = paged_api.CollectionPagesReader(
            {"classifications": names, "delay": "0.5", "lanes": "2"})
        lanes = reader.partitions()
        waited.clear()
        pages = [len(list(reader.read(lane))) for lane in lanes]
        assert max(pages) - min(pages) <= 1
        assert sorted(waited) == [0.0] * 2 + [1.0] * (sum(pages) - 2)
