"""Append, skip-existing, merge, compaction and catalog refresh on scratch stores."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import records as R
from vitrine.plans import catalog as CP
from vitrine.plans import ingest as IN
from vitrine.sources.store import JdbcStore, ParquetStore
from vitrine.sources.tables import ARTIFACT_TABLES, TABLE_SCHEMAS, read_table


def _pages(spark, folder="sf0.01"):
    return read_table(spark, data_dir(folder), "object_pages")


def _counts(df):
    return {r["table_name"]: r["rows_appended"] for r in df.collect()}


def _copy_stored(spark, folder, store):
    for name in ARTIFACT_TABLES:
        read_table(spark, data_dir(folder), name).write.parquet(f"{store}/{name}.parquet")


def test_ingest_all_appends_staged_rows_and_twice_on_rerun(spark, tmp_store):
    pages = _pages(spark)
    kept = R.keep_first_per_fetch(R.usable_records(pages))
    want = {"artifact_metadata": R.stage_metadata(kept).count(),
            "artifact_media": R.stage_media(kept).count(),
            "artifact_colors": R.stage_colors(kept).count()}
    assert _counts(IN.ingest_all_classifications(spark, pages, tmp_store)) == want
    IN.ingest_all_classifications(spark, pages, tmp_store)
    store = ParquetStore(tmp_store)
    for name, n in want.items():
        assert store.read(spark, name).count() == 2 * n


def test_ingest_one_of_missing_fetch_writes_nothing(spark, tmp_store):
    out = _counts(IN.ingest_one_classification(spark, _pages(spark), tmp_store, -1,
                                               "No Such Classification"))
    assert out == {t: 0 for t in ARTIFACT_TABLES}
    assert not os.listdir(tmp_store)


def test_ingest_one_matches_its_fetch(spark, tmp_store):
    pages = _pages(spark)
    row = pages.groupBy("run_id", "classification_name").count().orderBy(F.desc("count")).first()
    out = _counts(IN.ingest_one_classification(spark, pages, tmp_store, row["run_id"],
                                               row["classification_name"]))
    kept = R.keep_first_per_fetch(R.usable_records(pages)).where(
        (F.col("run_id") == row["run_id"])
        & (F.col("classification_name") == row["classification_name"]))
    assert out["artifact_metadata"] == kept.count()
    stored = read_table(spark, tmp_store, "artifact_metadata")
    assert sorted(stored.columns) == sorted(R.stage_metadata(kept).columns)


def test_skip_existing_is_idempotent_and_completes_partial_loads(spark, tmp_store):
    pages = _pages(spark)
    _copy_stored(spark, "sf0.01", tmp_store)
    first = _counts(IN.ingest_skip_existing(spark, pages, tmp_store))
    assert first["artifact_metadata"] > 0
    second = _counts(IN.ingest_skip_existing(spark, pages, tmp_store))
    assert second == {t: 0 for t in ARTIFACT_TABLES}
    # A load that stopped after the metadata table is finished by a rerun.
    fresh = os.path.join(tmp_store, "partial")
    os.makedirs(fresh)
    batch = IN.first_per_id(R.keep_first_per_fetch(R.usable_records(pages)))
    R.stage_metadata(batch).write.parquet(f"{fresh}/artifact_metadata.parquet")
    rerun = _counts(IN.ingest_skip_existing(spark, pages, fresh))
    assert rerun["artifact_metadata"] == 0
    assert rerun["artifact_media"] == batch.count()
    assert rerun["artifact_colors"] == R.stage_colors(batch).count()


def test_upsert_replaces_ids_and_is_stable_on_rerun(spark, tmp_store):
    pages = _pages(spark, "odd")
    _copy_stored(spark, "odd", tmp_store)
    store = ParquetStore(tmp_store)
    before_other = (store.read(spark, "artifact_metadata")
                    .join(IN.latest_version_records(pages).select("id"), "id", "left_anti")
                    .count())
    IN.upsert_stored_objects(spark, pages, tmp_store)
    batch = IN.latest_version_records(pages)
    meta = store.read(spark, "artifact_metadata")
    per_id = meta.join(batch.select("id"), "id", "left_semi").groupBy("id").count()
    assert per_id.where("count <> 1").count() == 0
    assert per_id.count() == batch.select("id").distinct().count()
    assert meta.join(batch.select("id"), "id", "left_anti").count() == before_other
    media = store.read(spark, "artifact_media")
    assert (media.join(batch.select(F.col("id").alias("objectid")), "objectid", "left_semi")
            .groupBy("objectid").count().where("count <> 1").count()) == 0
    snapshot = {t: store.read(spark, t).count() for t in ARTIFACT_TABLES}
    again = IN.upsert_stored_objects(spark, pages, tmp_store).collect()
    for r in again:
        assert r["rows_removed"] == r["rows_inserted"]
        assert r["rows_after"] == snapshot[r["table_name"]]


def test_compaction_undoes_repeated_loads_only(spark, tmp_store):
    meta, media, colors = (TABLE_SCHEMAS[t] for t in ARTIFACT_TABLES)
    store = ParquetStore(tmp_store)

    def row(i, title):
        return (i, title, *[None] * 10)

    # 1 was loaded twice and repeats an entry; 2 once, repeating one; 3 has two versions.
    grey, red = ("#1", "#2", "Grey", 0.5, "#3"), ("#4", "#5", "Red", 0.1, "#6")
    store.append("artifact_metadata", spark.createDataFrame(
        [row(1, "a"), row(1, "a"), row(2, "b"), row(3, "old"), row(3, "new")], meta))
    store.append("artifact_media", spark.createDataFrame(
        [(i, 1, 1, 1, 1, 1, 1) for i in (1, 1, 2, 3, 3)], media))
    store.append("artifact_colors", spark.createDataFrame(
        [(1, *grey)] * 4 + [(1, *red)] * 2 + [(2, *grey)] * 2 + [(3, *grey)] * 2, colors))
    IN.compact_stored_tables(spark, tmp_store)
    kept = {t: sorted(tuple(r)[:2] for r in store.read(spark, t).collect())
            for t in ARTIFACT_TABLES}
    assert kept["artifact_metadata"] == [(1, "a"), (2, "b"), (3, "new"), (3, "old")]
    assert [i for i, _ in kept["artifact_media"]] == [1, 2, 3, 3]
    assert kept["artifact_colors"] == [(1, "#1"), (1, "#1"), (1, "#4"), (2, "#1"), (2, "#1"),
                                       (3, "#1"), (3, "#1")]


def test_catalog_refresh_replaces_both_tables(spark, tmp_store):
    catalog = read_table(spark, data_dir("sf0.01"), "catalog_pages")
    runs = sorted(r["run_id"] for r in catalog.select("run_id").distinct().collect())
    first = CP.refresh_classification_catalog(spark, catalog, tmp_store, run_id=runs[0])
    first.collect()
    second = CP.refresh_classification_catalog(spark, catalog, tmp_store, run_id=runs[-1])
    n = second.count()
    store = ParquetStore(tmp_store)
    stored = store.read(spark, "classifications")
    assert stored.count() == n
    filtered = store.read(spark, "filtered_classifications")
    assert filtered.count() == second.where("is_large").count()
    assert filtered.where("objectcount < 2500 OR objectcount IS NULL").count() == 0
    # Fields beyond the typed ones pass through in the record JSON.
    assert filtered.where(F.col("fields").isNull()).count() == 0


def test_staged_tables_pair_up(spark):
    from pyspark.sql import functions as F
    kept = R.keep_first_per_fetch(R.usable_records(_pages(spark, "odd")))
    meta_ids = R.stage_metadata(kept).select("id")
    media_ids = R.stage_media(kept).select(F.col("objectid").alias("id"))
    assert sorted(r["id"] for r in meta_ids.collect()) == \
        sorted(r["id"] for r in media_ids.collect())
    colors = R.stage_colors(kept).select(F.col("objectid").alias("id"))
    assert colors.join(meta_ids.distinct(), "id", "left_anti").count() == 0
    assert kept.agg(F.sum("ncolors")).first()[0] == R.stage_colors(kept).count()


def test_unreachable_database_is_an_error_not_an_empty_table(spark, monkeypatch):
    class Unreachable:
        def load(self):
            raise ConnectionError("no route")

    store = JdbcStore("jdbc:none")
    monkeypatch.setattr(store, "_reader", lambda *_: Unreachable())
    with pytest.raises(ConnectionError):
        store.read(spark, "artifact_metadata")


def test_failed_write_reports_the_tables_written_before(spark, tmp_store, monkeypatch):
    append = ParquetStore.append

    def broken(self, name, df):
        if name == "artifact_media":
            raise OSError("disk full")
        append(self, name, df)

    monkeypatch.setattr(ParquetStore, "append", broken)
    with pytest.raises(IN.PartialLoadError) as failed:
        IN.ingest_all_classifications(
            spark, read_table(spark, data_dir("odd"), "object_pages"), tmp_store)
    assert failed.value.table == "artifact_media"
    assert failed.value.written == [
        ("artifact_metadata", ParquetStore(tmp_store).read(spark, "artifact_metadata").count())]
