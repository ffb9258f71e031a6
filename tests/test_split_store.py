"""Changes of stored objects: only touched parts are written, and all tables switch together."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, norm_rows
from vitrine.plans import ingest as IN
from vitrine.sources.split_store import ID_COLUMN, SplitStore
from vitrine.sources.tables import OBJECT_PAGES_SCHEMA, TABLE_SCHEMAS, read_table


def rows_of(spark, store):
    return {n: norm_rows(map(tuple, store.read(spark, n).collect())) for n in ID_COLUMN}


def fill(spark, store, ids, classification="Coins"):
    for name, key in ID_COLUMN.items():
        schema = TABLE_SCHEMAS[name]
        rows = [tuple(i if f.name == key else classification if f.name == "classification" else None
                      for f in schema) for i in ids]
        store.append(name, spark.createDataFrame(rows, schema))


@pytest.fixture
def store(tmp_store):
    return SplitStore(tmp_store, parts=4)


def test_replacing_one_object_writes_one_part_of_each_table(spark, store):
    fill(spark, store, [*range(1, 40), 7])
    before = rows_of(spark, store)
    folders = {n: set(os.listdir(f"{store.root}/{n}")) for n in ID_COLUMN}
    one = spark.createDataFrame([(7,)], "id long")
    new = spark.createDataFrame([(7, "#fff", None, "White", 0.5, None)],
                                TABLE_SCHEMAS["artifact_colors"])
    store.replace_objects(one, {"artifact_colors": new})
    after = rows_of(spark, store)
    for name in ID_COLUMN:
        added, = set(os.listdir(f"{store.root}/{name}")) - folders[name]
        parts = [p for p in os.listdir(f"{store.root}/{name}/{added}") if p.startswith("part=")]
        assert len(parts) == 1
        assert [r for r in after[name] if r[0] != 7] == [r for r in before[name] if r[0] != 7]
        assert sum(r[0] == 7 for r in after[name]) == (name == "artifact_colors")


def test_a_failed_write_leaves_the_old_tables(spark, store, monkeypatch):
    fill(spark, store, range(1, 20))
    before = rows_of(spark, store)
    write = SplitStore._write

    def failing(self, name, df):
        if name == "artifact_colors":
            raise OSError("disk full")
        return write(self, name, df)

    monkeypatch.setattr(SplitStore, "_write", failing)
    with pytest.raises(OSError):
        store.replace_objects(spark.createDataFrame([(3,)], "id long"), {})
    assert rows_of(spark, store) == before
    monkeypatch.undo()
    store.replace_objects(spark.createDataFrame([(3,)], "id long"), {})
    assert all(sum(r[0] == 3 for r in rows) == 0 for rows in rows_of(spark, store).values())


def test_a_second_change_from_the_same_state_fails(spark, store):
    fill(spark, store, [1, 2])
    change, folders = store._state(spark)
    store.append("artifact_media", store.read(spark, "artifact_media"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store._publish(spark, change, folders)


def landed(spark, responses):
    """Landing rows from (run, class_idx, name, page, total pages, ids), an hour apart."""
    start = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(run, idx, name, page, 200, start + dt.timedelta(hours=h), json.dumps(
            {"info": {} if total is None else {"pages": total}, "records": [{"id": i} for i in ids]}))
         for h, (run, idx, name, page, total, ids) in enumerate(responses)], OBJECT_PAGES_SCHEMA)


def test_only_complete_fetches_withdraw_objects(spark, store):
    fill(spark, store, [1, 2, 3, 4])
    fill(spark, store, [5, 6], "Seals")
    fill(spark, store, [7], "Vessels")
    fill(spark, store, [8], None)
    fill(spark, store, [2])
    fill(spark, store, [4], "Seals")
    pages = landed(spark, [
        (1, 0, "Coins", 1, 1, [2, 3]),        # complete, but a newer one counts
        (2, 0, "Coins", 1, 2, [1]), (2, 0, "Coins", 2, 2, [6, 0, None]),
        (3, 0, "Coins", 1, 3, [9]),           # pages 2 and 3 never landed
        (3, 1, "Seals", 1, None, [9]),        # does not say how many pages there are
        (2, 2, "Vessels", 1, 1, [9])])
    before = rows_of(spark, store)
    gone = IN.remove_withdrawn_objects(spark, pages, store)
    assert norm_rows(map(tuple, gone.collect())) == [(2, 2, 2, 2), (3, 1, 1, 1), (7, 1, 1, 1)]
    after = rows_of(spark, store)
    assert after == {n: [r for r in rows if r[0] not in (2, 3, 7)] for n, rows in before.items()}
    assert IN.remove_withdrawn_objects(spark, pages, store).count() == 0
    assert rows_of(spark, store) == after


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_give_the_same_in_both_kinds_of_store(spark, tmp_store, folder):
    pages = read_table(spark, data_dir(folder), "object_pages")
    split, whole = SplitStore(f"{tmp_store}/split", parts=5), IN.as_store(f"{tmp_store}/whole")
    for store in (split, whole):
        for name in ID_COLUMN:
            store.append(name, read_table(spark, data_dir(folder), name))
    for job in (IN.remove_withdrawn_objects, IN.upsert_stored_objects):
        assert norm_rows(map(tuple, job(spark, pages, split).collect())) == norm_rows(
            map(tuple, job(spark, pages, whole).collect()))
    assert IN.compact_stored_tables(spark, split).collect() == IN.compact_stored_tables(
        spark, whole).collect()
    for name in ID_COLUMN:
        assert split.read(spark, name).agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first() == \
            whole.read(spark, name).agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
