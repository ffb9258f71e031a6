"""Changes from fetch to fetch, and stored tables brought in step with the source."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, norm_rows
from vitrine.plans import ingest as IN
from vitrine.plans import reports as RP
from vitrine.sources.split_store import ID_COLUMN, SplitStore
from vitrine.sources.tables import OBJECT_PAGES_SCHEMA, read_table


def landed(spark, responses):
    """Landing rows from (run, name, page, total pages, records), an hour apart."""
    start = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(run, 0, name, page, 200, start + dt.timedelta(hours=h),
          json.dumps({"info": {"pages": total}, "records": records}))
         for h, (run, name, page, total, records) in enumerate(responses)], OBJECT_PAGES_SCHEMA)


def test_each_fetch_is_compared_with_the_complete_one_before(spark, tmp_store):
    red, blue = {"color": "#f00", "percent": 0.5}, {"color": "#00f", "percent": None}
    landed(spark, [
        (5, "Coins", 1, 1, [{"id": 1, "title": "a", "colors": [red, blue]}, {"id": 2},
                            {"id": 1, "title": "later copy"}]),
        (6, "Coins", 1, 2, [{"id": 9}]),    # its second page never landed
        (3, "Coins", 1, 1, [{"id": 1, "title": "a", "colors": [blue, red], "lastupdate": "2025"},
                            {"id": 3, "rank": 1}, {"id": 0}]),
        (4, "Coins", 1, 1, [{"id": 1, "title": "A", "colors": [red, red, blue]},
                            {"id": 3, "rank": 2}]),
    ]).write.parquet(f"{tmp_store}/object_pages.parquet")
    got = {(r.run_id, r.previous_run_id, r.id): (r.change, r.fields)
           for r in RP.changes_between_fetches(spark, tmp_store).collect()}
    assert got == {(5, None, 1): ("added", []), (5, None, 2): ("added", []),
                   (3, 5, 2): ("removed", []), (3, 5, 3): ("added", []),
                   (4, 3, 1): ("revised", ["colors", "title"]), (4, 3, 3): ("revised", ["mediarank"])}


def test_added_less_removed_is_what_the_last_fetch_holds(spark):
    changes = RP.changes_between_fetches(spark, data_dir("sf0.01")).collect()
    kept = Counter((r.run_id, r.class_idx) for r in
                   RP.first_record_per_fetch(spark, data_dir("sf0.01")).collect())
    fetches = {(r.run_id, r.class_idx): (r.previous_run_id, r.previous_class_idx) for r in changes}
    net = Counter()
    for r in changes:
        net[r.run_id, r.class_idx] += {"added": 1, "removed": -1, "revised": 0}[r.change]
    assert fetches
    for fetch, before in fetches.items():
        assert net[fetch] == kept[fetch] - kept[before]


def rows_by_id(spark, store):
    """Per id the rows of each table, repeats counted."""
    out = {}
    for i, (name, key) in enumerate(ID_COLUMN.items()):
        for row in store.read(spark, name).withColumn("_id", F.col(key)).collect():
            out.setdefault(row["_id"], [Counter(), Counter(), Counter()])[i][tuple(row)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_sync_equals_an_upsert_and_a_removal(spark, tmp_store, folder):
    pages = read_table(spark, data_dir(folder), "object_pages")
    one, two = SplitStore(f"{tmp_store}/one", parts=3), SplitStore(f"{tmp_store}/two", parts=3)
    for store in (one, two):
        for name in ID_COLUMN:
            store.append(name, read_table(spark, data_dir(folder), name))
    before = rows_by_id(spark, one)
    changes = IN.sync_stored_tables(spark, pages, one).collect()
    IN.upsert_stored_objects(spark, pages, two)
    IN.remove_withdrawn_objects(spark, pages, two)
    after = rows_by_id(spark, one)
    assert after == rows_by_id(spark, two)
    none = [Counter(), Counter(), Counter()]
    assert norm_rows(map(tuple, changes)) == norm_rows(
        (i, "added" if i not in before else "changed" if i in after else "removed",
         *[c.total() for c in after.get(i, none)])
        for i in before.keys() | after.keys() if before.get(i) != after.get(i))
    state = one._state(spark)
    assert IN.sync_stored_tables(spark, pages, one).count() == 0
    assert one._state(spark) == state
