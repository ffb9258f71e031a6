"""Streaming jobs: landed files arrive in two parts with a restart in between."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck, spark_rows
from vitrine.operators.records import usable_records
from vitrine.operators.versions import latest_object_versions
from vitrine.plans.ingest import ingest_all_classifications
from vitrine.sources.store import ParquetStore
from vitrine.sources.tables import ARTIFACT_TABLES, OBJECT_PAGES_SCHEMA, read_table
from vitrine.streaming.status_by_hour import STATUS_BY_HOUR_SQL, run_status_by_hour


@pytest.fixture(scope="module")
def landed_parts(spark):
    """The odd landing table split into files in a scrambled order, in two parts."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(root, "staged")
    (read_table(spark, data_dir("odd"), "object_pages")
     .repartitionByRange(6, F.xxhash64("page", "class_idx", "fetched_at"))
     .write.parquet(staged))
    files = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
    return files[:3], files[3:]


def _arrive(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, source)


def test_status_by_hour_survives_restart(spark, landed_parts):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(root, "landed")
    first, rest = landed_parts
    _arrive(first, source)
    run_status_by_hour(spark, source, f"{root}/ck", f"{root}/out", max_files_per_trigger=1)
    _arrive(rest, source)
    result = run_status_by_hour(spark, source, f"{root}/ck", f"{root}/out",
                                max_files_per_trigger=1)
    assert_same_rows(result, duck(data_dir("odd")), STATUS_BY_HOUR_SQL)


def _assert_equals_batch_ingest(spark, job, pages):
    """The tables of a streaming job hold what the batch job loads from ``pages``."""
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    expected = ingest_all_classifications(spark, pages, store)
    assert spark_rows(job.totals(spark)) == spark_rows(expected)
    for name in ARTIFACT_TABLES:
        assert spark_rows(job.read(spark, name)) == spark_rows(ParquetStore(store).read(spark, name))


def _page(spark, number, status, minute, ids, pages):
    """A made-up response of one fetch."""
    body = json.dumps({"info": {"pages": pages}, "records": [
        {"id": i, "title": f"t{i}", "colors": [{"hue": "Grey"}]} for i in ids]})
    at = dt.datetime(2025, 1, 1, 10, minute, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(1, 1, "Coins", number, status, at, body)], OBJECT_PAGES_SCHEMA)
