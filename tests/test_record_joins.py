"""Records of usable pages: which side of the join may be sent to every task."""

from __future__ import annotations

from tests.conftest import data_dir
from vitrine.operators.pages import RESPONSE_KEYS
from vitrine.operators.records import (
    good_response_records,
    records_of_usable_pages,
    usable_records,
)
from vitrine.plans.ingest import latest_version_records
from vitrine.sources.tables import read_table


def test_records_are_never_broadcast(spark):
    """However small the records look beside the pages, they stay spread over the tasks."""
    records = good_response_records(read_table(spark, data_dir("odd"), "object_pages"))
    pages = spark.range(10**9).selectExpr("id AS run_id", "1 AS class_idx", "1 AS page",
                                          "timestamp_seconds(id) AS fetched_at")
    joined = records_of_usable_pages(records, pages.select(*RESPONSE_KEYS))
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().sparkPlan().toString()


def test_records_are_not_merged_into_few_tasks(spark):
    """However small their shuffled bytes, the records stay in the session's number of parts."""
    pages = spark.range(1, 4).selectExpr(
        "id DIV 9 AS run_id", "int(id DIV 9) AS class_idx", "'Prints' AS classification_name",
        "int(id) AS page",
        "200 AS status", "timestamp_seconds(id) AS fetched_at",
        """'{"info": {"pages": 3}, "records": [{"id": 7}, {"id": 8}]}' AS body""")
    assert usable_records(pages).rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions"))


def test_newest_records_parse_the_bodies_once(spark):
    newest = latest_version_records(read_table(spark, data_dir("odd"), "object_pages"))
    assert newest._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 1
