"""Physical plans: no Python UDFs, top-k without a full sort, filters reach the scan."""

from __future__ import annotations

from tests.conftest import data_dir
from vitrine.plans import reports as RP


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark):
    folder = data_dir("sf0.001")
    for fn in (RP.extract_page_records, RP.fetch_stop_report, RP.latest_object_versions,
               RP.titles_with_hues, RP.dominant_hue_per_object, RP.parse_catalog_pages):
        text = plan_text(fn(spark, folder))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_uses_take_ordered(spark):
    folder = data_dir("sf0.001")
    for fn in (RP.top_colors, RP.top_mediums, RP.top_departments, RP.longest_date_spans,
               RP.most_frequent_hue, RP.top_ranked_grey_entries):
        assert "TakeOrderedAndProject" in plan_text(fn(spark, folder))


def test_filters_and_columns_reach_the_scan(spark):
    folder = data_dir("sf0.001")
    text = plan_text(RP.century_culture_objects(spark, folder))
    assert "PushedFilters: [IsNotNull(century), IsNotNull(culture), EqualTo(century,11th century)" in text
    grey = plan_text(RP.top_ranked_grey_entries(spark, folder))
    assert "EqualTo(hue,Grey)" in grey
    hues = plan_text(RP.distinct_hues(spark, folder))
    assert "ReadSchema: struct<hue:string>" in hues


def _without_broadcast(spark):
    """Plans as at scale: no side is small enough to broadcast."""
    old = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                                "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    for k in old:
        spark.conf.set(k, "-1")
    return old


def _restore(spark, old):
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_keep_first_limits_before_the_shuffle(spark):
    old = _without_broadcast(spark)
    try:
        text = plan_text(RP.first_record_per_fetch(spark, data_dir("sf0.001")))
    finally:
        _restore(spark, old)
    final = text.index("row_number(), 1, Final")
    partial = text.index("row_number(), 1, Partial")
    shuffle = text.index("Exchange hashpartitioning(run_id", final)
    # Printed top-down: the final limit, then the shuffle on the id, then the
    # partial limit that runs before it.
    assert final < shuffle < partial


def test_stop_rule_has_no_window_over_a_fetch(spark):
    text = plan_text(RP.select_usable_pages(spark, data_dir("sf0.001")))
    assert "Window" not in text


def test_grouped_counts_aggregate_partially(spark):
    for fn in (RP.objects_per_department, RP.top_colors, RP.stored_duplicate_ids,
               RP.dominant_hue_per_object, RP.latest_object_versions):
        text = plan_text(fn(spark, data_dir("sf0.001")))
        assert "partial_" in text
