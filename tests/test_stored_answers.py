"""The questions over the stored tables, with answers worked out by hand."""

from __future__ import annotations

import pytest

from vitrine.operators import analytics as A
from vitrine.operators.integrity import stored_duplicate_ids
from vitrine.plans.named import list_named_queries, run_named_query
from vitrine.sources.store import ParquetStore
from vitrine.sources.tables import COLOR_SCHEMA, MEDIA_SCHEMA, METADATA_SCHEMA

META = [
    (1, "Bowl", "Byzantine", "Archaic Period", "11th century", "Clay", "", "old", "Ancient",
     "Vessels", 1990, "Gift"),
    (2, "Ring", "Greek", None, "11th century", "Gold", None, None, "Ancient", "Coins", 2000, "Gift"),
    (3, "Seal", "Byzantine", None, None, "Clay", None, "", "Modern", "Seals", None, "Gift"),
    (3, "Seal", "Byzantine", None, None, "Clay", None, "", "Modern", "Seals", None, "Gift"),
]
MEDIA = [(1, 2, 3, 1, 10, 1500, 1600), (2, 1, 0, 2, 30, 1400, 1650), (3, 0, 1, 1, None, -100, 50)]
COLORS = [(1, "#111111", "#a", "Grey", 0.5, "#b"), (2, "#222222", "#a", "Grey", 0.3, "#b"),
          (2, "#111111", "#a", "Red", 0.1, "#b"), (3, "#111111", "#a", None, None, "#b")]

META_2, MEDIA_2 = [META[1]], [MEDIA[1]]


@pytest.fixture(scope="module")
def stored(spark):
    return {"meta": spark.createDataFrame(META, METADATA_SCHEMA),
            "media": spark.createDataFrame(MEDIA, MEDIA_SCHEMA),
            "colors": spark.createDataFrame(COLORS, COLOR_SCHEMA)}


ANSWERS = [
    (A.century_culture_objects, ["meta"], [META[0]]),
    (A.distinct_cultures, ["meta"], [("Byzantine",), ("Greek",)]),
    (A.period_objects, ["meta"], [META[0]]),
    (A.objects_per_department, ["meta"], [("Ancient", 2), ("Modern", 2)]),
    (A.multi_image_objects, ["media"], [MEDIA[0]]),
    (A.average_media_rank, ["media"], [(20.0,)]),
    (A.more_colors_than_media, ["media"], [MEDIA[1]]),
    (A.created_within_years, ["media"], [MEDIA[0]]),
    (A.count_without_media, ["media"], [(1,)]),
    (A.distinct_hues, ["colors"], [("Grey",), ("Red",), (None,)]),
    (A.coverage_by_hue, ["colors"], [("Grey", 0.4), ("Red", 0.1), (None, None)]),
    (A.count_color_entries, ["colors"], [(4,)]),
    (A.culture_titles_hues, ["meta", "colors"], [("Bowl", "Grey"), ("Seal", None), ("Seal", None)]),
    (A.titles_with_hues, ["meta", "colors"],
     [("Bowl", "Grey"), ("Ring", "Grey"), ("Ring", "Red"), ("Seal", None), ("Seal", None)]),
    (A.ranks_with_known_period, ["meta", "media"], [("Bowl", "Byzantine", 10)]),
    (A.media_by_classification, ["meta", "media"],
     [("Coins", 1, 0.0), ("Seals", 2, 1.0), ("Vessels", 1, 3.0)]),
    (A.missing_descriptions, ["meta"],
     [(2, "Ring", "Greek", "Coins"), *[(3, "Seal", "Byzantine", "Seals")] * 2]),
]

ORDERED = [
    (A.titles_by_accession_year, ["meta"],
     [("Ring", 2000), ("Bowl", 1990), ("Seal", None), ("Seal", None)]),
    (A.top_colors, ["colors"], [("#111111", 3), ("#222222", 1)]),
    (A.most_frequent_hue, ["colors"], [("Grey", 2)]),
    (A.top_ranked_grey_entries, ["meta", "media", "colors"],
     [("Ring", 30, "Grey"), ("Bowl", 10, "Grey")]),
    (A.top_mediums, ["meta"], [("Clay", 3), ("Gold", 1)]),
    (A.accession_year_by_classification, ["meta"],
     [("Coins", 2000.0), ("Vessels", 1990.0), ("Seals", None)]),
    (A.longest_date_spans, ["media"],
     [(2, 1400, 1650, 250), (3, -100, 50, 150), (1, 1500, 1600, 100)]),
    (A.top_departments, ["meta"], [("Ancient", 2), ("Modern", 2)]),
]


def name(case):
    return getattr(case, "__name__", "")


@pytest.mark.parametrize("question,tables,answer", ANSWERS, ids=name)
def test_answers(stored, question, tables, answer):
    rows = question(*[stored[t] for t in tables]).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, answer))


@pytest.mark.parametrize("question,tables,answer", ORDERED, ids=name)
def test_ordered_answers(stored, question, tables, answer):
    assert [tuple(r) for r in question(*[stored[t] for t in tables]).collect()] == answer


def test_named_queries_need_their_parameters(spark, stored, tmp_store):
    store = ParquetStore(tmp_store)
    for table, rows in (("artifact_metadata", "meta"), ("artifact_media", "media"),
                        ("artifact_colors", "colors")):
        store.append(table, stored[rows])
    assert len(list_named_queries()) == 26
    assert [tuple(r) for r in run_named_query(spark, tmp_store, "top_departments", k=1).collect()
            ] == [("Ancient", 2)]
    assert run_named_query(spark, tmp_store, "colors_of_object", artifact_id=2).count() == 2
    with pytest.raises(TypeError):
        run_named_query(spark, tmp_store, "colors_of_object")
    with pytest.raises(KeyError):
        run_named_query(spark, tmp_store, "no such query")


def test_one_shared_title_and_hue_spreads_over_tasks(spark):
    many = spark.range(20_000, numPartitions=4)
    meta = many.selectExpr("id", "'Same' AS title", "'Byzantine' AS culture")
    colors = many.selectExpr("id AS objectid", "'Grey' AS hue")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in A.titles_with_hues(meta, colors.hint("merge"))
                 .selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


def test_rows_that_differ_only_in_which_column_is_empty_are_variants(spark):
    def table(schema, rows):
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    meta = table(METADATA_SCHEMA, [{"id": 1, "title": "x"}, {"id": 1, "culture": "x"},
                                   {"id": 2, "title": "x"}, {"id": 2, "title": "x"}, {"id": 3}])
    media = table(MEDIA_SCHEMA, [{"objectid": 4}, {"objectid": 4}])
    assert sorted(tuple(r) for r in stored_duplicate_ids(meta, media).collect()) == [
        ("artifact_media", 4, 2, 1), ("artifact_metadata", 1, 2, 2), ("artifact_metadata", 2, 2, 1)]
