"""The named-query catalog and ad-hoc SQL over the stored tables.

Queries go by the names of their functions in :mod:`vitrine.plans.reports`, whose
docstrings describe them.  ``adhoc_sql`` registers the stored tables as temporary
views under their own names and runs user SQL through Catalyst.
"""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import reports as RP
from vitrine.sources.tables import register_views

NAMED_QUERIES = {query.__name__: query for query in (
    RP.accession_year_by_classification, RP.average_media_rank, RP.century_culture_objects,
    RP.colors_of_object, RP.count_color_entries, RP.count_without_media, RP.coverage_by_hue,
    RP.created_within_years, RP.culture_titles_hues, RP.distinct_cultures, RP.distinct_hues,
    RP.longest_date_spans, RP.media_by_classification, RP.missing_descriptions,
    RP.more_colors_than_media, RP.most_frequent_hue, RP.multi_image_objects,
    RP.objects_per_department, RP.period_objects, RP.ranks_with_known_period,
    RP.titles_by_accession_year, RP.titles_with_hues, RP.top_colors, RP.top_departments,
    RP.top_mediums, RP.top_ranked_grey_entries)}


def list_named_queries() -> dict[str, str]:
    """Every query name with what it answers."""
    return {name: inspect.getdoc(query) or "" for name, query in NAMED_QUERIES.items()}


def takes_artifact_id(name: str) -> bool:
    """Whether the query needs an artifact id bound."""
    return "artifact_id" in inspect.signature(NAMED_QUERIES[name]).parameters


def run_named_query(spark: SparkSession, store: str, name: str, **params) -> DataFrame:
    """Run one named query; missing and unknown parameters raise a TypeError."""
    if name not in NAMED_QUERIES:
        raise KeyError(f"no named query {name!r}")
    query = NAMED_QUERIES[name]
    inspect.signature(query).bind(spark, store, **params)
    return query(spark, store, **params)


def adhoc_sql(spark: SparkSession, store: str, sql: str,
              args: dict | None = None) -> DataFrame:
    """Run SQL text over the stored tables, registered under their names.

    ``args`` binds named parameters (``:name`` markers) without string
    splicing.
    """
    register_views(spark, store)
    return spark.sql(sql, args=args) if args else spark.sql(sql)
