"""Fetch pipelines: land API responses, then refresh or ingest from them.

Landing first and ingesting from the landed rows keeps the two apart: a
failed ingest never re-fetches, and the landed rows record exactly what the
API sent.  The landing tables are appended; the validation rules decide later
which pages count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.catalog import refresh_classification_catalog
from vitrine.plans.ingest import ingest_all_classifications, materialize
from vitrine.sources.paged_api import read_catalog_pages, read_object_pages
from vitrine.sources.store import as_store


def land_object_pages(spark: SparkSession, landing, classifications: list[str], run_id: int,
                      **source_options) -> DataFrame:
    """Fetch every page of the classifications and append them to ``object_pages``.

    The fetched rows are checkpointed once, so the append and the returned
    frame never call the API twice.
    """
    landed = materialize(read_object_pages(spark, classifications, run_id, **source_options))
    as_store(landing).append("object_pages", landed)
    return landed


def land_catalog_pages(spark: SparkSession, landing, run_id: int,
                       **source_options) -> DataFrame:
    """Fetch the classification catalog and append it to ``catalog_pages``."""
    landed = materialize(read_catalog_pages(spark, run_id, **source_options))
    as_store(landing).append("catalog_pages", landed)
    return landed


def catalog_refresh_pipeline(spark: SparkSession, landing, target, run_id: int,
                             **source_options) -> DataFrame:
    """Fetch the catalog and replace the stored classification tables from it."""
    landed = land_catalog_pages(spark, landing, run_id, **source_options)
    return refresh_classification_catalog(spark, landed, target, run_id=run_id)


def ingest_pipeline(spark: SparkSession, landing, target, classifications: list[str],
                    run_id: int, **source_options) -> DataFrame:
    """Fetch the classifications, then append their kept records to the store.

    With one classification this is the single-classification load; with many,
    every classification is stored, each deduplicated within its own fetch.
    """
    landed = land_object_pages(spark, landing, classifications, run_id, **source_options)
    return ingest_all_classifications(spark, landed.where(F.col("run_id") == run_id),
                                      target)
