"""Refresh the stored classification catalog from a landed catalog run.

Both catalog tables are replaced, never appended: after a refresh they hold
exactly the chosen run's records.  Fields beyond the typed ones pass through
in ``fields``, the record's JSON text, so nothing the API sent is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.catalog import LARGE_CLASSIFICATION_MIN_COUNT, parse_catalog_pages
from vitrine.plans.ingest import materialize
from vitrine.sources.store import as_store

CLASSIFICATION_COLUMNS = ("name", "objectcount", "id", "classificationid", "lastupdate",
                          "is_large")


def refresh_classification_catalog(spark: SparkSession, catalog_pages: DataFrame, target,
                                   run_id: int | None = None,
                                   min_count: int = LARGE_CLASSIFICATION_MIN_COUNT) -> DataFrame:
    """Replace ``classifications`` and ``filtered_classifications`` from one run.

    Returns the stored classification rows (typed columns and ``is_large``).
    """
    store = as_store(target)
    records = parse_catalog_pages(catalog_pages, run_id, keep_record=True)
    rows = records.select(
        "name", "objectcount", "id", "classificationid", "lastupdate",
        F.coalesce(F.col("objectcount") >= F.lit(min_count), F.lit(False)).alias("is_large"),
        F.to_json(F.col("record")).alias("fields"))
    rows = materialize(rows)
    store.overwrite("classifications", rows)
    store.overwrite("filtered_classifications", rows.where(F.col("is_large")))
    return rows.select(*CLASSIFICATION_COLUMNS)
