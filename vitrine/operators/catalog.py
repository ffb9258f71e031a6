"""The classification catalog: parse a catalog run and pick what to ingest.

The catalog endpoint is read page by page until the first page without
records; status and ``info`` are not consulted.  A run is a handful of pages,
so this is light work, but it is written the same way as the object pages:
aggregates and an anti-join, never a collect to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.json import (
    is_json_object,
    iso_instant,
    json_bigint,
    json_string,
    last_repeated_key_counts,
    parse_json_text,
)
from vitrine.operators.pages import body_is_object, records_array

# Classifications with at least this many objects are worth ingesting.
LARGE_CLASSIFICATION_MIN_COUNT = 2500

CATALOG_COLUMNS = ("page", "pos", "name", "objectcount", "id", "classificationid",
                   "lastupdate")


def current_catalog_run(catalog_pages: DataFrame) -> DataFrame:
    """One row: the run_id whose latest fetched_at is greatest."""
    return (catalog_pages.groupBy("run_id").agg(F.max("fetched_at").alias("_last"))
            .agg(F.max_by("run_id", "_last").alias("run_id")))


def _run_pages(catalog_pages: DataFrame, run_id: int | None) -> DataFrame:
    if run_id is not None:
        return catalog_pages.where(F.col("run_id") == F.lit(run_id))
    return catalog_pages.join(F.broadcast(current_catalog_run(catalog_pages)), "run_id")


def parse_catalog_pages(catalog_pages: DataFrame, run_id: int | None = None,
                        keep_record: bool = False) -> DataFrame:
    """Typed classification records of one catalog run, read in page order.

    Pages 1, 2, ... are read until the first page that is missing, has a null
    or non-object body, or whose records are absent, not a list or empty.
    With ``keep_record`` the whole record is kept as a VARIANT column
    ``record`` so fields beyond the typed ones pass through.
    """
    pages = last_repeated_key_counts(_run_pages(catalog_pages, run_id))
    doc = parse_json_text(F.col("body"))
    checked = pages.select("run_id", "page", "fetched_at", "body", doc.alias("_doc"))
    checked = checked.select(
        "run_id", "page", "fetched_at", "_doc",
        (body_is_object(F.col("body"), F.col("_doc"))
         & F.coalesce(F.size(records_array(F.col("_doc"))) > 0, F.lit(False)))
        .alias("_good"))
    # One response per page: the earliest landed.
    chosen = (checked.groupBy("run_id", "page")
              .agg(F.min_by(F.struct("_good", "_doc"), "fetched_at").alias("_c"))
              .select("run_id", "page", F.col("_c._good").alias("good"),
                      F.col("_c._doc").alias("doc")))
    landed = chosen.where(F.col("page") >= 1).select("run_id", "page")
    candidates = (landed.select("run_id", (F.col("page") + 1).alias("page"))
                  .unionByName(chosen.select("run_id").distinct().withColumn("page", F.lit(1))))
    first_missing = (candidates.join(landed, ["run_id", "page"], "left_anti")
                     .groupBy("run_id").agg(F.min("page").alias("first_missing")))
    first_bad = (chosen.where(~F.col("good") & (F.col("page") >= 1))
                 .groupBy("run_id").agg(F.min("page").alias("first_bad")))
    cutoff = (first_missing.join(first_bad, "run_id", "left")
              .select("run_id", F.least("first_missing", "first_bad").alias("cutoff")))
    read = (chosen.join(cutoff, "run_id")
            .where(F.col("good") & (F.col("page") >= 1) & (F.col("page") < F.col("cutoff"))))
    recs = (read.select("page", F.posexplode(records_array(F.col("doc"))).alias("pos", "rec"))
            .where(is_json_object(F.col("rec"))))
    rec = F.col("rec")
    cols = [F.col("page").cast("int").alias("page"), F.col("pos").cast("int").alias("pos"),
            json_string(rec, "$.name").alias("name"),
            json_bigint(rec, "$.objectcount").alias("objectcount"),
            json_bigint(rec, "$.id").alias("id"),
            json_bigint(rec, "$.classificationid").alias("classificationid"),
            iso_instant(json_string(rec, "$.lastupdate")).alias("lastupdate")]
    if keep_record:
        cols.append(rec.alias("record"))
    return recs.select(*cols)


def large_classifications(catalog_records: DataFrame,
                          min_count: int = LARGE_CLASSIFICATION_MIN_COUNT) -> DataFrame:
    """Catalog records with at least ``min_count`` objects (inclusive)."""
    return (catalog_records.where(F.col("objectcount") >= F.lit(min_count))
            .select("name", "objectcount", "id"))


def classification_choices(large: DataFrame) -> DataFrame:
    """Distinct non-null names a user can choose to ingest; exact comparison."""
    return large.where(F.col("name").isNotNull()).select("name").distinct()


def catalog_vs_fetched_counts(catalog_records: DataFrame, kept: DataFrame,
                              requested: DataFrame) -> DataFrame:
    """Catalog object count against distinct fetched ids, per classification name.

    ``kept`` is the output of keep-first per fetch (needs classification_name, id);
    ``requested`` has the classification_name of every landed page, so a name whose
    fetches kept no record still has a row.
    """
    catalog = (catalog_records.where(F.col("name").isNotNull())
               .groupBy("name").agg(F.max("objectcount").alias("objectcount")))
    fetched = (kept.select("classification_name", "id")
               .union(requested.distinct().select("classification_name", F.lit(None)))
               .where(F.col("classification_name").isNotNull())
               .groupBy(F.col("classification_name").alias("name"))
               .agg(F.count_distinct("id").alias("fetched_objects")))
    joined = catalog.join(fetched, "name", "full_outer")
    return joined.select(
        "name", "objectcount",
        F.coalesce("fetched_objects", F.lit(0)).cast("bigint").alias("fetched_objects"),
        F.when(F.col("objectcount").isNotNull() & (F.col("objectcount") != 0),
               F.coalesce("fetched_objects", F.lit(0)) / F.col("objectcount"))
        .alias("coverage"))


def stored_classification_coverage(catalog_records: DataFrame, meta: DataFrame) -> DataFrame:
    """Catalog object count against distinct stored ids, per classification name.

    Stored objects are matched by their own ``classification`` field, exactly.
    Shows how much of each classification the stored tables hold.
    """
    catalog = (catalog_records.where(F.col("name").isNotNull())
               .groupBy("name").agg(F.max("objectcount").alias("objectcount")))
    stored = (meta.where(F.col("classification").isNotNull())
              .groupBy(F.col("classification").alias("name"))
              .agg(F.count_distinct("id").alias("stored_objects")))
    joined = catalog.join(stored, "name", "full_outer")
    return joined.select(
        "name", "objectcount",
        F.coalesce("stored_objects", F.lit(0)).cast("bigint").alias("stored_objects"),
        F.when(F.col("objectcount").isNotNull() & (F.col("objectcount") != 0),
               F.coalesce("stored_objects", F.lit(0)) / F.col("objectcount"))
        .alias("coverage"))
