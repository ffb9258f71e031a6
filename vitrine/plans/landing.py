"""Parse the landing table once into typed tables, then work from those.

Parsing JSON bodies is the most expensive step of every landing job, and the
stop rule needs the per-response verdicts more than once.  For large landing
tables, run :func:`parse_landing` once: it writes

* ``page_verdicts`` -- one row per distinct response (run, classification,
  page, status, landing time, reason, record count, info.pages), and
* ``page_records``  -- one typed row per record of every status-200 response,
  with its arrival position and typed colour entries,

both partitioned by run so later jobs can prune runs.  :func:`parsed_landing`
reads them back; every operator that takes verdicts or records accepts them
unchanged, and the JSON is never parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.pages import (
    parse_page_envelopes,
    rejected_responses,
    select_usable_pages,
)
from vitrine.operators.records import good_response_records, records_of_usable_pages
from vitrine.operators.rejects import unused_entries, unused_responses
from vitrine.sources.store import as_store


def quarantine_rejected(object_pages: DataFrame, target) -> DataFrame:
    """Set unusable responses aside and return the verdict of every response.

    ``quarantined_pages`` in the target holds each rejected response once, with the
    reason and its body, for someone to look at or to request again.  The table is
    replaced.  Verdicts without a reason are those to extract records from.
    """
    as_store(target).overwrite("quarantined_pages", rejected_responses(object_pages))
    return parse_page_envelopes(object_pages)


def quarantine_rejected_input(object_pages: DataFrame, target) -> DataFrame:
    """Keep every response and record that a load leaves out in ``quarantined_input``.

    The table is replaced and returned.  Each row has the reason and the content as it
    came, so losses can be looked at and replayed.
    """
    verdicts = parse_page_envelopes(object_pages)
    usable = select_usable_pages(verdicts)
    store = as_store(target)
    store.overwrite("quarantined_input", unused_responses(object_pages, verdicts, usable)
                    .unionByName(unused_entries(object_pages, usable)))
    return store.read(object_pages.sparkSession, "quarantined_input")


def parse_landing(spark: SparkSession, object_pages: DataFrame, target) -> DataFrame:
    """Write ``page_verdicts`` and ``page_records`` for the given landed rows.

    Both tables are replaced.  Returns the number of rows written per table.
    """
    root = as_store(target).root
    verdicts = parse_page_envelopes(object_pages)
    (verdicts.write.mode("overwrite").partitionBy("run_id")
     .parquet(f"{root}/page_verdicts.parquet"))
    records = good_response_records(object_pages)
    (records.write.mode("overwrite").partitionBy("run_id")
     .parquet(f"{root}/page_records.parquet"))
    written = [("page_verdicts", spark.read.parquet(f"{root}/page_verdicts.parquet").count()),
               ("page_records", spark.read.parquet(f"{root}/page_records.parquet").count())]
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def parsed_landing(spark: SparkSession, target) -> tuple[DataFrame, DataFrame]:
    """The stored verdicts and records, as written by :func:`parse_landing`."""
    root = as_store(target).root
    run_id = F.col("run_id").cast("bigint")  # partition values are read back untyped
    return (spark.read.parquet(f"{root}/page_verdicts.parquet").withColumn("run_id", run_id),
            spark.read.parquet(f"{root}/page_records.parquet").withColumn("run_id", run_id))


def usable_records_from_parsed(spark: SparkSession, target,
                               drop_copies: bool = True) -> DataFrame:
    """Records of the usable pages, computed from the parsed tables alone."""
    verdicts, records = parsed_landing(spark, target)
    return records_of_usable_pages(records, select_usable_pages(verdicts), drop_copies)
