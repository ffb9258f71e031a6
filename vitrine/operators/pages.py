"""Validation of landed API responses and the stop rules of a paged fetch.

A *fetch* is one ``(run_id, class_idx)``: the pages a run requested for one
classification.  Pages were fetched in parallel and landed in any order, some
twice, some late, some broken.  A sequential pager would have read pages
1, 2, 3 ... and stopped at the first missing or bad page, or at the page that
reaches the ``info.pages`` count that page itself reports.  These operators
re-derive, for every fetch, exactly the pages that pager would have used.

Scale notes.  Only small per-response columns are shuffled here: the JSON body
is parsed map-side and dropped before any exchange.  The stop rule is written
with aggregates and an anti-join instead of a window over a whole fetch, so one
huge fetch never lands in a single task: every aggregate is partial (map-side
combined) and every join key includes the page number or is a per-fetch summary
that adaptive execution broadcasts once it has measured it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.json import json_int, last_repeated_key_counts, parse_json_text

RESPONSE_KEYS = ["run_id", "class_idx", "page", "fetched_at"]
FETCH_KEYS = ["run_id", "class_idx"]
PAGE_KEYS = ["run_id", "class_idx", "page"]

# Reasons a landed response is not usable, in the order they are tested.
REASONS = ("status", "no_body", "malformed", "no_records")


def body_is_object(body: Column, parsed: Column) -> Column:
    """The body parsed, and its first non-blank character opens an object.

    Testing the leading character avoids walking a large document just to
    learn its top-level type.
    """
    return parsed.isNotNull() & F.regexp_like(body, F.lit(r"^[ \t\r\n]*\{"))


def records_array(parsed: Column) -> Column:
    """The ``records`` list as ARRAY<VARIANT>; null unless it is a JSON list."""
    return F.try_variant_get(parsed, "$.records", "array<variant>")


def envelope_reason(status: Column, body: Column, is_object: Column,
                    records: Column) -> Column:
    """First failing rule of a response, or null for a good one."""
    return (F.when(status.isNull() | (status != 200), F.lit("status"))
            .when(body.isNull(), F.lit("no_body"))
            .when(~is_object, F.lit("malformed"))
            .when(records.isNull() | (F.size(records) == 0), F.lit("no_records")))


def checked_responses(object_pages: DataFrame) -> DataFrame:
    """Every landed row with its ``body`` and the columns of its verdict."""
    parsed = parse_json_text(F.col("body"))
    records = records_array(F.col("_doc"))
    count = F.size(records)
    return (last_repeated_key_counts(object_pages)
            .select("run_id", "class_idx", "classification_name", "page",
                    "status", "fetched_at", "body", parsed.alias("_doc"))
            .select("run_id", "class_idx", "classification_name", "page",
                    "status", "fetched_at",
                    envelope_reason(F.col("status"), F.col("body"),
                                    body_is_object(F.col("body"), F.col("_doc")),
                                    records).alias("reason"),
                    F.when(count >= 0, count.cast("int")).alias("record_count"),
                    json_int(F.col("_doc"), "$.info.pages").alias("total_pages"),
                    "body"))


def parse_page_envelopes(object_pages: DataFrame) -> DataFrame:
    """One row per distinct landed response with its validation verdict.

    Columns: run_id, class_idx, classification_name, page, status, fetched_at,
    reason (null when good), record_count (length of ``records`` when it is a
    list), total_pages (``info.pages`` when it is a JSON integer).
    Copies of a response (equal run_id, class_idx, page, fetched_at) count once.
    """
    # Dedup after the body is gone: only the small verdict rows are shuffled.
    return checked_responses(object_pages).drop("body").dropDuplicates(RESPONSE_KEYS)


def rejected_responses(object_pages: DataFrame) -> DataFrame:
    """The distinct responses that cannot be used, with reason and body."""
    return (checked_responses(object_pages).where(F.col("reason").isNotNull())
            .select("run_id", "class_idx", "classification_name", "page", "status",
                    "fetched_at", "reason", "body").dropDuplicates(RESPONSE_KEYS))


def earliest_response_per_page(envelopes: DataFrame) -> DataFrame:
    """For each (run_id, class_idx, page >= 1) the response that landed first.

    Pages below 1 are never requested by a pager and are dropped here, once.
    The result has one small row per page; the stop rule reads it twice (the
    pages themselves and the per-fetch cutoffs), so jobs that run it over a
    large landing table checkpoint the verdicts first (see the load jobs).
    """
    cols = ["fetched_at", "classification_name", "status", "reason",
            "record_count", "total_pages"]
    return (envelopes.where(F.col("page") >= 1)
            .groupBy(*PAGE_KEYS)
            .agg(F.min(F.struct(*cols)).alias("_r"))
            .select(*PAGE_KEYS, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def fetch_cutoffs(pages: DataFrame) -> DataFrame:
    """Per fetch, the first page number that is *not* usable.

    ``pages`` holds one chosen response per page.  The cutoff is the least of:
    the first page number that never landed, the first bad page, and one past
    the first good page that reaches its own ``info.pages`` (default 1).
    """
    landed = pages.select(*PAGE_KEYS)
    fetches = pages.select(*FETCH_KEYS).distinct()
    # Candidates for the first gap: page 1 and the successor of each landed page.
    candidates = (landed.select(*FETCH_KEYS, (F.col("page") + 1).alias("page"))
                  .unionByName(fetches.withColumn("page", F.lit(1))))
    first_missing = (candidates.join(landed, PAGE_KEYS, "left_anti")
                     .groupBy(*FETCH_KEYS).agg(F.min("page").alias("first_missing")))
    pages_default = F.coalesce(F.col("total_pages"), F.lit(1))
    stops = (pages
             .groupBy(*FETCH_KEYS)
             .agg(F.min(F.when(F.col("reason").isNotNull(), F.col("page")))
                  .alias("first_bad"),
                  F.min(F.when(F.col("reason").isNull() & (F.col("page") >= pages_default),
                               F.col("page") + 1)).alias("end_after")))
    return (stops.join(first_missing, FETCH_KEYS, "left")
            .select(*FETCH_KEYS, "first_missing", "first_bad", "end_after",
                    F.least("first_missing", "first_bad", "end_after").alias("cutoff")))


def select_usable_pages(envelopes: DataFrame) -> DataFrame:
    """Pages a sequential pager would have used, one row per (fetch, page).

    Columns: run_id, class_idx, classification_name, page, fetched_at,
    record_count, total_pages (``info.pages`` defaulted to 1).
    """
    pages = earliest_response_per_page(envelopes)
    cutoffs = fetch_cutoffs(pages).select(*FETCH_KEYS, "cutoff")
    return (pages.join(cutoffs, FETCH_KEYS)
            .where(F.col("reason").isNull() & (F.col("page") < F.col("cutoff")))
            .select("run_id", "class_idx", "classification_name", "page",
                    "fetched_at", "record_count",
                    F.coalesce(F.col("total_pages"), F.lit(1)).alias("total_pages")))


def fetch_stop_report(envelopes: DataFrame) -> DataFrame:
    """Per fetch: usable page count, where and why it stopped, pages ignored.

    stop_reason is 'last_page' when the last usable page reached its
    ``info.pages`` (stop_page null); otherwise stop_page is the page after the
    last usable one and stop_reason is 'missing' or that page's reason.
    ignored_pages counts distinct landed page numbers above the last usable
    page, the stop page excluded.
    """
    pages = earliest_response_per_page(envelopes)
    names = (envelopes.groupBy(*FETCH_KEYS)
             .agg(F.min("classification_name").alias("classification_name")))
    cutoffs = names.join(fetch_cutoffs(pages), FETCH_KEYS, "left").select(
        *FETCH_KEYS, "classification_name", "end_after",
        F.coalesce("cutoff", F.lit(1)).alias("cutoff"))
    usable = (pages.join(cutoffs.select(*FETCH_KEYS, "cutoff"), FETCH_KEYS)
              .where(F.col("reason").isNull() & (F.col("page") < F.col("cutoff"))))
    per_fetch = cutoffs.join(
        usable.groupBy(*FETCH_KEYS).agg(F.count("*").alias("usable_pages")),
        FETCH_KEYS, "left")
    ended = F.col("end_after").isNotNull() & (F.col("end_after") == F.col("cutoff"))
    stop_info = pages.select(*FETCH_KEYS, F.col("page").alias("stop_page"),
                             F.col("reason").alias("stop_page_reason"))
    report = (per_fetch.withColumn("stop_page", F.when(~ended, F.col("cutoff")))
              .join(stop_info, FETCH_KEYS + ["stop_page"], "left"))
    ignored = (pages.select(*PAGE_KEYS)
               .join(report.select(*FETCH_KEYS, "cutoff", "stop_page"), FETCH_KEYS)
               .where((F.col("page") >= F.col("cutoff"))
                      & (F.col("stop_page").isNull() | (F.col("page") != F.col("stop_page"))))
               .groupBy(*FETCH_KEYS).agg(F.count("*").alias("ignored_pages")))
    return (report.join(ignored, FETCH_KEYS, "left")
            .select("run_id", "class_idx", "classification_name",
                    F.coalesce("usable_pages", F.lit(0)).cast("int").alias("usable_pages"),
                    F.col("stop_page").cast("int").alias("stop_page"),
                    F.when(ended, F.lit("last_page"))
                    .when(F.col("stop_page_reason").isNull(), F.lit("missing"))
                    .otherwise(F.col("stop_page_reason")).alias("stop_reason"),
                    F.coalesce("ignored_pages", F.lit(0)).cast("int").alias("ignored_pages")))


def duplicate_landed_pages(object_pages: DataFrame) -> DataFrame:
    """Responses that landed more than once, with their number of copies."""
    return (object_pages.groupBy(*RESPONSE_KEYS).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


def landing_run_summary(object_pages: DataFrame, envelopes: DataFrame,
                        usable_pages: DataFrame) -> DataFrame:
    """Per run: fetches, landed rows, distinct responses, redelivered copies,
    failed responses, usable pages, and the first and last landing time.

    An operational view of a fetch run: how much was redelivered or failed and
    how much of it the pager rules could use.
    """
    landed = (object_pages.groupBy("run_id")
              .agg(F.count("*").alias("landed_rows"),
                   F.min("fetched_at").alias("first_landed"),
                   F.max("fetched_at").alias("last_landed")))
    distinct = (envelopes.groupBy("run_id")
                .agg(F.count_distinct("class_idx").alias("fetches"),
                     F.count("*").alias("responses"),
                     F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_responses")))
    usable = usable_pages.groupBy("run_id").agg(F.count("*").alias("usable_pages"))
    return (landed.join(distinct, "run_id").join(usable, "run_id", "left")
            .select("run_id", F.col("fetches").cast("bigint").alias("fetches"),
                    "landed_rows", "responses",
                    (F.col("landed_rows") - F.col("responses")).alias("copies"),
                    "bad_responses",
                    F.coalesce("usable_pages", F.lit(0)).cast("bigint").alias("usable_pages"),
                    "first_landed", "last_landed"))
