"""Everything fetched that a load leaves out, with the reason and the raw content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.json import (
    is_json_object,
    json_bigint,
    last_repeated_key_counts,
    parse_json_text,
)
from vitrine.operators.pages import PAGE_KEYS, RESPONSE_KEYS, records_array
from vitrine.operators.records import RECORD_KEYS, keep_first_per_fetch, valid_id

COLUMNS = ("run_id", "class_idx", "classification_name", "page", "fetched_at", "pos", "reason",
           "content")


def unused_responses(object_pages: DataFrame, envelopes: DataFrame, usable_pages: DataFrame) -> DataFrame:
    """The distinct responses that no load reads, whole.

    Good ones are ``superseded`` by an earlier response of their page, or came ``after_stop``,
    when their fetch had ended.
    """
    earliest = envelopes.groupBy(*PAGE_KEYS).agg(F.min("fetched_at").alias("earliest"))
    reasons = (envelopes.join(usable_pages, RESPONSE_KEYS, "left_anti").join(earliest, PAGE_KEYS)
               .select(*RESPONSE_KEYS, F.coalesce(
                   "reason", F.when(F.col("fetched_at") > F.col("earliest"), "superseded")
                   .otherwise("after_stop")).alias("reason")))
    return (object_pages.join(reasons, RESPONSE_KEYS).dropDuplicates(RESPONSE_KEYS)
            .withColumns({"pos": F.lit(None).cast("int"), "content": F.col("body")}).select(*COLUMNS))


def unused_entries(object_pages: DataFrame, usable_pages: DataFrame) -> DataFrame:
    """The entries of the usable pages' record lists that are not kept, each as JSON text."""
    read = object_pages.join(usable_pages.select(*RESPONSE_KEYS), RESPONSE_KEYS)
    entries = (last_repeated_key_counts(read)
               .select(*RESPONSE_KEYS, "classification_name",
                       F.posexplode(records_array(parse_json_text(F.col("body")))).alias("pos", "entry"))
               .withColumn("id", F.when(is_json_object(F.col("entry")),
                                        json_bigint(F.col("entry"), "$.id"))))
    kept = keep_first_per_fetch(entries.select(*RECORD_KEYS, "id")).select(*RECORD_KEYS)
    reason = (F.when(~is_json_object(F.col("entry")), "not_object")
              .when(valid_id(F.col("id")), "duplicate").otherwise("invalid_id"))
    return (entries.join(kept, RECORD_KEYS, "left_anti")
            .withColumns({"reason": reason, "content": F.to_json("entry")}).select(*COLUMNS)
            .dropDuplicates([*RESPONSE_KEYS, "pos"]))
