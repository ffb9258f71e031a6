"""Which stored objects the source no longer lists.

A fetch is complete when its last usable page states how many pages there are and is the
last of them.  Per requested classification the newest complete fetch counts.  A stored
object is withdrawn when none of these fetches lists its id, and every classification it
is stored under has such a fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.pages import FETCH_KEYS, RESPONSE_KEYS


def complete_fetches(envelopes: DataFrame, usable_pages: DataFrame) -> DataFrame:
    """run_id, class_idx, classification_name and last landing time of every complete fetch."""
    stated = envelopes.select(*RESPONSE_KEYS, F.col("total_pages").alias("stated"))
    return (usable_pages.join(stated, RESPONSE_KEYS)
            .groupBy(*FETCH_KEYS, "classification_name")
            .agg(F.max(F.struct("page", "stated")).alias("last"),
                 F.max("fetched_at").alias("fetched_at"))
            .where("last.page >= last.stated").drop("last"))


def newest_complete_fetches(envelopes: DataFrame, usable_pages: DataFrame) -> DataFrame:
    """Per classification_name the run_id and class_idx of its newest complete fetch."""
    return (complete_fetches(envelopes, usable_pages).groupBy("classification_name")
            .agg(F.max(F.struct("fetched_at", *FETCH_KEYS)).alias("newest"))
            .select("classification_name", *[f"newest.{k}" for k in FETCH_KEYS]))


def withdrawn_ids(metadata: DataFrame, fetches: DataFrame, listed: DataFrame) -> DataFrame:
    """The ids of ``metadata`` that are not ``listed`` by the complete ``fetches``."""
    known = fetches.select(F.col("classification_name").alias("classification"),
                           F.lit(True).alias("complete"))
    judged = (metadata.select("id", "classification").distinct().join(known, "classification", "left")
              .groupBy("id").agg(F.bool_and(F.coalesce("complete", F.lit(False))).alias("judged")))
    return judged.where("judged").join(listed, "id", "left_anti").select("id")
