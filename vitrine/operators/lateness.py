"""Responses that landed long after the page before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.pages import FETCH_KEYS, PAGE_KEYS, RESPONSE_KEYS

#: Pages that are put in order in one task.
BLOCK_PAGES = 1000


def late_responses(object_pages: DataFrame, hours: float = 1, block: int = BLOCK_PAGES) -> DataFrame:
    """Per fetch its responses, the late ones, their pages and the longest delay.

    A response is late when it landed more than ``hours`` after the earliest response of the
    next lower page that landed.  Pages are put in order in blocks, and the first page of a
    block follows the last one of the block before, so a long fetch is no single task.
    """
    responses = object_pages.select(*RESPONSE_KEYS, "classification_name").dropDuplicates(RESPONSE_KEYS)
    pages = (responses.groupBy(*PAGE_KEYS).agg(F.min("fetched_at").alias("landed"))
             .withColumn("block", F.floor(F.col("page") / block)))
    last = Window.partitionBy(*FETCH_KEYS).orderBy("block")
    blocks = (pages.groupBy(*FETCH_KEYS, "block")
              .agg(F.max(F.struct("page", "landed"))["landed"].alias("last"))
              .select(*FETCH_KEYS, "block", F.lag("last").over(last).alias("before")))
    inside = Window.partitionBy(*FETCH_KEYS, "block").orderBy("page")
    previous = (pages.withColumn("previous", F.lag("landed").over(inside))
                .join(blocks, [*FETCH_KEYS, "block"])
                .select(*PAGE_KEYS, F.coalesce("previous", "before").alias("previous")))
    delay = (F.unix_micros("fetched_at") - F.unix_micros("previous")) / 1e6
    late = F.col("delay") > hours * 3600
    return (responses.join(previous, PAGE_KEYS).withColumn("delay", delay)
            .groupBy(*FETCH_KEYS)
            .agg(F.min("classification_name").alias("classification_name"),
                 F.count("*").alias("responses"), F.count_if(late).alias("late_responses"),
                 F.sort_array(F.collect_set(F.when(late, F.col("page")))).alias("late_pages"),
                 F.max(F.when(late, F.col("delay"))).alias("longest_delay_seconds")))
