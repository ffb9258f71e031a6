"""Newest fetched version of every object id across all runs.

One aggregate per id: ``max`` over an ordered struct picks the record with the
greatest lastupdate (null lowest), then latest landing, then greatest arrival
position, so the choice never depends on landing or partition order.  The
aggregate is partial on the map side, so an id fetched very often is reduced
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.records import valid_id

# What makes a record newer than another, the first column counting most.
NEWEST = ("lastupdate", "fetched_at", "run_id", "class_idx", "page", "pos")

VERSION_COLUMNS = ("id", "run_id", "class_idx", "page", "pos", "lastupdate", "versions")


def latest_object_versions(records: DataFrame) -> DataFrame:
    """Per valid id: arrival position and lastupdate of its newest record, and
    how many valid records carry the id.

    ``records`` must have id, lastupdate, fetched_at, run_id, class_idx, page, pos.
    """
    order = F.struct(*NEWEST)
    best = (records.where(valid_id(F.col("id")))
            .groupBy("id")
            .agg(F.max(order).alias("_b"), F.count("*").alias("versions")))
    return best.select("id", *[F.col(f"_b.{c}").alias(c)
                               for c in ("run_id", "class_idx", "page", "pos", "lastupdate")],
                       "versions")


def newest_records(records: DataFrame) -> DataFrame:
    """The whole record behind each row of :func:`latest_object_versions`.

    Copies of a response do no harm here.  Each task first keeps its own newest record
    of an id, and only those are shuffled, once.
    """
    order = Window.partitionBy("id").orderBy(*[F.desc_nulls_last(c) for c in NEWEST])
    return (records.where(valid_id(F.col("id"))).withColumn("_rn", F.row_number().over(order))
            .where("_rn = 1").drop("_rn"))
