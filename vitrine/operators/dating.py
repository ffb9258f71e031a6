"""When stored objects were made: a timeline of the collection, and centuries that contradict dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CREATION_TIMELINE_SQL = """
WITH years AS (
  SELECT DISTINCT objectid, unnest(generate_series(datebegin, dateend)) AS year
  FROM artifact_media WHERE datebegin <> 0 AND dateend <> 0 AND dateend >= datebegin),
counts AS (SELECT year, COUNT(*) AS objects FROM years GROUP BY year),
runs AS (SELECT *, year - ROW_NUMBER() OVER (PARTITION BY objects ORDER BY year) AS run FROM counts)
SELECT MIN(year) AS from_year, MAX(year) AS to_year, objects
FROM runs GROUP BY objects, run ORDER BY from_year
"""

_ORDINAL = r"(?:([2-9]?(?:1(?=st)|2(?=nd)|3(?=rd)|[4-9](?=th))|1[1-9](?=th)|[1-9]0(?=th))[a-z]{2})"

#: A century, or a range of two, in lower case and with single spaces.
CENTURY = rf"^(?:(?:early|mid|late)[ -])?{_ORDINAL}(?:[-–]{_ORDINAL})? century(?: (bce|bc|ce|ad))?$"


def creation_timeline(media: DataFrame) -> DataFrame:
    """Runs of years in which the same number of objects may have been made.

    Only the years in which a span begins or ends are ever rows, so long spans cost no
    more than short ones; the running total is over these years alone.
    """
    spans = (media.where("datebegin != 0 AND dateend != 0 AND dateend >= datebegin")
             .select("objectid", "datebegin", "dateend").distinct())
    earlier = (Window.partitionBy("objectid").orderBy("datebegin", "dateend")
               .rowsBetween(Window.unboundedPreceding, -1))
    # Of each span only the years after the object's earlier spans count.
    fresh = (spans.withColumn("covered", F.max("dateend").over(earlier))
             .select(F.greatest("datebegin", F.col("covered") + 1).alias("first"), "dateend")
             .where("first <= dateend"))
    steps = (fresh.select(F.inline(F.array(
        F.struct(F.col("first").alias("from_year"), F.lit(1).alias("step")),
        F.struct((F.col("dateend") + 1).alias("from_year"), F.lit(-1).alias("step")))))
        .groupBy("from_year").agg(F.sum("step").alias("step")).where("step != 0"))
    in_time = Window.orderBy("from_year")
    return (steps.select("from_year", (F.lead("from_year").over(in_time) - 1).alias("to_year"),
                         F.sum("step").over(in_time).alias("objects"))
            .where("objects > 0").orderBy("from_year"))


def century_years(metadata: DataFrame) -> DataFrame:
    """Each object's distinct centuries that can be read, with their first and last year."""
    text = F.lower(F.regexp_replace(F.regexp_replace("century", r"(?U)\s+", " "), "^ | $", ""))
    one, other, era = (F.regexp_extract("text", CENTURY, i) for i in (1, 2, 3))
    low, high = F.least("one", "other"), F.greatest("one", "other")
    before = F.col("era").isin("bce", "bc")
    return (metadata.select("id", "century").distinct().withColumn("text", text)
            .where(F.col("text").rlike(CENTURY))
            .select("id", "century", one.cast("long").alias("one"), era.alias("era"),
                    F.when(other != "", other).otherwise(one).cast("long").alias("other"))
            .select("id", "century",
                    F.when(before, -100 * high).otherwise(100 * low - 99).alias("century_from"),
                    F.when(before, -100 * low + 99).otherwise(100 * high).alias("century_to")))


def century_date_conflicts(metadata: DataFrame, media: DataFrame) -> DataFrame:
    """Centuries and creation dates of one object that have no year in common.

    Unknown dates (null or 0) and texts that name no century contradict nothing.
    """
    dates = (media.where("datebegin != 0 AND dateend != 0")
             .select(F.col("objectid").alias("id"), "datebegin", "dateend").distinct())
    gap = F.greatest(F.col("century_from") - F.greatest("datebegin", "dateend"),
                     F.least("datebegin", "dateend") - F.col("century_to"))
    return (century_years(metadata).join(dates, "id").withColumn("gap_years", gap)
            .where("gap_years > 0")
            .select("id", "century", "datebegin", "dateend", "century_from", "century_to",
                    "gap_years"))
