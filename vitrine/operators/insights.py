"""Deeper views of the stored tables: hue mix, dominant hues, rollups, timelines.

Scale notes.  Every query here first aggregates the large table down to a
small grain (object and hue, classification and hue, year and id) with
map-side partial aggregation; windows then run only over those compact
results (a few rows per classification or one row per year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hue_share_by_classification(meta: DataFrame, colors: DataFrame) -> DataFrame:
    """Per classification and hue: colour-entry pairs and their share.

    Colour rows are first counted per (object, hue), so the join meets one row
    per object and hue instead of every entry.
    """
    per_object = colors.groupBy("objectid", "hue").agg(F.count("*").alias("_n"))
    m = meta.select("id", "classification")
    pairs = m.join(per_object, m.id == per_object.objectid)
    counted = pairs.groupBy("classification", "hue").agg(F.sum("_n").alias("entries"))
    total = F.sum("entries").over(Window.partitionBy("classification"))
    return counted.select("classification", "hue",
                          F.col("entries").cast("bigint").alias("entries"),
                          (F.col("entries") / total).alias("share"))


HUE_SHARE_BY_CLASSIFICATION_SQL = """
WITH pairs AS (
  SELECT m.classification, c.hue, COUNT(*) AS entries
  FROM artifact_metadata m JOIN artifact_colors c ON m.id = c.objectid
  GROUP BY m.classification, c.hue)
SELECT classification, hue, entries,
       entries / SUM(entries) OVER (PARTITION BY classification) AS share
FROM pairs
"""


def dominant_hue_per_object(colors: DataFrame) -> DataFrame:
    """Per object: entry count and the non-null hue with the largest summed percent.

    Ties go to the smallest hue in code-point order; null percent counts 0.
    """
    per_hue = (colors.groupBy("objectid", "hue")
               .agg(F.count("*").alias("_n"),
                    F.sum(F.coalesce(F.col("percent"), F.lit(0.0))).alias("_p")))
    best = F.min(F.when(F.col("hue").isNotNull(),
                        F.struct((-F.col("_p")).alias("neg"), F.col("hue").alias("hue"),
                                 F.col("_p").alias("p"))))
    per_object = per_hue.groupBy("objectid").agg(F.sum("_n").alias("entries"),
                                                 best.alias("_best"))
    return per_object.select("objectid", F.col("entries").cast("bigint").alias("entries"),
                             F.col("_best.hue").alias("hue"),
                             F.col("_best.p").alias("hue_percent"))


DOMINANT_HUE_PER_OBJECT_SQL = """
WITH per_hue AS (
  SELECT objectid, hue, COUNT(*) AS n, SUM(COALESCE(percent, 0.0)) AS p
  FROM artifact_colors GROUP BY objectid, hue),
ranked AS (
  SELECT objectid, hue, p,
         ROW_NUMBER() OVER (PARTITION BY objectid ORDER BY p DESC, hue ASC) AS rn
  FROM per_hue WHERE hue IS NOT NULL)
SELECT o.objectid, o.entries, r.hue, r.p AS hue_percent
FROM (SELECT objectid, SUM(n) AS entries FROM per_hue GROUP BY objectid) o
LEFT JOIN ranked r ON r.objectid = o.objectid AND r.rn = 1
"""


def culture_century_counts(meta: DataFrame) -> DataFrame:
    """Row counts per (culture, century), per culture and overall.

    ``level`` tells a subtotal ('culture', 'all') from a null group ('pair').
    """
    rolled = (meta.rollup("culture", "century")
              .agg(F.count("*").alias("objects"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("pair"))
             .when(F.col("_gid") == 1, F.lit("culture")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "culture", "century", "objects")


CULTURE_CENTURY_COUNTS_SQL = """
SELECT CASE GROUPING_ID(culture, century) WHEN 0 THEN 'pair' WHEN 1 THEN 'culture'
       ELSE 'all' END AS level, culture, century, COUNT(*) AS objects
FROM artifact_metadata GROUP BY ROLLUP (culture, century)
"""


def accession_timeline(meta: DataFrame) -> DataFrame:
    """Per accession year: distinct ids of that year and the running total of ids.

    An id counts towards the running total from its smallest known year.  The
    running sum runs over one row per year.
    """
    pairs = meta.where(F.col("accessionyear").isNotNull()) \
        .select("accessionyear", "id").distinct()
    per_year = pairs.groupBy("accessionyear").agg(F.count("*").alias("objects"))
    firsts = (pairs.groupBy("id").agg(F.min("accessionyear").alias("accessionyear"))
              .groupBy("accessionyear").agg(F.count("*").alias("_new")))
    running = Window.orderBy("accessionyear").rowsBetween(Window.unboundedPreceding, 0)
    return (per_year.join(firsts, "accessionyear", "left")
            .select("accessionyear", F.col("objects").cast("bigint").alias("objects"),
                    F.sum(F.coalesce("_new", F.lit(0))).over(running)
                    .cast("bigint").alias("cumulative"))
            .orderBy("accessionyear"))


ACCESSION_TIMELINE_SQL = """
WITH pairs AS (SELECT DISTINCT accessionyear, id FROM artifact_metadata
               WHERE accessionyear IS NOT NULL),
per_year AS (SELECT accessionyear, COUNT(*) AS objects FROM pairs GROUP BY accessionyear),
firsts AS (SELECT y AS accessionyear, COUNT(*) AS n FROM
           (SELECT id, MIN(accessionyear) AS y FROM pairs GROUP BY id) GROUP BY y)
SELECT p.accessionyear, p.objects,
       SUM(COALESCE(f.n, 0)) OVER (ORDER BY p.accessionyear
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
       AS cumulative
FROM per_year p LEFT JOIN firsts f ON f.accessionyear = p.accessionyear
ORDER BY p.accessionyear
"""
