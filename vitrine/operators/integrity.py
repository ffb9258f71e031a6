"""Integrity checks for the stored tables after appends and interrupted loads.

Appends never look at stored rows, so repeated loads leave duplicate ids and a
load that stopped between table writes leaves unpaired ids.  These checks find
both, and colour rows that disagree with their media row.

Scale notes.  All are grouped counts on the object id (partial aggregation,
then a shuffle of one row per id and map task) followed by equi-joins on
distinct ids.  Rows with one id are compared by a 64-bit hash, so long descriptions
are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import MEDIA_COLUMNS, METADATA_COLUMNS


def _duplicates(table: DataFrame, id_col: str, columns: tuple[str, ...], name: str) -> DataFrame:
    # Hashes skip nulls, so which columns are null is hashed too.
    content = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    distinct_rows = (table.select(id_col, content.alias("_content"))
                     .groupBy(id_col, "_content").agg(F.count("*").alias("_n")))
    return (distinct_rows.groupBy(id_col)
            .agg(F.sum("_n").alias("rows"), F.count("*").alias("variants"))
            .where(F.col("rows") >= 2)
            .select(F.lit(name).alias("table_name"), F.col(id_col).alias("id"),
                    F.col("rows").cast("bigint").alias("rows"),
                    F.col("variants").cast("bigint").alias("variants")))


def stored_duplicate_ids(meta: DataFrame, media: DataFrame) -> DataFrame:
    """Ids with two or more rows in metadata or media, and how many differ."""
    return (_duplicates(meta, "id", METADATA_COLUMNS, "artifact_metadata")
            .unionByName(_duplicates(media, "objectid", MEDIA_COLUMNS, "artifact_media")))


STORED_DUPLICATE_IDS_SQL = """
SELECT 'artifact_metadata' AS table_name, id, SUM(n)::BIGINT AS rows, COUNT(*) AS variants
FROM (SELECT id, title, culture, period, century, medium, dimensions, description,
             department, classification, accessionyear, accessionmethod, COUNT(*) AS n
      FROM artifact_metadata GROUP BY ALL) GROUP BY id HAVING SUM(n) >= 2
UNION ALL
SELECT 'artifact_media', objectid, SUM(n)::BIGINT, COUNT(*)
FROM (SELECT objectid, imagecount, mediacount, colorcount, mediarank, datebegin, dateend,
             COUNT(*) AS n FROM artifact_media GROUP BY ALL)
GROUP BY objectid HAVING SUM(n) >= 2
"""


def unpaired_object_ids(meta: DataFrame, media: DataFrame) -> DataFrame:
    """Ids present in only one of metadata and media."""
    m = meta.select(F.col("id")).distinct().withColumn("_m", F.lit(True))
    d = media.select(F.col("objectid").alias("id")).distinct().withColumn("_d", F.lit(True))
    both = m.join(d, "id", "full_outer")
    return (both.where(F.col("_m").isNull() | F.col("_d").isNull())
            .select("id", F.when(F.col("_d").isNull(), F.lit("metadata_only"))
                    .otherwise(F.lit("media_only")).alias("side")))


UNPAIRED_OBJECT_IDS_SQL = """
SELECT id, 'metadata_only' AS side FROM (SELECT DISTINCT id FROM artifact_metadata
  EXCEPT SELECT DISTINCT objectid FROM artifact_media)
UNION ALL
SELECT id, 'media_only' FROM (SELECT DISTINCT objectid AS id FROM artifact_media
  EXCEPT SELECT DISTINCT id FROM artifact_metadata)
"""


def orphan_color_entries(meta: DataFrame, colors: DataFrame) -> DataFrame:
    """Colour objectids with no metadata row, with their entry counts."""
    counts = colors.groupBy("objectid").agg(F.count("*").alias("entries"))
    ids = meta.select(F.col("id").alias("objectid")).distinct()
    return counts.join(ids, "objectid", "left_anti")


ORPHAN_COLOR_ENTRIES_SQL = """
SELECT objectid, COUNT(*) AS entries FROM artifact_colors
WHERE objectid NOT IN (SELECT id FROM artifact_metadata)
GROUP BY objectid
"""


def colorcount_mismatch(media: DataFrame, colors: DataFrame) -> DataFrame:
    """Media ids whose stated colour count times media rows differs from entries."""
    stated = (media.groupBy("objectid")
              .agg(F.count("*").alias("media_rows"), F.max("colorcount").alias("stated")))
    entries = colors.groupBy("objectid").agg(F.count("*").alias("entries"))
    joined = stated.join(entries, "objectid", "left") \
        .withColumn("entries", F.coalesce("entries", F.lit(0)).cast("bigint"))
    return (joined.where(F.col("stated").isNull()
                         | (F.col("stated") * F.col("media_rows") != F.col("entries")))
            .select("objectid", F.col("media_rows").cast("bigint").alias("media_rows"),
                    "stated", "entries"))


COLORCOUNT_MISMATCH_SQL = """
WITH s AS (SELECT objectid, COUNT(*) AS media_rows, MAX(colorcount) AS stated
           FROM artifact_media GROUP BY objectid),
e AS (SELECT objectid, COUNT(*) AS entries FROM artifact_colors GROUP BY objectid)
SELECT s.objectid, s.media_rows, s.stated, COALESCE(e.entries, 0) AS entries
FROM s LEFT JOIN e ON e.objectid = s.objectid
WHERE s.stated IS NULL OR s.stated * s.media_rows <> COALESCE(e.entries, 0)
"""
