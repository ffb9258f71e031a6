"""Analytical questions over the three stored artifact tables.

Each function takes the stored tables as DataFrames and returns a lazy
DataFrame; literals of the questions are keyword arguments.  Values compare
exactly (case, white space and accents matter), NULL groups are groups of
their own, and rows are counted as stored -- an object appended twice counts
twice, and joins multiply repeated rows on either side.

Scale notes.  Grouped counts and averages are hash aggregates with map-side
partial aggregation, so a dominant group (a colour or hue holding a large share
of all rows) is combined before the shuffle.  Top-k questions compile to
``TakeOrderedAndProject``: each task keeps k rows, no global sort.  Joins are
equi-joins on the object id; adaptive execution chooses broadcast or
sort-merge from measured sizes and splits skewed ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import COLOR_COLUMNS, MEDIA_COLUMNS, METADATA_COLUMNS


def text_equals(column: str, value: str, collation: str | None = None):
    """Exact text equality, or equality under a collation such as
    ``UNICODE_CI_AI`` (case- and accent-insensitive) when one is given.

    A collated comparison cannot be pushed into the Parquet scan, so exact
    matching stays the default.
    """
    if collation is None:
        return F.col(column) == F.lit(value)
    return F.collate(F.col(column), collation) == F.lit(value)


def text_key(column: str, collation: str | None = None):
    """A grouping key: the column itself, or the column under a collation."""
    if collation is None:
        return F.col(column)
    return F.collate(F.col(column), collation).alias(column)

# ---------------------------------------------------------------- metadata


def century_culture_objects(meta: DataFrame, century: str = "11th century",
                            culture: str = "Byzantine",
                            collation: str | None = None) -> DataFrame:
    """Stored objects of one century and one culture (exact unless a collation is given)."""
    return meta.where(text_equals("century", century, collation)
                      & text_equals("culture", culture, collation)).select(*METADATA_COLUMNS)


def distinct_cultures(meta: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct culture values, null included.

    Under a collation, variants fold into one row labelled by their smallest
    spelling.
    """
    if collation is None:
        return meta.select("culture").distinct()
    return (meta.groupBy(text_key("culture", collation).alias("_k"))
            .agg(F.min("culture").alias("culture")).select("culture"))


def period_objects(meta: DataFrame, period: str = "Archaic Period",
                   collation: str | None = None) -> DataFrame:
    """Stored objects whose period equals ``period`` (exact unless a collation is given)."""
    return meta.where(text_equals("period", period, collation)).select(*METADATA_COLUMNS)


def titles_by_accession_year(meta: DataFrame) -> DataFrame:
    """Every title with its accession year, latest first, null years last."""
    return meta.select("title", "accessionyear").orderBy(F.desc_nulls_last("accessionyear"))


def objects_per_department(meta: DataFrame) -> DataFrame:
    """Row count per department value."""
    return meta.groupBy("department").agg(F.count("*").alias("total"))


# ---------------------------------------------------------------- media


def multi_image_objects(media: DataFrame, min_images: int = 1) -> DataFrame:
    """Media rows with more than ``min_images`` images."""
    return media.where(F.col("imagecount") > F.lit(min_images)).select(*MEDIA_COLUMNS)


def average_media_rank(media: DataFrame) -> DataFrame:
    """Mean media rank over rows where it is known."""
    return media.agg(F.avg("mediarank").alias("average_rank"))


def more_colors_than_media(media: DataFrame) -> DataFrame:
    """Media rows whose colour count exceeds their media count."""
    return media.where(F.col("colorcount") > F.col("mediacount")).select(*MEDIA_COLUMNS)


def created_within_years(media: DataFrame, from_year: int = 1500,
                         to_year: int = 1600) -> DataFrame:
    """Media rows begun no earlier than ``from_year`` and ended by ``to_year``."""
    return media.where((F.col("datebegin") >= F.lit(from_year))
                       & (F.col("dateend") <= F.lit(to_year))).select(*MEDIA_COLUMNS)


def count_without_media(media: DataFrame) -> DataFrame:
    """Number of media rows whose media count is 0."""
    return media.agg(F.count(F.when(F.col("mediacount") == 0, F.lit(1)))
                     .alias("no_media_count"))


# ---------------------------------------------------------------- colours


def distinct_hues(colors: DataFrame) -> DataFrame:
    """Distinct hue values, null included."""
    return colors.select("hue").distinct()


def top_colors(colors: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent colours by entry count; ties by colour, null first."""
    return (colors.groupBy("color").agg(F.count("*").alias("frequency"))
            .orderBy(F.desc("frequency"), F.asc_nulls_first("color")).limit(k))


def coverage_by_hue(colors: DataFrame) -> DataFrame:
    """Unweighted mean coverage per hue."""
    return colors.groupBy("hue").agg(F.avg("percent").alias("avg_coverage"))


def colors_of_object(colors: DataFrame, artifact_id: int) -> DataFrame:
    """All colour entries stored for one object id."""
    if int(artifact_id) < 1:
        raise ValueError("artifact_id must be an integer of at least 1")
    return colors.where(F.col("objectid") == F.lit(int(artifact_id))).select(*COLOR_COLUMNS)


def count_color_entries(colors: DataFrame) -> DataFrame:
    """Number of stored colour rows."""
    return colors.agg(F.count("*").alias("total_colors"))


def most_frequent_hue(colors: DataFrame) -> DataFrame:
    """The single most frequent hue (null competes); ties by hue, null first."""
    return top_hues(colors, 1)


def top_hues(colors: DataFrame, k: int) -> DataFrame:
    return (colors.groupBy("hue").agg(F.count("*").alias("frequency"))
            .orderBy(F.desc("frequency"), F.asc_nulls_first("hue")).limit(k))


# ---------------------------------------------------------------- joins


def _title_hue_pairs(meta: DataFrame, colors: DataFrame) -> DataFrame:
    """Every (metadata row, colour row) pair of one id as (title, hue) rows.

    A plain equi-join on the object id: rows stay spread by id however many share
    a title or hue, and adaptive execution splits an id with very many rows.
    """
    return (meta.select("id", "title").join(colors.select("objectid", "hue"),
                                            F.col("id") == F.col("objectid"))
            .select("title", "hue"))


def culture_titles_hues(meta: DataFrame, colors: DataFrame,
                        culture: str = "Byzantine",
                        collation: str | None = None) -> DataFrame:
    """Title and hue per colour entry of the objects of one culture."""
    return _title_hue_pairs(meta.where(text_equals("culture", culture, collation)), colors)


def titles_with_hues(meta: DataFrame, colors: DataFrame) -> DataFrame:
    """Title and hue for every (metadata row, colour row) pair of one id."""
    return _title_hue_pairs(meta, colors)


def ranks_with_known_period(meta: DataFrame, media: DataFrame) -> DataFrame:
    """Title, culture and media rank where the period is not null."""
    return (meta.where(F.col("period").isNotNull()).select("id", "title", "culture")
            .join(media.select("objectid", "mediarank"), F.col("id") == F.col("objectid"))
            .select("title", "culture", F.col("mediarank").alias("rank")))


def top_ranked_grey_entries(meta: DataFrame, media: DataFrame, colors: DataFrame,
                            hue: str = "Grey", k: int = 10) -> DataFrame:
    """The k colour entries of one hue with the largest media rank, with titles.

    Every (metadata row, media row, colour row) triple of one id is a result
    row, and the colour rows of one object with that hue all give the same
    (title, rank, hue).  So the colour rows are first counted per object
    (map-side partial aggregation over the largest table), the k best
    (metadata, media) pairs are taken with a top-k, and only those are
    expanded by their entry counts.  The first k triples always come from the
    first k pairs, so the result is exact.
    """
    c = (colors.where(F.col("hue") == F.lit(hue))
         .groupBy("objectid").agg(F.count("*").alias("_entries")))
    m = meta.select("id", "title")
    r = media.select(F.col("objectid").alias("rid"), "mediarank")
    order = [F.desc_nulls_last("rank"), F.asc_nulls_first("title")]
    pairs = (c.join(m, c.objectid == m.id).join(r, c.objectid == r.rid)
             .select("title", F.col("mediarank").alias("rank"), "_entries"))
    best = pairs.orderBy(*order).limit(k)
    expanded = best.select("title", "rank", F.lit(hue).alias("hue"),
                           F.explode(F.array_repeat(F.lit(1), F.least(
                               F.col("_entries"), F.lit(k)).cast("int"))).alias("_one"))
    return expanded.select("title", "rank", "hue").orderBy(*order).limit(k)


def media_by_classification(meta: DataFrame, media: DataFrame) -> DataFrame:
    """Pairs of metadata and media rows per classification: count, mean media count.

    Media rows are first reduced to one row per id (count and sum of known
    media counts), so the join is 1:1 per metadata row and repeated appends
    do not multiply rows in the shuffle; totals still count every pair.
    """
    per_id = (media.groupBy("objectid")
              .agg(F.count("*").alias("_pairs"), F.count("mediacount").alias("_known"),
                   F.sum("mediacount").alias("_sum")))
    m = meta.select("id", "classification")
    joined = m.join(per_id, m.id == per_id.objectid)
    return (joined.groupBy("classification")
            .agg(F.sum("_pairs").alias("total"),
                 (F.sum("_sum") / F.sum("_known")).alias("avg_media"))
            .select("classification", F.col("total").cast("bigint").alias("total"),
                    F.col("avg_media").cast("double").alias("avg_media")))


# ---------------------------------------------------------------- further analyses


def top_mediums(meta: DataFrame, k: int = 10) -> DataFrame:
    """The k most common mediums; ties by medium, null first."""
    return (meta.groupBy("medium").agg(F.count("*").alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("medium")).limit(k))


def missing_descriptions(meta: DataFrame) -> DataFrame:
    """Rows whose description is null or empty (no trimming)."""
    return (meta.where(F.col("description").isNull() | (F.col("description") == ""))
            .select("id", "title", "culture", "classification"))


def accession_year_by_classification(meta: DataFrame) -> DataFrame:
    """Mean accession year per classification, latest first, null last."""
    return (meta.groupBy("classification").agg(F.avg("accessionyear").alias("avg_year"))
            .orderBy(F.desc_nulls_last("avg_year")))


def longest_date_spans(media: DataFrame, k: int = 10) -> DataFrame:
    """The k media rows with the longest dateend - datebegin."""
    return (media.select("objectid", "datebegin", "dateend",
                         (F.col("dateend") - F.col("datebegin")).alias("duration"))
            .orderBy(F.desc_nulls_last("duration"), F.asc_nulls_first("objectid"),
                     F.asc_nulls_first("datebegin"))
            .limit(k))


def top_departments(meta: DataFrame, k: int = 5) -> DataFrame:
    """The k departments with the most rows; ties by department, null first."""
    return (meta.groupBy("department").agg(F.count("*").alias("total"))
            .orderBy(F.desc("total"), F.asc_nulls_first("department")).limit(k))

