"""Read-only jobs over a store folder, one function per question.

Every function takes ``(spark, store)`` -- the folder holding the landing and
stored tables as ``<table>.parquet`` -- plus the question's own parameters, and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import analytics as A
from vitrine.operators import approx as X
from vitrine.operators import catalog as C
from vitrine.operators import dating as D
from vitrine.operators import fetch_changes as FC
from vitrine.operators import history as H
from vitrine.operators import insights as I
from vitrine.operators import integrity as Q
from vitrine.operators import lateness as LT
from vitrine.operators import pages as P
from vitrine.operators import palettes as PA
from vitrine.operators import records as R
from vitrine.operators import spelling as SP
from vitrine.operators import versions as V
from vitrine.operators import withdrawals as W
from vitrine.plans import ingest as IN
from vitrine.sources.tables import read_table


def _meta(spark, store):
    return read_table(spark, store, "artifact_metadata")


def _media(spark, store):
    return read_table(spark, store, "artifact_media")


def _colors(spark, store):
    return read_table(spark, store, "artifact_colors")


def _pages(spark, store):
    return read_table(spark, store, "object_pages")


def _catalog(spark, store):
    return read_table(spark, store, "catalog_pages")


# ---------------------------------------------------------------- landing pages

def parse_page_envelopes(spark: SparkSession, store: str) -> DataFrame:
    """Every distinct landed object response with its validation verdict."""
    return P.parse_page_envelopes(_pages(spark, store))


def select_usable_pages(spark: SparkSession, store: str) -> DataFrame:
    """Pages a sequential pager would have used, per fetch."""
    return P.select_usable_pages(P.parse_page_envelopes(_pages(spark, store)))


def fetch_stop_report(spark: SparkSession, store: str) -> DataFrame:
    """Per fetch: usable pages and why the fetch stopped."""
    return P.fetch_stop_report(P.parse_page_envelopes(_pages(spark, store)))


def duplicate_landed_pages(spark: SparkSession, store: str) -> DataFrame:
    """Responses that landed more than once."""
    return P.duplicate_landed_pages(_pages(spark, store))


def extract_page_records(spark: SparkSession, store: str) -> DataFrame:
    """Typed records of the usable pages with their arrival positions."""
    return R.extract_page_records(_pages(spark, store))


def valid_id_records(spark: SparkSession, store: str) -> DataFrame:
    """Extracted records with a usable id."""
    return R.valid_id_records(R.usable_records(_pages(spark, store)))


def first_record_per_fetch(spark: SparkSession, store: str) -> DataFrame:
    """First record of every id within each fetch."""
    return R.first_record_per_fetch(R.usable_records(_pages(spark, store), drop_copies=False))


def _kept(spark, store, fetches=None, runs=None):
    records = R.restrict_fetches(R.usable_records(_pages(spark, store), drop_copies=False),
                                 fetches, runs)
    return R.keep_first_per_fetch(records)


def stage_metadata(spark: SparkSession, store: str,
                   fetches: list[tuple[int, int]] | None = None) -> DataFrame:
    """Metadata rows of the kept records, ready to append."""
    return R.stage_metadata(_kept(spark, store, fetches))


def stage_media(spark: SparkSession, store: str,
                fetches: list[tuple[int, int]] | None = None) -> DataFrame:
    """Media rows of the kept records, ready to append."""
    return R.stage_media(_kept(spark, store, fetches))


def stage_colors(spark: SparkSession, store: str,
                 fetches: list[tuple[int, int]] | None = None) -> DataFrame:
    """Colour rows of the kept records, ready to append."""
    return R.stage_colors(_kept(spark, store, fetches))


def profile_records(spark: SparkSession, store: str) -> DataFrame:
    """Type and non-null count of every extracted record column."""
    return R.profile_records(R.extract_page_records(_pages(spark, store)))


def fetched_record_counts(spark: SparkSession, store: str,
                          runs: list[int] | None = None) -> DataFrame:
    """Records fetched per requested classification, plus the total."""
    records = R.restrict_fetches(R.usable_records(_pages(spark, store)), runs=runs)
    return R.fetched_record_counts(records)


def dropped_record_counts(spark: SparkSession, store: str) -> DataFrame:
    """Per fetch: records, invalid ids, later duplicates and kept records."""
    pages = _pages(spark, store)
    envelopes = P.parse_page_envelopes(pages)
    records = R.usable_records(pages, P.select_usable_pages(envelopes))
    return R.dropped_record_counts(envelopes, records)


def fetched_media_by_classification(spark: SparkSession, store: str,
                                    runs: list[int] | None = None) -> DataFrame:
    """Objects and mean media count per record classification, from raw pages.

    Each kept record pairs its own metadata row with its own media row, so an
    id kept by two fetches counts once per fetch (not once per cross pair).
    """
    kept = _kept(spark, store, runs=runs)
    return (kept.groupBy("classification")
            .agg(F.count("*").alias("total"), F.avg("mediacount").alias("avg_media")))


def landing_run_summary(spark: SparkSession, store: str) -> DataFrame:
    """Per fetch run: redelivered copies, failed responses and usable pages."""
    pages = _pages(spark, store)
    envelopes = P.parse_page_envelopes(pages)
    return P.landing_run_summary(pages, envelopes, P.select_usable_pages(envelopes))


def stored_classification_coverage(spark: SparkSession, store: str) -> DataFrame:
    """Catalog object counts against distinct stored ids per classification."""
    return C.stored_classification_coverage(C.parse_catalog_pages(_catalog(spark, store)),
                                            _meta(spark, store))


def latest_object_versions(spark: SparkSession, store: str) -> DataFrame:
    """Newest fetched version of every valid object id."""
    return V.latest_object_versions(R.usable_records(_pages(spark, store)))


def preview_staged_tables(spark: SparkSession, store: str, run_id: int,
                          classification_name: str, n: int = 5) -> DataFrame:
    """First ``n`` staged rows per table of one fetch, in arrival order."""
    return IN.preview_staged(_pages(spark, store), run_id, classification_name, n)


# ---------------------------------------------------------------- catalog

def parse_catalog_pages(spark: SparkSession, store: str, run_id: int | None = None) -> DataFrame:
    """Typed classification records of one catalog run (default: current)."""
    return C.parse_catalog_pages(_catalog(spark, store), run_id)


def large_classifications(spark: SparkSession, store: str, run_id: int | None = None,
                          min_count: int = C.LARGE_CLASSIFICATION_MIN_COUNT) -> DataFrame:
    """Catalog classifications with at least ``min_count`` objects."""
    return C.large_classifications(C.parse_catalog_pages(_catalog(spark, store), run_id),
                                   min_count)


def classification_choices(spark: SparkSession, store: str) -> DataFrame:
    """Distinct names of the large classifications."""
    return C.classification_choices(
        C.large_classifications(C.parse_catalog_pages(_catalog(spark, store))))


def catalog_vs_fetched_counts(spark: SparkSession, store: str) -> DataFrame:
    """Catalog object counts against distinct fetched ids per classification."""
    requested = read_table(spark, store, "object_pages").select("classification_name")
    return C.catalog_vs_fetched_counts(C.parse_catalog_pages(_catalog(spark, store)),
                                       _kept(spark, store), requested)


# ---------------------------------------------------------------- stored tables

def century_culture_objects(spark, store, century="11th century", culture="Byzantine",
                            collation=None):
    """Objects of one century and culture."""
    return A.century_culture_objects(_meta(spark, store), century, culture, collation)


def distinct_cultures(spark, store, collation=None):
    """Distinct cultures."""
    return A.distinct_cultures(_meta(spark, store), collation)


def period_objects(spark, store, period="Archaic Period", collation=None):
    """Objects of one period."""
    return A.period_objects(_meta(spark, store), period, collation)


def titles_by_accession_year(spark, store):
    """Titles, latest accession first."""
    return A.titles_by_accession_year(_meta(spark, store))


def objects_per_department(spark, store):
    """Objects per department."""
    return A.objects_per_department(_meta(spark, store))


def multi_image_objects(spark, store, min_images=1):
    """Media rows with more than ``min_images`` images."""
    return A.multi_image_objects(_media(spark, store), min_images)


def average_media_rank(spark, store):
    """Mean media rank."""
    return A.average_media_rank(_media(spark, store))


def more_colors_than_media(spark, store):
    """Media rows with more colours than media."""
    return A.more_colors_than_media(_media(spark, store))


def created_within_years(spark, store, from_year=1500, to_year=1600):
    """Media rows created within a year range."""
    return A.created_within_years(_media(spark, store), from_year, to_year)


def count_without_media(spark, store):
    """Media rows with no media files."""
    return A.count_without_media(_media(spark, store))


def distinct_hues(spark, store):
    """Distinct hues."""
    return A.distinct_hues(_colors(spark, store))


def top_colors(spark, store, k=5):
    """Most used colours."""
    return A.top_colors(_colors(spark, store), k)


def coverage_by_hue(spark, store):
    """Mean coverage per hue."""
    return A.coverage_by_hue(_colors(spark, store))


def colors_of_object(spark, store, artifact_id):
    """Colour entries of one object."""
    return A.colors_of_object(_colors(spark, store), artifact_id)


def count_color_entries(spark, store):
    """Number of colour entries."""
    return A.count_color_entries(_colors(spark, store))


def culture_titles_hues(spark, store, culture="Byzantine", collation=None):
    """Titles and hues of one culture's colour entries."""
    return A.culture_titles_hues(_meta(spark, store), _colors(spark, store), culture, collation)


def titles_with_hues(spark, store):
    """Titles with the hue of every colour entry."""
    return A.titles_with_hues(_meta(spark, store), _colors(spark, store))


def ranks_with_known_period(spark, store):
    """Title, culture and rank where the period is known."""
    return A.ranks_with_known_period(_meta(spark, store), _media(spark, store))


def top_ranked_grey_entries(spark, store, hue="Grey", k=10):
    """Top-ranked colour entries of one hue."""
    return A.top_ranked_grey_entries(_meta(spark, store), _media(spark, store),
                                     _colors(spark, store), hue, k)


def media_by_classification(spark, store):
    """Objects and mean media count per classification."""
    return A.media_by_classification(_meta(spark, store), _media(spark, store))


def top_mediums(spark, store, k=10):
    """Most common mediums."""
    return A.top_mediums(_meta(spark, store), k)


def missing_descriptions(spark, store):
    """Objects without a description."""
    return A.missing_descriptions(_meta(spark, store))


def accession_year_by_classification(spark, store):
    """Mean accession year per classification."""
    return A.accession_year_by_classification(_meta(spark, store))


def longest_date_spans(spark, store, k=10):
    """Longest creation spans."""
    return A.longest_date_spans(_media(spark, store), k)


def top_departments(spark, store, k=5):
    """Largest departments."""
    return A.top_departments(_meta(spark, store), k)


def most_frequent_hue(spark, store):
    """Most frequent hue."""
    return A.most_frequent_hue(_colors(spark, store))


def hue_share_by_classification(spark, store):
    """Hue mix per classification."""
    return I.hue_share_by_classification(_meta(spark, store), _colors(spark, store))


def dominant_hue_per_object(spark, store):
    """Dominant hue per object."""
    return I.dominant_hue_per_object(_colors(spark, store))


def culture_century_counts(spark, store):
    """Counts by culture and century with subtotals."""
    return I.culture_century_counts(_meta(spark, store))


def accession_timeline(spark, store):
    """Objects per accession year and running total."""
    return I.accession_timeline(_meta(spark, store))


def stored_duplicate_ids(spark, store):
    """Ids stored more than once."""
    return Q.stored_duplicate_ids(_meta(spark, store), _media(spark, store))


def unpaired_object_ids(spark, store):
    """Ids in only one of metadata and media."""
    return Q.unpaired_object_ids(_meta(spark, store), _media(spark, store))


def orphan_color_entries(spark, store):
    """Colour entries without metadata."""
    return Q.orphan_color_entries(_meta(spark, store), _colors(spark, store))


def colorcount_mismatch(spark, store):
    """Objects whose colour count disagrees with stored entries."""
    return Q.colorcount_mismatch(_media(spark, store), _colors(spark, store))


def approx_distinct_objects_by_classification(spark, store):
    """Estimated distinct ids per classification."""
    return X.approx_distinct_objects_by_classification(_meta(spark, store))


def approx_accession_year_quantiles(spark, store):
    """Accession-year quartiles per classification."""
    return X.approx_accession_year_quantiles(_meta(spark, store))


def approx_top_colors(spark, store, min_share=0.01):
    """Heavily used colours and their shares."""
    return X.approx_top_colors(_colors(spark, store), min_share)


def similar_objects_by_palette(spark, store, k=5):
    """For every object with colours, the ``k`` objects with the most similar ones."""
    return PA.similar_objects(_colors(spark, store), IN.materialize, k)


def build_object_history(spark, store):
    """Every state that each fetched object held, and when."""
    return H.object_history(R.usable_records(_pages(spark, store)))


def stored_value_changes(spark, store):
    """The stored metadata and media values that merging the newest versions would change."""
    newest = IN.materialize(IN.latest_version_records(_pages(spark, store)))
    return (H.value_changes("artifact_metadata", _meta(spark, store), R.stage_metadata(newest), "id")
            .union(H.value_changes("artifact_media", _media(spark, store), R.stage_media(newest),
                                   "objectid")))


def late_responses_by_fetch(spark, store):
    """Per fetch the responses that landed over an hour after the page before them."""
    return LT.late_responses(_pages(spark, store))


def value_spelling_variants(spark, store):
    """Stored values that differ only in case, accents or white space."""
    return SP.spelling_variants(_meta(spark, store))


def creation_timeline(spark, store):
    """Runs of years in which the same number of objects may have been made."""
    return D.creation_timeline(_media(spark, store))


def century_date_conflicts(spark, store):
    """Objects whose century contradicts their creation dates."""
    return D.century_date_conflicts(_meta(spark, store), _media(spark, store))


def changes_between_fetches(spark, store):
    """Objects added, removed and revised from one complete fetch to the next."""
    pages = _pages(spark, store)
    verdicts = IN.materialize(P.parse_page_envelopes(pages))
    usable = P.select_usable_pages(verdicts)
    fetches = IN.materialize(W.complete_fetches(verdicts, usable))
    read = usable.join(fetches.select(*P.FETCH_KEYS), P.FETCH_KEYS, "left_semi")
    kept = IN.materialize(R.keep_first_per_fetch(R.usable_records(pages, read, drop_copies=False)))
    return FC.changes_between_fetches(fetches, kept)
