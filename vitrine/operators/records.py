"""Object records of the usable pages: extraction, id checks, keep-first.

Every record keeps its arrival position ``(run_id, class_idx, page, pos)``, so
"first" is decided by data and never by task or partition order.

Scale notes.  Bodies are parsed and exploded map-side, where each task sees
whole responses; only the typed record rows cross the network.  They are
joined to the usable-page keys (per-page rows, adaptive execution broadcasts
them when small and splits skewed keys otherwise) and copies of a response are
dropped in as many parts as the session shuffles in, so no task holds many
records.  Keep-first uses ``row_number() == 1`` which Spark plans as a partial
group limit before the shuffle, so a heavily repeated id is cut down map-side
before it can overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.json import (
    is_json_object,
    iso_instant,
    json_bigint,
    json_double,
    json_string,
    last_repeated_key_counts,
    parse_json_text,
)
from vitrine.operators.pages import (
    RESPONSE_KEYS,
    parse_page_envelopes,
    records_array,
    select_usable_pages,
)
from vitrine.sources.tables import COLOR_COLUMNS, METADATA_COLUMNS

INTEGER_FIELDS = ("id", "accessionyear", "imagecount", "mediacount", "colorcount",
                  "rank", "datebegin", "dateend")
TEXT_FIELDS = ("title", "culture", "period", "century", "medium", "dimensions",
               "description", "department", "classification", "accessionmethod")

# Output column order of extracted records.
RECORD_COLUMNS = ("run_id", "class_idx", "classification_name", "page", "pos",
                  "id", "title", "culture", "period", "century", "medium",
                  "dimensions", "description", "department", "classification",
                  "accessionyear", "accessionmethod", "imagecount", "mediacount",
                  "colorcount", "rank", "datebegin", "dateend", "lastupdate",
                  "ncolors")
RECORD_KEYS = ["run_id", "class_idx", "page", "pos"]


def color_entries(record: Column) -> Column:
    """The object entries of a record's ``colors`` list, typed, with their index.

    Returns ARRAY<STRUCT<entry_index, color, spectrum, hue, percent, css3>>;
    null or non-object entries are skipped but keep their index.  A ``colors``
    value that is not a list gives an empty array.
    """
    raw = F.coalesce(F.try_variant_get(record, "$.colors", "array<variant>"),
                     F.array().cast("array<variant>"))
    indexed = F.transform(raw, lambda e, i: F.struct(i.alias("entry_index"), e.alias("e")))
    objects = F.filter(indexed, lambda x: is_json_object(x["e"]))
    return F.transform(objects, lambda x: F.struct(
        x["entry_index"].alias("entry_index"),
        json_string(x["e"], "$.color").alias("color"),
        json_string(x["e"], "$.spectrum").alias("spectrum"),
        json_string(x["e"], "$.hue").alias("hue"),
        json_double(x["e"], "$.percent").alias("percent"),
        json_string(x["e"], "$.css3").alias("css3")))


def explode_records(responses: DataFrame) -> DataFrame:
    """One typed row per JSON-object entry of each response's ``records``.

    ``responses`` needs run_id, class_idx, classification_name, page,
    fetched_at and body.  Adds pos and every record field plus ``colors``
    (see :func:`color_entries`) and ``ncolors``.
    """
    exploded = (last_repeated_key_counts(responses)
                .select("run_id", "class_idx", "classification_name", "page",
                        "fetched_at",
                        F.posexplode(records_array(parse_json_text(F.col("body"))))
                        .alias("pos", "rec"))
                .where(is_json_object(F.col("rec"))))
    rec = F.col("rec")
    fields = [json_bigint(rec, f"$.{f}").alias(f) for f in INTEGER_FIELDS] + \
             [json_string(rec, f"$.{f}").alias(f) for f in TEXT_FIELDS]
    typed = exploded.select(
        "run_id", "class_idx", "classification_name", "page", "fetched_at",
        F.col("pos").cast("int").alias("pos"), *fields,
        iso_instant(json_string(rec, "$.lastupdate")).alias("lastupdate"),
        color_entries(rec).alias("colors"))
    return typed.withColumn("ncolors", F.size("colors").cast("int"))


def good_response_records(object_pages: DataFrame) -> DataFrame:
    """Typed records of every status-200 response (before any page selection).

    This is the only step that parses record bodies; its output can be stored
    once (see :func:`vitrine.plans.landing.parse_landing`) and reused.
    """
    landed = object_pages.where(F.col("status") == 200).select(
        "run_id", "class_idx", "classification_name", "page", "fetched_at", "body")
    return explode_records(landed)


def records_of_usable_pages(records: DataFrame, usable_pages: DataFrame,
                            drop_copies: bool = True) -> DataFrame:
    """Restrict parsed records to the usable pages.

    Copies of a landed response yield identical record rows.  With
    ``drop_copies`` (the default) each record appears once, as counts need;
    consumers that keep one row per id anyway (keep-first) may pass False and
    skip that aggregation.
    """
    # In a semi join only the pages can be broadcast.  Records look small to the planner,
    # as their bodies are compressed, but would then all meet in the few tasks of the pages.
    joined = records.join(usable_pages.select(*RESPONSE_KEYS), RESPONSE_KEYS, "left_semi")
    if not drop_copies:
        return joined
    # Records shrink so much in a shuffle that adaptive execution would merge millions of
    # them into one task, which has to hold them all; a set number of parts is never merged.
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = joined.repartition(parts, *RESPONSE_KEYS, "pos")
    return joined.dropDuplicates(RESPONSE_KEYS + ["pos"])


def usable_records(object_pages: DataFrame, usable_pages: DataFrame | None = None,
                   drop_copies: bool = True) -> DataFrame:
    """All records of the usable pages, with ``fetched_at`` and ``colors``."""
    if usable_pages is None:
        usable_pages = select_usable_pages(parse_page_envelopes(object_pages))
    return records_of_usable_pages(good_response_records(object_pages), usable_pages,
                                   drop_copies)


def extract_page_records(object_pages: DataFrame, usable_pages: DataFrame | None = None) -> DataFrame:
    """Typed record rows of the usable pages in the published column order."""
    return usable_records(object_pages, usable_pages).select(*RECORD_COLUMNS)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate per-classification batches by column name, keeping duplicates.

    Columns missing from a batch become null, as when records of different
    classifications carry different fields.
    """
    if not frames:
        raise ValueError("no batches to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def valid_id(col: Column) -> Column:
    """An id is usable when present and not 0; negative ids are kept."""
    return col.isNotNull() & (col != 0)


def valid_id_records(records: DataFrame) -> DataFrame:
    """Records whose id is usable, identified by their arrival position."""
    return records.where(valid_id(F.col("id"))).select(*RECORD_KEYS, "id")


def keep_first_per_fetch(records: DataFrame) -> DataFrame:
    """Within each fetch keep the earliest (page, pos) record of every valid id.

    All record fields are kept, so the result feeds staging directly.
    """
    order = Window.partitionBy("run_id", "class_idx", "id").orderBy("page", "pos")
    return (records.where(valid_id(F.col("id")))
            .withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") == 1).drop("_rn"))


def first_record_per_fetch(records: DataFrame) -> DataFrame:
    """Kept record per (fetch, id): run_id, class_idx, classification_name, id, page, pos."""
    return keep_first_per_fetch(records).select(
        "run_id", "class_idx", "classification_name", "id", "page", "pos")


def restrict_fetches(records: DataFrame, fetches: list[tuple[int, int]] | None = None,
                     runs: list[int] | None = None) -> DataFrame:
    """Limit records to chosen runs or (run_id, class_idx) fetches; None keeps all."""
    if runs is not None:
        records = records.where(F.col("run_id").isin(list(runs)))
    if fetches is not None:
        cond = F.lit(False)
        for run_id, class_idx in fetches:
            cond = cond | ((F.col("run_id") == run_id) & (F.col("class_idx") == class_idx))
        records = records.where(cond)
    return records


def stage_metadata(kept: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows for artifact_metadata from kept records, with ``extra`` columns of theirs."""
    return kept.select(*METADATA_COLUMNS, *extra)


def stage_media(kept: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows for artifact_media from kept records (id -> objectid, rank -> mediarank)."""
    return kept.select(F.col("id").alias("objectid"), "imagecount", "mediacount",
                       "colorcount", F.col("rank").alias("mediarank"),
                       "datebegin", "dateend", *extra)


def stage_colors(kept: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows for artifact_colors: one per object entry of each kept record's colours.

    ``extra`` names columns of the record, or fields of its ``entry``.
    """
    entries = kept.select("*", F.explode("colors").alias("entry"))
    return entries.select(F.col("id").alias("objectid"),
                          *[F.col(f"entry.{c}").alias(c) for c in COLOR_COLUMNS[1:]], *extra)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column of any frame: its type, non-null count and the row count.

    A single aggregate computes every count in one pass; the wide row is then
    unpivoted into one row per column.
    """
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{f.name}`")).alias(f"_nn_{i}")
                    for i, f in enumerate(fields)])
    stacked = wide.select(
        F.col("_rows").alias("rows"),
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column"),
                                     F.lit(f.dataType.simpleString()).alias("data_type"),
                                     F.col(f"_nn_{i}").alias("non_null"))
                            for i, f in enumerate(fields)])).alias("p"))
    return stacked.select("p.column", "p.data_type", "p.non_null", "rows")


def profile_records(records: DataFrame) -> DataFrame:
    """Type and non-null count of every extracted record column."""
    return profile_columns(records.select(*RECORD_COLUMNS))


def fetched_record_counts(records: DataFrame) -> DataFrame:
    """Records per requested classification plus a total row (name null, 0 if none)."""
    per_name = records.groupBy("classification_name").agg(F.count("*").alias("records"))
    total = per_name.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint")
                         .alias("records")) \
        .select(F.lit(None).cast("string").alias("classification_name"), "records")
    return per_name.unionByName(total)


def dropped_record_counts(envelopes: DataFrame, records: DataFrame) -> DataFrame:
    """Per fetch: records, invalid ids, later duplicates and kept records."""
    fetches = (envelopes.groupBy("run_id", "class_idx")
               .agg(F.min("classification_name").alias("classification_name")))
    counts = (records.groupBy("run_id", "class_idx", "id")
              .agg(F.count("*").alias("n"))
              .groupBy("run_id", "class_idx")
              .agg(F.sum("n").alias("records"),
                   F.sum(F.when(~valid_id(F.col("id")) | F.col("id").isNull(), F.col("n"))
                         .otherwise(0)).alias("invalid_ids"),
                   F.sum(F.when(valid_id(F.col("id")), F.col("n") - 1).otherwise(0))
                   .alias("duplicates"),
                   F.sum(F.when(valid_id(F.col("id")), 1).otherwise(0)).alias("kept")))
    return (fetches.join(counts, ["run_id", "class_idx"], "left")
            .select("run_id", "class_idx", "classification_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("records", "invalid_ids", "duplicates", "kept")]))
