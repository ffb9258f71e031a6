"""Load jobs: stage kept records and append, merge or compact stored tables.

The batch is always computed once and checkpointed to the shared checkpoint
folder before any table is written.  That cuts the lineage back to the raw
pages (three writes do not re-parse the JSON three times), fixes the batch so
every table sees the same rows, and lets a lost executor recover from the
checkpoint instead of re-running the whole parse.

Writes go metadata, then media, then colours.  A failed write stops the job
and raises with the tables written so far; the ``skip_existing`` load
finishes such a partial load on rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators import pages as P
from vitrine.operators import records as R
from vitrine.operators.versions import newest_records
from vitrine.operators.withdrawals import newest_complete_fetches, withdrawn_ids
from vitrine.session import checkpoint_root
from vitrine.sources.split_store import ID_COLUMN, SplitStore
from vitrine.sources.store import as_store
from vitrine.sources.tables import ARTIFACT_TABLES


class PartialLoadError(RuntimeError):
    """A table write failed; ``written`` lists the tables already appended."""

    def __init__(self, table: str, written: list[tuple[str, int]], cause: Exception):
        super().__init__(f"writing {table} failed after {[t for t, _ in written]}: {cause}")
        self.table = table
        self.written = written
        self.cause = cause


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder named by ``spark.checkpoint.dir``."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _counts_frame(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    return spark.createDataFrame(rows, columns)


def stage_batch(kept: DataFrame) -> dict[str, DataFrame]:
    """The three staged tables of a set of kept records."""
    return {"artifact_metadata": R.stage_metadata(kept),
            "artifact_media": R.stage_media(kept),
            "artifact_colors": R.stage_colors(kept)}


def append_batch(batch: dict[str, DataFrame], target) -> list[tuple[str, int]]:
    """Append each non-empty staged table in table order; return rows appended.

    The staged tables derive from a checkpointed batch, so they are stable.
    An empty table is skipped (a one-row probe) without creating it; rows are
    counted by an observation during the write itself, so each table is read
    once.
    """
    store = as_store(target)
    written: list[tuple[str, int]] = []
    for name in ARTIFACT_TABLES:
        rows = batch[name]
        n = 0
        if not rows.isEmpty():
            observed = Observation(f"appended_{name}")
            try:
                store.append(name, rows.observe(observed, F.count(F.lit(1)).alias("rows")))
            except Exception as exc:
                raise PartialLoadError(name, written, exc) from exc
            n = int(observed.get["rows"])
        written.append((name, n))
    return written


def _kept_for(object_pages: DataFrame, run_ids=None, classification_name=None) -> DataFrame:
    """Kept records of the chosen fetches.

    The per-response verdicts (one small row per response) are checkpointed
    first: the stop rule reads them twice, and without the checkpoint each
    read would parse every JSON body again.
    """
    pages = object_pages
    if run_ids is not None:
        pages = pages.where(F.col("run_id").isin(list(run_ids)))
    if classification_name is not None:
        pages = pages.where(F.col("classification_name") == F.lit(classification_name))
    verdicts = materialize(P.parse_page_envelopes(pages))
    usable = P.select_usable_pages(verdicts)
    return R.keep_first_per_fetch(R.usable_records(pages, usable, drop_copies=False))


def ingest_one_classification(spark: SparkSession, object_pages: DataFrame, target,
                              run_id: int, classification_name: str) -> DataFrame:
    """Append the kept records of one (run, classification) fetch to the store.

    The run and name filters reach the Parquet scan of the landing table, so
    only that fetch's responses are read.
    """
    kept = materialize(_kept_for(object_pages, [run_id], classification_name))
    written = append_batch(stage_batch(kept), target)
    return _counts_frame(spark, written, "table_name string, rows_appended bigint")


def ingest_all_classifications(spark: SparkSession, object_pages: DataFrame, target,
                               runs: list[int] | None = None) -> DataFrame:
    """Append the kept records of every fetch of the chosen runs (default all).

    Deduplication stays within each fetch, so an id kept by two fetches is
    appended once per fetch.
    """
    kept = materialize(_kept_for(object_pages, runs))
    written = append_batch(stage_batch(kept), target)
    return _counts_frame(spark, written, "table_name string, rows_appended bigint")


def first_per_id(kept: DataFrame) -> DataFrame:
    """One kept record per id: the first in (run_id, class_idx, page, pos) order."""
    order = Window.partitionBy("id").orderBy("run_id", "class_idx", "page", "pos")
    return kept.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").drop("_rn")


def ingest_skip_existing(spark: SparkSession, object_pages: DataFrame, target,
                         runs: list[int] | None = None) -> DataFrame:
    """Append only objects whose ids each target table does not hold yet.

    Every table is checked against its own stored ids as they were before the
    job, so a load that stopped between tables is completed by a rerun and a
    second run appends nothing.
    """
    store = as_store(target)
    batch = materialize(first_per_id(_kept_for(object_pages, runs)))
    staged = stage_batch(batch)
    fresh = {}
    for name in ARTIFACT_TABLES:
        key = ID_COLUMN[name]
        stored_ids = store.read(spark, name).select(F.col(key).alias("_sid")).distinct()
        new_rows = staged[name].join(stored_ids, F.col(key) == F.col("_sid"), "left_anti")
        # Fix every delta before the first write: "absent before the job".
        fresh[name] = materialize(new_rows)
    written = append_batch(fresh, store)
    return _counts_frame(spark, written, "table_name string, rows_appended bigint")


def latest_version_records(object_pages: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """The full record of each id's newest version (see latest_object_versions).

    ``verdicts`` are those of the same pages, when the caller has them already.
    """
    if verdicts is None:
        verdicts = materialize(P.parse_page_envelopes(object_pages))
    usable = P.select_usable_pages(verdicts)
    return newest_records(R.usable_records(object_pages, usable, drop_copies=False))


def replace_objects(spark: SparkSession, store, ids: DataFrame,
                    rows: dict[str, DataFrame] | None = None) -> None:
    """Remove every stored row of ``ids`` (column ``id``) and insert ``rows``, table by table.

    A split store rewrites only the parts that hold these ids and switches all tables at
    once.  In other stores each table is rewritten whole; its new rows are checkpointed
    first, so the rewrite never reads what it overwrites.
    """
    rows = rows or {}
    if isinstance(store, SplitStore):
        store.replace_objects(ids, rows)
        return
    gone = ids.select(F.col("id").alias("_gone"))
    for name, key in ID_COLUMN.items():
        left = store.read(spark, name).join(gone, F.col(key) == F.col("_gone"), "left_anti")
        store.overwrite(name, materialize(left.unionByName(rows[name]) if name in rows else left))


def stored_rows(spark: SparkSession, store, ids: DataFrame) -> DataFrame:
    """Per id of ``ids`` how many rows each table stores: ``id`` and a column per table."""
    out = ids.select("id")
    for name, key in ID_COLUMN.items():
        held = store.read(spark, name).groupBy(F.col(key).alias("id")).agg(F.count("*").alias(name))
        out = out.join(held, "id", "left")
    return out.na.fill(0)


def upsert_stored_objects(spark: SparkSession, object_pages: DataFrame, target) -> DataFrame:
    """Replace every stored row of each fetched id by its newest version.

    For each table: rows of batch ids are removed, batch rows inserted, rows of
    other ids kept as they are.  Merging the same batch twice leaves the tables
    unchanged.
    """
    store = as_store(target)
    batch = materialize(latest_version_records(object_pages))
    staged = {name: rows.select(*store.read(spark, name).columns)
              for name, rows in stage_batch(batch).items()}
    removed = stored_rows(spark, store, batch).agg(*[F.sum(n).alias(n) for n in ID_COLUMN]).first()
    replace_objects(spark, store, batch.select("id"), staged)
    results = [(name, removed[name] or 0, staged[name].count(), store.read(spark, name).count())
               for name in ARTIFACT_TABLES]
    return _counts_frame(spark, results, "table_name string, rows_removed bigint, "
                                         "rows_inserted bigint, rows_after bigint")


def current_listing(object_pages: DataFrame, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest complete fetch of each classification, and the ids that these list."""
    usable = P.select_usable_pages(verdicts)
    fetches = materialize(newest_complete_fetches(verdicts, usable))
    pages = usable.join(fetches.select("run_id", "class_idx"), ["run_id", "class_idx"], "left_semi")
    return fetches, R.usable_records(object_pages, pages, drop_copies=False).select("id")


def remove_withdrawn_objects(spark: SparkSession, object_pages: DataFrame, target) -> DataFrame:
    """Remove the stored objects that the source no longer lists.

    Only a complete fetch can show that an object is gone, so objects of a
    classification without one stay (see :mod:`vitrine.operators.withdrawals`).
    Returns every removed id with the rows removed from each table.  A second run
    removes nothing.
    """
    store = as_store(target)
    verdicts = materialize(P.parse_page_envelopes(object_pages))
    fetches, listed = current_listing(object_pages, verdicts)
    gone = withdrawn_ids(store.read(spark, "artifact_metadata"), fetches, listed)
    removed = materialize(stored_rows(spark, store, gone))
    replace_objects(spark, store, removed.select("id"))
    return removed.select("id", *[F.col(f"artifact_{t}").alias(f"{short}_rows") for t, short in (
        ("metadata", "metadata"), ("media", "media"), ("colors", "color"))])


def _row_counts(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id its rows in ``old`` and ``new``, and whether these differ as multisets."""
    rest = [c for c in new.columns if c != ID_COLUMN[name]]
    sides = [rows.select(F.col(ID_COLUMN[name]).alias("id"), F.struct(*rest).alias("row"),
                         F.lit(was).alias("was"), F.lit(1 - was).alias("now"))
             for rows, was in ((old, 1), (new, 0))]
    return (sides[0].union(sides[1]).groupBy("id", "row")
            .agg(F.sum("was").alias("was"), F.sum("now").alias("now")).groupBy("id")
            .agg(F.sum("was").alias("was"), F.sum("now").alias("now"),
                 F.bool_or(F.col("was") != F.col("now")).alias("differs"))
            .withColumn("name", F.lit(name)))


def sync_stored_tables(spark: SparkSession, object_pages: DataFrame, target) -> DataFrame:
    """Merge the newest fetched versions and remove withdrawn objects, as one change.

    The tables end as after an upsert and a removal of withdrawn objects.  Only objects
    whose rows differ afterwards are written: in a split store nothing but the parts that
    hold them, and all three tables switch together.  Returns each such object with its
    ``change`` and the rows it has then; a second run finds none.
    """
    store = as_store(target)
    verdicts = materialize(P.parse_page_envelopes(object_pages))
    batch = materialize(latest_version_records(object_pages, verdicts))
    stored = {name: store.read(spark, name) for name in ARTIFACT_TABLES}
    staged = {name: rows.select(*stored[name].columns) for name, rows in stage_batch(batch).items()}
    merged = (stored["artifact_metadata"].join(batch.select("id"), "id", "left_anti")
              .unionByName(staged["artifact_metadata"]))
    gone = materialize(withdrawn_ids(merged, *current_listing(object_pages, verdicts)))
    touched = materialize(batch.select("id").union(gone).distinct())

    def of(name: str, rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        return rows.join(ids.select(F.col("id").alias("_id")), F.col(ID_COLUMN[name]) == F.col("_id"), how)

    new = {name: of(name, rows, gone, "left_anti") for name, rows in staged.items()}
    counts = [_row_counts(name, of(name, stored[name], touched, "left_semi"), new[name])
              for name in ARTIFACT_TABLES]
    rows_now = [F.sum(F.when(F.col("name") == f"artifact_{table}", F.col("now")).otherwise(0))
                .alias(f"{column}_rows")
                for table, column in (("metadata", "metadata"), ("media", "media"), ("colors", "color"))]
    change = F.when(F.sum("was") == 0, "added").when(F.sum("now") == 0, "removed").otherwise("changed")
    changes = materialize(counts[0].union(counts[1]).union(counts[2]).groupBy("id")
                          .agg(F.bool_or("differs").alias("differs"), change.alias("change"), *rows_now)
                          .where("differs").drop("differs"))
    if not changes.isEmpty():
        replace_objects(spark, store, changes.select("id"),
                        {name: of(name, rows, changes, "left_semi") for name, rows in new.items()})
    return changes


def _loads(stored: DataFrame, key: str) -> DataFrame:
    """Per id: how often it is stored, and whether all its rows are equal."""
    rest = F.struct(*[c for c in stored.columns if c != key])
    return stored.groupBy(F.col(key).alias("_id")).agg(
        F.count("*").alias("_loads"), (F.min(rest) == F.max(rest)).alias("_same"))


def compact_stored_tables(spark: SparkSession, target) -> DataFrame:
    """Rewrite the stored tables so that an object loaded several times is held once.

    Of an object whose stored rows are all equal, one metadata and one media row
    stay, and each colour entry as often as one load wrote it, so entries that an
    object really repeats are kept.  Where the stored versions of an object differ,
    its colours cannot be told apart by version: such objects stay as they are, for
    an upsert to refresh.  Returns rows before and after per table.
    """
    store = as_store(target)
    stored = {name: store.read(spark, name) for name in ARTIFACT_TABLES}
    # Only objects stored more than once are compared, so the texts of the others stay put.
    several = materialize(stored["artifact_metadata"].groupBy(F.col("id").alias("_several"))
                          .agg(F.count("*").alias("_n")).where("_n > 1").select("_several"))
    meta, media = (_loads(stored[name].join(several, F.col(key) == F.col("_several"), "left_semi"), key)
                   for name, key in (("artifact_metadata", "id"), ("artifact_media", "objectid")))
    media = media.toDF("_id", "_media", "_equal")
    repeated = materialize(
        meta.join(media, "_id", "left")
        .where("_loads > 1 AND _same AND coalesce(_equal AND _media = _loads, true)")
        .select("_id", "_loads"))
    before = {name: rows.count() for name, rows in stored.items()}
    compacted = {}
    for name, rows in stored.items():
        # Equal rows become one with their count, and then as many as one load wrote.
        counted = (rows.join(repeated, F.col(ID_COLUMN[name]) == F.col("_id"))
                   .groupBy(*rows.columns, "_loads").agg(F.count("*").alias("_n")))
        copies = F.ceil(F.col("_n") / F.col("_loads")).cast("int")
        compacted[name] = materialize(counted.select(
            *rows.columns, F.explode(F.array_repeat(F.lit(0), copies)).alias("_one")).drop("_one"))
    replace_objects(spark, store, repeated.select(F.col("_id").alias("id")), compacted)
    results = [(name, before[name], store.read(spark, name).count()) for name in ARTIFACT_TABLES]
    return _counts_frame(spark, results, "table_name string, rows_before bigint, rows_after bigint")


def preview_staged(object_pages: DataFrame, run_id: int, classification_name: str,
                   n: int = 5) -> DataFrame:
    """First ``n`` staged rows of each table for one fetch, in arrival order.

    Each table's first rows come from a top-n (``TakeOrderedAndProject``), so
    no full sort of the fetch is needed.
    """
    kept = _kept_for(object_pages, [run_id], classification_name)
    meta = kept.select("id", "page", "pos").orderBy("page", "pos").limit(n)
    colors = (R.stage_colors(kept, ("page", "pos", "entry.entry_index"))
              .select(F.col("objectid").alias("id"), "page", "pos", "entry_index")
              .orderBy("page", "pos", "entry_index").limit(n))
    numbered = Window.orderBy("page", "pos")
    numbered_c = Window.orderBy("page", "pos", "entry_index")

    def rows(df, table, window, with_entry):
        return df.select(F.lit(table).alias("table_name"),
                         F.row_number().over(window).cast("int").alias("row_no"), "id",
                         (F.col("entry_index").cast("int") if with_entry
                          else F.lit(None).cast("int")).alias("entry_index"))

    return (rows(meta, "artifact_metadata", numbered, False)
            .unionByName(rows(meta, "artifact_media", numbered, False))
            .unionByName(rows(colors, "artifact_colors", numbered_c, True)))
