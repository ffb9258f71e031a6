"""How objects changed from one fetched record to the next, and against the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.records import valid_id
from vitrine.sources.tables import MEDIA_COLUMNS, METADATA_COLUMNS

STATE_COLUMNS = (*METADATA_COLUMNS[1:], *MEDIA_COLUMNS[1:])

#: The order of an object's records in time, null first; the last one is its newest version.
_IN_TIME = ["lastupdate", "fetched_at", "run_id", "class_idx", "page", "pos"]


def object_history(records: DataFrame) -> DataFrame:
    """One row per id and state it held, in order, with the time from and to which it held it.

    Neighbouring records with an equal state are one version; a state that returns later is
    a new one.  An object's records are put in order together: one per fetch that listed it.
    """
    state = F.struct(*[F.col("rank" if c == "mediarank" else c).alias(c) for c in STATE_COLUMNS])
    order = Window.partitionBy("id").orderBy(*_IN_TIME)
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(order))
    versions = (records.where(valid_id(F.col("id")))
                .select("id", *_IN_TIME, state.alias("state"))
                .withColumn("changed", changed.cast("int"))
                .withColumn("version", F.sum("changed").over(order).cast("int"))
                .groupBy("id", "version")
                .agg(F.count("*").alias("records"), F.first("state").alias("state"),
                     F.min(F.struct("lastupdate")).getField("lastupdate").alias("valid_from")))
    later = Window.partitionBy("id").orderBy("version")
    return versions.select(
        "id", "version", "records", "valid_from", F.lead("valid_from").over(later).alias("valid_to"),
        F.lead("version").over(later).isNull().alias("is_current"), "state.*")


def value_changes(table_name: str, stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The stored values of a table that differ from the one ``new`` row of their object."""
    values = [F.struct(F.lit(c).alias("column_name"), F.col(f"s.{c}").cast("string").alias("old_value"),
                       F.col(f"n.{c}").cast("string").alias("new_value"))
              for c in stored.columns if c != key]
    pairs = stored.alias("s").join(new.alias("n"), key)
    differing = F.filter(F.array(*values), lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return (pairs.select(F.lit(table_name).alias("table_name"), F.col(key).alias("id"),
                         F.inline(differing))
            .groupBy("table_name", "id", "column_name", "old_value", "new_value")
            .agg(F.count("*").alias("stored_rows")))
