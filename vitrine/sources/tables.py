"""Table layout and readers.

A *store* is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  The landing tables (``object_pages``,
``catalog_pages``) and the three artifact tables live side by side.  Reads are
plain ``spark.read.parquet`` calls with explicit column lists downstream, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Stored table names and their column order.
METADATA_COLUMNS = ("id", "title", "culture", "period", "century", "medium",
                    "dimensions", "description", "department", "classification",
                    "accessionyear", "accessionmethod")
MEDIA_COLUMNS = ("objectid", "imagecount", "mediacount", "colorcount",
                 "mediarank", "datebegin", "dateend")
COLOR_COLUMNS = ("objectid", "color", "spectrum", "hue", "percent", "css3")

ARTIFACT_TABLES = ("artifact_metadata", "artifact_media", "artifact_colors")

METADATA_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in METADATA_COLUMNS[1:10]]
    + [T.StructField("accessionyear", T.LongType()),
       T.StructField("accessionmethod", T.StringType())])
MEDIA_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in MEDIA_COLUMNS])
COLOR_SCHEMA = T.StructType(
    [T.StructField("objectid", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("color", "spectrum", "hue")]
    + [T.StructField("percent", T.DoubleType()), T.StructField("css3", T.StringType())])

TABLE_SCHEMAS = {
    "artifact_metadata": METADATA_SCHEMA,
    "artifact_media": MEDIA_SCHEMA,
    "artifact_colors": COLOR_SCHEMA,
}

OBJECT_PAGES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("class_idx", T.IntegerType()),
    T.StructField("classification_name", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
CATALOG_PAGES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


# Errors of a Parquet read that mean "no such table yet": no folder, or no file in it.
NEVER_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_path(store: str, name: str) -> str:
    """Location of a table inside a store folder."""
    return f"{store.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read one table of a store whole; columns are pruned by later selects."""
    return spark.read.parquet(table_path(store, name))


def read_table_or_empty(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read a stored artifact table, or an empty frame when it was never written."""
    try:
        return read_table(spark, store, name)
    except AnalysisException as error:
        if error.getCondition() not in NEVER_WRITTEN:
            raise
        return spark.createDataFrame([], TABLE_SCHEMAS[name])


def register_views(spark: SparkSession, store: str,
                   names: tuple[str, ...] = ARTIFACT_TABLES) -> list[str]:
    """Register each stored table as a temporary view under its own name."""
    for name in names:
        read_table_or_empty(spark, store, name).createOrReplaceTempView(name)
    return list(names)
