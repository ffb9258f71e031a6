"""Stored tables that can be changed safely, object by object.

The rows of all tables are split into parts by object id.  A change writes new folders
for the parts it touches, beside the old ones, and then one small entry in ``changes``
that names the folders to read from now on.  That entry is a single file, so all tables
switch together: whatever fails before leaves the tables as they were, and a reader that
has begun keeps its folders.  Folders that no newer entry names are left for the owner's
clean-up, as another reader may still use them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.tables import NEVER_WRITTEN, TABLE_SCHEMAS

#: The column of each artifact table that holds the object id.
ID_COLUMN = {"artifact_metadata": "id", "artifact_media": "objectid",
             "artifact_colors": "objectid"}

_CHANGES = "folders array<struct<name: string, part: int, folder: string>>, change long"


@dataclass
class SplitStore:
    """The artifact tables below ``root``, in ``parts`` parts each.

    Choose as many parts as make each a few hundred megabytes; the number is fixed once
    rows are stored.  One job may change a store at a time: a second one that started from
    the same state fails and can be run again.
    """

    root: str
    parts: int = 64

    def exists(self, spark: SparkSession, name: str) -> bool:
        return any(f["name"] == name for f in self._state(spark)[1])

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self._read(spark, name, self._state(spark)[1]).drop("part")

    def append(self, name: str, df: DataFrame) -> None:
        change, folders = self._state(df.sparkSession)
        self._publish(df.sparkSession, change, folders + self._write(name, df))

    def overwrite(self, name: str, df: DataFrame) -> None:
        change, folders = self._state(df.sparkSession)
        others = [f for f in folders if f["name"] != name]
        self._publish(df.sparkSession, change, others + self._write(name, df))

    def replace_objects(self, ids: DataFrame, rows: dict[str, DataFrame]) -> None:
        """Remove all rows of ``ids`` (column ``id``) from every table and insert ``rows``.

        ``rows`` may only hold objects of ``ids``.  Parts without such an id are not read.
        """
        spark = ids.sparkSession
        change, folders = self._state(spark)
        touched = [r[0] for r in ids.select(self._part("id")).distinct().collect()]
        if not touched:
            return
        kept = [f for f in folders if f["part"] not in touched]
        for name, key in ID_COLUMN.items():
            old = [f for f in folders if f["name"] == name and f["part"] in touched]
            left = self._read(spark, name, old).drop("part")
            left = left.join(ids.select(F.col("id").alias("_gone")), F.col(key) == F.col("_gone"),
                             "left_anti")
            if name in rows:
                left = left.unionByName(rows[name])
            kept += self._write(name, left)
        self._publish(spark, change, kept)

    def _part(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(self.parts)).cast("int").alias("part")

    def _state(self, spark: SparkSession) -> tuple[int, list[dict]]:
        """The number of the newest change and the folders it names."""
        try:
            newest = (spark.read.schema(_CHANGES).json(f"{self.root}/changes")
                      .orderBy(F.desc("change")).first())
        except AnalysisException as error:
            if error.getCondition() not in NEVER_WRITTEN:
                raise
            newest = None
        return (newest["change"], [f.asDict() for f in newest["folders"]]) if newest else (0, [])

    def _publish(self, spark: SparkSession, before: int, folders: list[dict]) -> None:
        entry = spark.createDataFrame([(folders,)], _CHANGES.rpartition(",")[0]).coalesce(1)
        entry.write.mode("error").json(f"{self.root}/changes/change={before + 1}")

    def _read(self, spark: SparkSession, name: str, folders: list[dict]) -> DataFrame:
        schema = T.StructType([*TABLE_SCHEMAS[name], T.StructField("part", T.IntegerType())])
        paths = [f"{self.root}/{name}/{f['folder']}" for f in folders if f["name"] == name]
        if not paths:
            return spark.createDataFrame([], schema)
        return (spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
                .select(*schema.names))

    def _write(self, name: str, df: DataFrame) -> list[dict]:
        """Write rows into new folders, one for each part that has any."""
        version = f"version={uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{version}"
        (df.select(*TABLE_SCHEMAS[name].names, self._part(ID_COLUMN[name]))
         .hint("rebalance", "part").write.partitionBy("part").parquet(path))
        parts = (df.sparkSession.read.schema("part int").parquet(path)
                 .select("part").distinct().collect())
        return [{"name": name, "part": r[0], "folder": f"{version}/part={r[0]}"} for r in parts]
