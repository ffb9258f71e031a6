"""Where stored tables live: a folder of Parquet datasets or a JDBC database.

Jobs that replace or remove stored objects change a :class:`SplitStore` part by part and
all tables at once; in the plain stores below they rewrite one whole table after another.

All stores offer the same four operations -- read, append, overwrite and
exists -- so the load jobs are written once.  Appends skip an empty batch
without creating the table, matching a loader that only writes when it has
rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.split_store import SplitStore
from vitrine.sources.tables import NEVER_WRITTEN, TABLE_SCHEMAS, table_path


@dataclass
class ParquetStore:
    """Tables as ``<root>/<name>.parquet`` dataset folders."""

    root: str

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def exists(self, spark: SparkSession, name: str) -> bool:
        try:
            spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException as error:
            if error.getCondition() not in NEVER_WRITTEN:
                raise
            return False

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS and not self.exists(spark, name):
            return spark.createDataFrame([], TABLE_SCHEMAS[name])
        return spark.read.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))


@dataclass
class JdbcStore:
    """Tables in a relational database reached over JDBC.

    ``partition_column`` / bounds split reads into parallel range queries.
    """

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int = 0
    upper_bound: int = 0
    num_partitions: int = 8

    def _reader(self, spark: SparkSession, name: str):
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", name)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def exists(self, spark: SparkSession, name: str) -> bool:
        """Asked of the database's own table list, so a failed connection is an error."""
        listed = (f"(SELECT table_name FROM information_schema.tables "
                  f"WHERE lower(table_name) = '{name.lower()}') listed")
        return not self._reader(spark, listed).load().isEmpty()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS and not self.exists(spark, name):
            return spark.createDataFrame([], TABLE_SCHEMAS[name])
        reader = self._reader(spark, name)
        if self.partition_column:
            reader = (reader.option("partitionColumn", self.partition_column)
                      .option("lowerBound", str(self.lower_bound))
                      .option("upperBound", str(self.upper_bound))
                      .option("numPartitions", str(self.num_partitions)))
        return reader.load()

    def _writer(self, df: DataFrame, name: str, mode: str):
        writer = df.write.format("jdbc").option("url", self.url).option("dbtable", name)
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        return writer.mode(mode)

    def append(self, name: str, df: DataFrame) -> None:
        self._writer(df, name, "append").save()

    def overwrite(self, name: str, df: DataFrame) -> None:
        self._writer(df, name, "overwrite").save()


def as_store(target) -> ParquetStore | JdbcStore | SplitStore:
    """Accept a store object or a folder path."""
    if isinstance(target, (ParquetStore, JdbcStore, SplitStore)):
        return target
    return ParquetStore(str(target))
