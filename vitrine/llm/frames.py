"""Small helpers the text operators share: per-row results from numpy, written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.texts import Texts, from_arrow, slices
from vitrine.session import scratch_path

#: Whether Spark removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Takes texts and returns one array or list of values per result column.
TextFunction = Callable[..., Sequence]


def per_text(df: DataFrame, text_col: str, keep: Sequence[str], results: T.StructType,
             function: TextFunction, inputs: Sequence[Column] = ()) -> DataFrame:
    """The ``keep`` columns of every row and the results of ``function`` on its text.

    ``function`` gets the texts of a slice of rows, and the values of ``inputs`` for
    them as numpy arrays.

    Rows map one to one, so nothing is shuffled.  Other columns are dropped before
    the texts leave the JVM; a kept column named like a result is replaced by it.
    """
    names = {f.name.lower() for f in results}
    keep = [c for c in dict.fromkeys(keep) if c.lower() not in names]
    source = df.select(*[F.col(c) for c in keep], F.col(text_col).cast("string").alias("__text"),
                       *[c.alias(f"__input{i}") for i, c in enumerate(inputs)])
    schema = T.StructType([*(source.schema[c] for c in keep), *results])
    types = [to_arrow(f.dataType) for f in results]
    more_columns = range(len(keep) + 1, len(keep) + 1 + len(inputs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = from_arrow(batch.column(len(keep)))
            for a, b, part in slices(texts):
                more = [batch.column(i).slice(a, b - a).to_numpy(zero_copy_only=False)
                        for i in more_columns]
                columns = [x if isinstance(x, pa.Array) else pa.array(x, t)
                           for x, t in zip(function(part, *more), types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(a, b - a) for i in range(len(keep))), *columns],
                    schema.names)

    return source.mapInArrow(run, schema)


def to_arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(to_arrow(kind.elementType))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
            "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
            "smallint": pa.int16()}[kind.simpleString()]


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read again.

    Later steps start from the files, which survive the loss of any executor.  Shuffle
    files that led to the table are of no more use then, and Spark removes them at once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def crc32_remainder(id_col: str, modulus: int):
    """Remainder of the CRC-32 of an id's decimal text, for stable hold-out splits."""
    return F.crc32(F.col(id_col).cast("string")) % modulus


def summed(arrays: DataFrame, length: int) -> np.ndarray:
    """The sum of arrays of ``length`` doubles, one in each row's only column.

    They are added in groups on the executors first; the driver adds at most 64.
    """
    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(length)
        for value in table["value"]:
            total += np.frombuffer(value.as_buffer(), np.float64)
        return pa.table({"value": pa.array([total.tobytes()], pa.binary())})

    rows = (arrays.toDF("value").withColumn("part", F.pmod(F.xxhash64("value"), F.lit(64)))
            .groupBy("part").applyInArrow(add, "value binary").collect())
    return sum((np.frombuffer(r["value"], np.float64) for r in rows), np.zeros(length))
