"""Landed responses per hour of landing and HTTP status, as a stream.

Copies of a response are dropped by a streaming deduplication on
(run_id, class_idx, page, fetched_at).  There is no watermark: every response is
counted however late it arrives.  The deduplication state holds one key per
response, which the RocksDB state store keeps on disk.

Counts are emitted in update mode; each micro-batch writes its changed
(window, status) rows under its batch id, and the current result is, per
key, the row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.pages import RESPONSE_KEYS
from vitrine.streaming.common import (
    latest_per_key,
    read_batches,
    read_landing_stream,
    run_available,
    write_batch,
)

RESULT_SCHEMA = "window_start timestamp, status int, responses bigint"

# Reference result over the whole landing table (DuckDB dialect).
STATUS_BY_HOUR_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start, status, COUNT(*) AS responses
FROM (SELECT DISTINCT run_id, class_idx, page, fetched_at, status FROM object_pages)
GROUP BY ALL
"""


def status_by_hour_stream(landed: DataFrame) -> DataFrame:
    """Streaming counts of distinct responses per (hour window, status)."""
    return (landed.dropDuplicates(RESPONSE_KEYS)
            .groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"),
                           "status")
            .agg(F.count("*").alias("responses")))


def run_status_by_hour(spark: SparkSession, source: str, checkpoint: str, output: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all landed files available now; return the current counts."""
    counts = status_by_hour_stream(read_landing_stream(spark, source, max_files_per_trigger))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, output, batch_id)))
    run_available(writer, checkpoint)
    return status_by_hour_result(spark, output)


def status_by_hour_result(spark: SparkSession, output: str) -> DataFrame:
    """Current counts from the batch-keyed output folder."""
    return latest_per_key(read_batches(spark, output, RESULT_SCHEMA),
                          ["window_start", "status"]) \
        .select("window_start", F.col("status").cast("int").alias("status"), "responses")
