"""From raw documents to token ids: the text operators as one pipeline.

Each stage takes the documents that the stage before kept and is written as
Parquet, so a run can be looked at stage by stage and a lost executor repeats only
part of one stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontaminate import benchmark_copies
from vitrine.llm.frames import written
from vitrine.llm.jaccard_join import jaccard_components
from vitrine.llm.line_dedup import deduplicate_lines
from vitrine.llm.piece_sampling import encode_documents
from vitrine.llm.quality_rules import passes, rule_ledger


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a prefix on every column, so that no result of an operator replaces one.

    ``row`` tells rows by id and text, so that different texts under one id are judged each.
    """
    return docs.select(*[F.col(c).alias(f"in_{c}") for c in docs.columns],
                       F.xxhash64("doc_id", "text").alias("row"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return rows.select(*[F.col(f"in_{c}").alias(c) for c in docs.columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy; those without words do not."""
    rows = _apart(docs)
    ledger = rule_ledger(rows, "in_doc_id", "in_text", keep=rows.columns)
    return _restored(ledger.where(passes()), docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds.

    A document whose every word is held elsewhere has nothing left and goes; null and
    empty texts stay as they are.
    """
    left = deduplicate_lines(_apart(docs), "in_doc_id", "in_text").where(
        (F.col("removed_lines") == 0) | F.col("in_text").rlike(r"[^ \t-\r]"))
    return _restored(left.withColumn("in_n_chars", F.length("in_text").cast("long")), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near duplicates.

    Of rows that repeat both id and text one stays; null and empty texts are no duplicates.
    """
    rows = _apart(docs)
    groups = jaccard_components(rows, "row", "in_text").select("row", "component_id").distinct()
    first = (rows.select("row", "in_doc_id").join(groups, "row").groupBy("component_id")
             .agg(F.min(F.struct("in_doc_id", "row")).alias("first")).select("first.row"))
    return _restored(rows.join(first, "row", "left_semi").dropDuplicates(["row"]), docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item; null and empty texts repeat none."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = _apart(docs)
    leaked = benchmark_copies(rows, benchmark, "row", "in_text").select("row").distinct()
    return _restored(rows.join(leaked, "row", "left_anti"), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
