"""The text operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.collocations import collocations
from vitrine.llm.decontaminate import benchmark_copies
from vitrine.llm.frames import crc32_remainder
from vitrine.llm.hidden_markov import score_likelihood
from vitrine.llm.jaccard_join import jaccard_components
from vitrine.llm.language_id import identify_languages
from vitrine.llm.line_dedup import deduplicate_lines
from vitrine.llm.merkle_manifest import folded, leaf_hash, merkle_manifest, siblings_hash
from vitrine.llm.piece_sampling import decode_documents, encode_documents
from vitrine.llm.quality_model import labelled_sample, score_quality
from vitrine.llm.quality_rules import passes, rule_ledger
from vitrine.llm.repeated_passages import remove_repeated_passages
from vitrine.llm.secret_scan import secret_scan
from vitrine.llm.token_counts import token_counts

#: Quality score from which a document counts as good.
GOOD_SCORE = 0.3


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, held_out = read_documents(spark, folder), crc32_remainder("doc_id", 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scores = score_quality(docs, labelled_sample(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log likelihood of every document, learned from four fifths of them."""
    held_out = crc32_remainder("doc_id", 5) == 1
    scores = score_likelihood(read_documents(spark, folder), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that an earlier document holds."""
    return deduplicate_lines(read_documents(spark, folder)).select(
        "doc_id", "text", "removed_lines")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that repeat a benchmark item, edited copies included."""
    return benchmark_copies(read_documents(spark, folder),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the least id among those its five-word shingles link it to."""
    return jaccard_components(read_documents(spark, folder))


def document_quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = rule_ledger(read_documents(spark, folder))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes().alias("kept"), "failed_rules")


def sampled_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of every document, and the text its pieces decode to."""
    return decode_documents(encode_documents(read_documents(spark, folder)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secret_scan(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs, held_out = read_documents(spark, folder), crc32_remainder("doc_id", 3) == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed the context length."""
    return token_counts(read_documents(spark, folder))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that start elsewhere too."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_documents(spark, folder)).withColumnRenamed("grp", "lang")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, root and proof, checked after a change to a third of them.

    The change turns the capitals A-Z of a text into small letters, so documents with a
    capital no longer lead to the root.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(crc32_remainder("doc_id", 3) == 0,
                     F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    found = leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), changed)
    manifest = merkle_manifest(read_documents(spark, folder), more=[found.alias("found")])
    return manifest.withColumn("folded_root", folded("found")).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root",
        siblings_hash().alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
