"""Stages of the corpus pipeline on repeated ids, nulls, clashing columns and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import (
    STAGES,
    apply_quality_rules,
    keep_one_of_near_duplicates,
    remove_benchmark_copies,
    remove_repeated_lines,
)

CLASHING = ("n_words", "failed_rules", "removed_lines", "component_id", "score", "row", "text2")


def clashing(docs):
    """``docs`` with more columns, named like results of the operators."""
    return docs.withColumns({c: F.lit(f"own {c}") for c in CLASHING})


def prose(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("items"))
    spark.createDataFrame([(1, prose("item")), (2, None)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize(("stage", "kept"), [
    (apply_quality_rules, {"item", "same", "good"}), (remove_benchmark_copies, {"same", "good", None}),
    (remove_repeated_lines, {"item", "same", "good", None}),
    (keep_one_of_near_duplicates, {"item", "same", "good", None})])
def test_stages_keep_other_texts_of_an_id_and_all_columns(spark, documents, folder, stage, kept):
    docs = clashing(documents([(1, prose("item")), (1, prose("same")), (2, prose("good")), (3, None)]))
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    rows = got.collect()
    assert {r["text"] and r["text"][:4] for r in rows} == kept and len(rows) == len(kept)
    assert all(r[c] == f"own {c}" for r in rows for c in CLASHING)


@pytest.mark.parametrize("stage", [s for _, s in STAGES])
def test_stages_take_an_empty_table(spark, documents, folder, stage):
    assert stage(spark, clashing(documents([])), folder).collect() == []


def test_near_duplicates_are_judged_by_id_and_text(spark, documents):
    first = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, first), (5, f"{first} more"), (5, other), (7, "one text"), (7, "one text"),
            (8, None), (9, "")]
    kept = keep_one_of_near_duplicates(spark, documents(rows), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [
        (1, first), (5, other), (7, "one text"), (8, None), (9, "")]


def test_shortened_texts_are_worked_out_once(spark, documents):
    """Documents left empty are dropped without a second run over all texts."""
    left = remove_repeated_lines(spark, documents([(1, "one line of text"), (2, "one line of text")]), "")
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
