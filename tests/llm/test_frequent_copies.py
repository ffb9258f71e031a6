"""Copies of benchmark items are found however many documents repeat them."""

from __future__ import annotations

import random

import pytest

from vitrine.llm.decontaminate import benchmark_copies


@pytest.mark.parametrize("cut", ["every fourth word changed", "first half only"])
def test_an_edited_copy_in_many_documents_is_found_in_each(spark, documents, cut):
    rng = random.Random(10)

    def prose(words):
        return ["".join(rng.choices("aeiourstnl", k=rng.randint(3, 8))) for _ in range(words)]

    item = prose(40)
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")

    def copy():
        if cut == "first half only":
            return item[:19]
        return [w if i % 4 else prose(1)[0] for i, w in enumerate(item)]

    rows = [(i, " ".join(prose(20) + copy() + prose(20))) for i in range(1000)]
    found = benchmark_copies(documents(rows), bench).select("doc_id").collect()
    assert sorted(r.doc_id for r in found) == list(range(1000))
