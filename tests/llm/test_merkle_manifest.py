"""The manifest against a tree built hash by hash."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vitrine.llm.merkle_manifest import folded, leaf_hash, merkle_manifest, siblings_hash


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """The root of some hashes, and the hashes beside each one's way up."""
    beside, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for a in range(0, len(nodes), 8):
            run = nodes[a:a + 8]
            for k in range(len(run)):
                for leaf in under[a + k]:
                    beside[leaf] += run[:k] + run[k + 1:]
        under = [sum(under[a:a + 8], []) for a in range(0, len(nodes), 8)]
        nodes = [sha("".join(nodes[a:a + 8])) for a in range(0, len(nodes), 8)]
    return nodes[0], beside


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    rows = [(i // 2 * 3, rng.choice(["web", None]), rng.choice(["en"] * 30 + ["de", None, "É"]),
             rng.choice([1, None]), rng.choice(["", "A b", None, "Ü"])) for i in range(1500)]
    return [*rows, (5, "web", "zz", 3, "only one"), (None, None, "en", None, None)]


def test_roots_and_proofs_equal_plain_ones(spark, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, sha("".join(map(framed, row)))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    root, beside = plain_tree([subroot for subroot, _ in trees])
    want = sorted((leaf, subroot, root, sha("".join(low + high)), root)
                  for g, (subroot, lows), high in zip(names, trees, beside, strict=True)
                  for (*_, leaf), low in zip(sorted(groups[g]), lows, strict=True))

    docs = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string")
    manifest = merkle_manifest(docs.withColumn("hash", F.lit("clash")).repartition(5))
    got = manifest.select("leaf", "subroot", "root", siblings_hash(), folded("leaf"))
    assert sorted(map(tuple, got.collect())) == want


def test_a_changed_document_leads_elsewhere(documents):
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = leaf_hash(*fields, F.lower("text")).alias("found")
    docs = documents([(1, "One"), (2, "two"), (3, None)])
    got = merkle_manifest(docs, more=[changed]).withColumn("ok", folded("found") == F.col("root"))
    assert {r["id"]: r["ok"] for r in got.collect()} == {1: False, 2: True, 3: True}


def test_single_document_and_empty_table(documents):
    only = merkle_manifest(documents([(1, "a")])).first()
    assert only["path"] == [] and only["leaf"] == only["subroot"] == only["root"]
    assert merkle_manifest(documents([])).collect() == []
