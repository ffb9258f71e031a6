"""The similarity join finds exactly the components a comparison of all pairs finds."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from vitrine.llm.candidates import likely_pairs, may_link, parity_map
from vitrine.llm.jaccard_join import jaccard_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text, width=5):
    words = WORD.findall(lower(text))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, percent=75):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (name, _) in enumerate(rows):
        least[find(i)] = min(name, least.get(find(i), name))
    return sorted((name, len(sets[i]), least[find(i)]) for i, (name, _) in enumerate(rows))


def edited(rng, words, share):
    return " ".join(rng.choice("abcdefgh") * 3 if rng.random() < share else w for w in words)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(documents, odd_texts, seed):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeiourst", k=rng.randint(1, 6))) for _ in range(400)]
    texts = list(odd_texts) + [None, "", "short text", "Short  TEXT", "one two three four"]
    passage = rng.choices(vocabulary, k=50)
    for size in (6, 30, 60, 200):
        for share in (0.0, 0.01, 0.03, 0.05):
            base = rng.choices(vocabulary, k=size)
            texts += [edited(rng, base, share) for _ in range(12)]
        texts += [" ".join(passage + rng.choices(vocabulary, k=size // 6)) for _ in range(12)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=10))
    got = jaccard_components(documents(rows)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)


def test_chain_of_edits_is_one_component(documents):
    words = [f"w{i}" for i in range(200)]
    texts = []
    for step in range(30):
        words[step * 6] = f"changed{step}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    got = {tuple(r) for r in jaccard_components(documents(rows)).collect()}
    assert got == set(brute_force(rows)) and {r[2] for r in got} == {0}


def test_empty_table_and_clashing_columns(documents):
    docs = documents([]).selectExpr("*", "1 AS component_id", "2 AS n_shingles", "3 AS key")
    assert jaccard_components(docs).collect() == []
    docs = documents([(1, "a b"), (1, "a b"), (2, "A B")]).selectExpr("*", "7 AS component_id")
    assert sorted(map(tuple, jaccard_components(docs).collect())) == [(1, 1, 1), (1, 1, 1),
                                                                      (2, 1, 1)]


def test_maps_rule_out_unlike_sets_and_no_similar_one(spark):
    """Unlike sets that share a few elements are told apart before they are moved."""
    rng = np.random.default_rng(5)
    for size in (1, 7, 60, 130, 900):
        for _ in range(50):
            x = rng.integers(0, 1 << 63, size, np.uint64)
            y = np.concatenate([x[rng.integers(0, size // 6 + 1):],
                                rng.integers(0, 1 << 63, rng.integers(0, size // 6 + 1), np.uint64)])
            common = len(np.intersect1d(x, y))
            if 100 * common >= 75 * (len(x) + len(y) - common):
                assert may_link(parity_map(x), parity_map(y), len(x) + len(y), 75)
    base = rng.integers(0, 1 << 63, 300, np.uint64)
    sets = [base, base[5:], *(np.append(base[:20], rng.integers(0, 1 << 63, 280, np.uint64))
                              for _ in range(20))]
    maps = spark.createDataFrame([(i, len(s), bytearray(parity_map(s).tobytes()))
                                  for i, s in enumerate(sets)], "set long, n long, map binary")
    pairs = spark.range(len(sets)).selectExpr("0L AS a", "id AS b").where("a < b")
    assert [tuple(r) for r in likely_pairs(pairs, maps, 75).collect()] == [(0, 1)]
