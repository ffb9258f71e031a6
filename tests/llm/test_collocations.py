"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm.collocations import collocations, parts
from vitrine.llm.phrase_trie import PhraseTrie

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_collocations(rows, least, top):
    count, total, out = defaultdict(Counter), Counter(), []
    for group, text in rows:
        group = group or "und"
        small = (text or "").translate(str.maketrans(CAPITALS, CAPITALS.lower()))
        for piece in re.split("[.,;:!?\x0a-\x0d]", small):
            words = re.findall("[^\x20\x09]+", piece)
            total[group] += len(words)
            for k in range(1, 5):
                count[group].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for group, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        best = []
        for p, a in found.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if not inside[p] or 100 * inside[p] < 80 * a:
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(group, i, p.decode(), -a, left, right, total[group], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["New", "York", "red", "wine", "É", "of", "the", "x" * 3000, "i.e", "a\x1fb", "sea"]
    marks = [" ", "  ", "\t", ", ", ".", "\n", " "]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60)))
             for _ in range(150)]
    texts += [None, "", " \n.", "New York " * 50, "new york"]
    return [(rng.choice(["en", "fr", None, "und"]), t) for t in texts]


@pytest.mark.parametrize("trie_phrases", [1 << 20, 40])
def test_collocations_equal_plain_ones(spark, rows, trie_phrases):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn(
        "grp", F.lit("clash")).repartition(3)
    got = collocations(docs, least=5, top=50, trie_phrases=trie_phrases)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 5, 50)




def test_no_phrases(documents):
    assert collocations(documents([])).collect() == []
    assert collocations(documents([(1, None), (2, "one two")])).collect() == []


def test_trie_accepts_its_phrases_only():
    rng = random.Random(2)
    phrases = list({tuple(rng.choices(range(700), k=rng.randint(1, 4))) for _ in range(3000)})
    trie = PhraseTrie([np.array(p) for p in phrases])
    words = np.array(rng.choices(range(710), k=20_000) + [w for p in phrases for w in p])
    follows = np.append(np.array(rng.choices([True, False], [9, 1], k=len(words) - 1)), False)
    got = {(int(i), k + 1) for k, (at, state) in enumerate(trie.walk(words, follows, len(words)))
           for i in at[trie.number[state] >= 0]}
    known = set(phrases)
    assert got == {(i, k) for k in range(1, 5) for i in range(len(words) - k + 1)
                   if tuple(words[i:i + k].tolist()) in known and follows[i:i + k - 1].all()}


def test_long_texts_in_parts_have_the_same_phrases(rows):
    text = " ".join(t for _, t in rows if t)
    batch = pa.RecordBatch.from_pydict({"key": pa.array([7]), "text": pa.array([text])})

    def phrases(size):
        found = Counter()
        for _, words, own in parts(batch, 0, 1, size):
            for i in range(own):
                for k in range(1, 5):
                    found[tuple(words.hash[i:i + k].tolist())] += len(words.hash[i:i + k]) == k
                    if i + k > len(words.follows) or not words.follows[i + k - 1]:
                        break
        return found

    assert phrases(500) == phrases(1 << 21)
